"""Helpers for running vectorized Python functions over the text in a DataFrame."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.llm.columns import unique_column_name
from rowtide.llm.text import Strings, chunks
from rowtide.session import create_scratch_folder
from rowtide.sources.files import HadoopPath

Columns = Mapping[str, np.ndarray | pa.Array]
Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 8_000_000

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parent.parent
_shipped: WeakSet = WeakSet()
_ship_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Configure the Arrow batch size and ship this package to the executors.

    Spark's default batch size suits short rows. With whole documents it uses hundreds of megabytes
    of off-heap memory per task, so it is lowered unless the session sets it explicitly.
    """
    if not spark.conf.get(_BATCH_BYTES_CONF, None):
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        target = (
            HadoopPath(spark, create_scratch_folder(spark, "library"))
            / "rowtide-workers.zip"
        )
        target.create_bytes(buffer.getvalue())
        sc.addPyFile(target.path)
        _shipped.add(sc)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield arrays keyed by column name."""
    prepare_workers(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema)
            pa.default_memory_pool().release_unused()
        _release_memory()

    return df.mapInArrow(process_partition, ddl)


def with_text_columns(
    docs: DataFrame, func: Callable[[Strings], Columns], ddl: str
) -> DataFrame:
    """Add the columns ``func`` computes from chunks of ``text``. Only ``text`` leaves the JVM."""
    prepare_workers(docs.sparkSession)
    schema = arrow_schema(ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(func(chunk), schema) for chunk in chunks(texts)
        ]
        _release_memory()
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so that a downstream filter does not duplicate the call, which
    # would need a second Python worker per task.
    text_udf = compute_columns.asNondeterministic()
    result_col = unique_column_name(docs, "_computed")
    new_columns = {name: col(result_col)[name] for name in schema.names}
    return (
        docs.withColumn(result_col, text_udf("text"))
        .withColumns(new_columns)
        .drop(result_col)
    )


def _release_memory() -> None:
    """Release unused memory from both pools, or a reused worker would retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
