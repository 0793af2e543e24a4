"""Batch and streaming readers for Parquet tables with explicit schemas."""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rowtide.model import TableSpec
from rowtide.session import parallelism, create_scratch_folder
from rowtide.sources.files import HadoopPath

# Raw records landed by a CDC tool. ``body`` is usually a JSON event but may contain anything.
FEED_SCHEMA = (
    "record_id bigint, topic string, shard int, shard_offset bigint, landed_at timestamp_ntz, "
    "record_key string, body string"
)
# Statements against the customers table, to be run in ``request_id`` order.
REQUEST_SCHEMA = "request_id bigint, requested_at timestamp_ntz, verb string, email string, name string"

# Approximate micro-batch size per task slot when processing a backlog.
BATCH_BYTES_PER_TASK = 256 * 2**20
_UNLIMITED_FILES = 2**31 - 1
# Spark's default ``openCostInBytes``, below which it does not split a file any further.
_MIN_SPLIT_BYTES = 4 * 2**20
# Below this size, shuffling a table takes longer than processing it.
_SMALL_TABLE_BYTES = 2**20


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    nested: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a folder or a single file as a stream, picking up new files as they arrive.

    ``nested`` enables recursive file lookup instead of partition discovery.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", nested)
    # By default Spark skips files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * parallelism(spark)
        )
    if HadoopPath(spark, path).is_file():
        # The file source only accepts folders and globs, so use a glob matching just this file.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{name}}}")
    return reader.load(path, file_format)


def read_dump(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    missing_columns: Collection[str] | None = None,
) -> DataFrame:
    """Read an unvalidated table dump: ``line_no``, then the table's columns with widened types.

    Decimals are read as strings and integers as longs so that invalid values can be reported.
    ``missing_columns`` lists columns absent from the dump and is inferred from the files by default.
    """
    if missing_columns is None:
        missing_columns = set(spec.names) - set(spark.read.parquet(path).columns)
    fields = [
        StructField(c.name, _widen_type(c.type))
        for c in spec.columns
        if c.name not in missing_columns
    ]
    return read_table(
        spark, path, StructType([StructField("line_no", LongType()), *fields])
    )


def repartition_for_parallelism(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition ``df``, read from ``path``, across all cores before expensive per-row work.

    Spark never splits a row group across tasks, and one can hold a million rows, so a table with
    few files may run on a single core. Skip the shuffle if it is small or already uses most cores.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    num_splits, size_bytes = HadoopPath(spark, path).usage()
    if num_splits <= cores / 2 and size_bytes > cores / 2 * _MIN_SPLIT_BYTES:
        # Count non-empty splits from file metadata, without reading any data columns.
        split_columns = ["_metadata.file_path", "_metadata.file_block_start"]
        num_splits = (
            read_table(spark, path, df.schema).select(split_columns).distinct().count()
        )
    return (
        df.repartition(cores, key)
        if num_splits <= cores / 2 and size_bytes > _SMALL_TABLE_BYTES
        else df
    )


def replay_in_order(
    df: DataFrame, arrival_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Backfill a streaming job by replaying stored rows in their original arrival order.

    Rows are split into similarly sized batches by ``arrival_col``. Each iteration lands the next
    batch and yields the stream, on which the caller reruns its job with the same checkpoint.
    """
    spark = df.sparkSession
    staging_dir = _write_replay_batches(df, arrival_col, num_batches)
    landing_dir = HadoopPath(spark, create_scratch_folder(spark, "landed"))
    for batch_index in range(num_batches):
        batch_dir = staging_dir / f"delivery={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(landing_dir / str(batch_index))
        yield stream_table(
            spark, landing_dir.path, df.schema, _UNLIMITED_FILES, nested=True
        )


def replay_in_batches(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    arrival_col: str,
    num_batches: int,
) -> DataFrame:
    """Stream a stored table in roughly ``num_batches`` micro-batches, for order-independent jobs.

    A table with enough files is streamed in place. Otherwise it is first split by
    ``arrival_col``, because Spark never splits a file across micro-batches.
    """
    num_files, _ = HadoopPath(spark, path).usage()
    if num_files >= num_batches:
        return stream_table(spark, path, schema, round(num_files / num_batches))
    staging_dir = _write_replay_batches(
        read_table(spark, path, schema), arrival_col, num_batches
    )
    num_files, _ = staging_dir.usage()
    return stream_table(
        spark, staging_dir.path, schema, round(num_files / num_batches), nested=True
    )


def _write_replay_batches(
    df: DataFrame, arrival_col: str, num_batches: int
) -> HadoopPath:
    """Write ``df`` to ``delivery=<n>`` partitions by ``arrival_col`` quantile, without a shuffle."""
    spark = df.sparkSession
    staging_dir = (
        HadoopPath(spark, create_scratch_folder(spark, "replay")) / "deliveries"
    )
    boundaries = df.approxQuantile(
        arrival_col, [n / num_batches for n in range(1, num_batches)], 0.01
    )
    batch_index = sum(
        ((col(arrival_col) > int(boundary)).cast("int") for boundary in boundaries),
        lit(0),
    )
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        staging_dir.path
    )
    return staging_dir


def _widen_type(data_type: DataType) -> DataType:
    if isinstance(data_type, DecimalType):
        return StringType()
    return LongType() if isinstance(data_type, IntegralType) else data_type
