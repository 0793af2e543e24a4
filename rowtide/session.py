"""Helpers for Spark session setup, parallelism, materialization and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rowtide.sources.files import HadoopPath

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

_INTERMEDIATE_FOLDER: ContextVar[str | None] = ContextVar("steps folder", default=None)


def build_session(
    name: str = "rowtide",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a SparkSession for the CLI and tests. The library also works with any other session."""
    spark_conf = {
        "spark.ui.enabled": "false",
        # Otherwise each streaming query gets its own class loader and recompiles generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        # Recording the Python call site of every column expression slows down plan building.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(options or {}),
    }
    builder = SparkSession.builder.appName(name).config(map=spark_conf)
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a large stage."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, or a temp one if unset locally."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted on application exit."""
    folder = HadoopPath(
        spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    folder.make_folder_until_exit()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating lineage and surviving executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer size statistics.
    """
    spark = df.sparkSession
    path = f"{_INTERMEDIATE_FOLDER.get() or create_scratch_folder(spark, 'stage')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a small result, then delete the intermediate tables used to compute it."""
    intermediate_dir = HadoopPath(
        spark, f"{get_shared_folder(spark)}/steps-{uuid.uuid4().hex}"
    )
    with intermediate_dir.temporary_folder():
        token = _INTERMEDIATE_FOLDER.set(intermediate_dir.path)
        try:
            result = compute()
        finally:
            _INTERMEDIATE_FOLDER.reset(token)
        return materialize(result)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        # Wrapping per item gives each thread its own copy of the job group and properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent callables concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
