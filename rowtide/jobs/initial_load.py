"""Initial load of raw dumps into typed tables that satisfy all their constraints."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rowtide.functions.times import utc_now
from rowtide.model import TableSpec
from rowtide.operators.constraints import TableDump
from rowtide.operators.frames import union_with_label
from rowtide.operators.loading import LOADED, validate_dump_rows, collect_dump_stats
from rowtide.session import map_concurrently
from rowtide.sources.files import HadoopPath, write_once


def load_tables(
    dumps: Sequence[TableDump], output_dir: str, clock: datetime | None = None
) -> DataFrame:
    """Load dumps, ordered parent tables first, and return each line's key and validation result.

    Each table has three outputs under ``output_dir``: ``tables/<name>`` for loaded rows,
    ``quarantine/<name>`` for raw rejected lines, and ``judged/<name>`` for all lines. A retry
    keeps completed outputs and reuses the first attempt's ``clock``, so the load is idempotent.
    """
    spark = dumps[0].lines.sparkSession
    _validate_load_order([dump.spec for dump in dumps])
    clock = _remembered(HadoopPath(spark, f"{output_dir}/_clock"), clock or utc_now())
    loaded: dict[str, TableDump] = {}
    validation_results: dict[str, DataFrame] = {}
    dump_stats = collect_dump_stats(dumps)
    pending_writes = []
    for dump in dumps:
        name, key = dump.spec.name, dump.spec.sole_key
        # Write the previous table's outputs while validating this one, preserving table order.
        writes = [
            (
                validate_dump_rows(dump, loaded, dump_stats),
                f"{output_dir}/judged/{name}",
            ),
            *pending_writes,
        ]
        validated, *_ = map_concurrently(spark, lambda args: write_once(*args), writes)
        validation_results[name] = validated.select(
            "line_no", col(key).alias("id"), "verdict"
        )

        is_loaded = col("verdict") == LOADED
        accepted = loaded[name] = TableDump(dump.spec, validated.where(is_loaded))
        rejected = validated.where(~is_loaded).withColumn(
            key, when(~col("assigned"), col(key))
        )
        pending_writes = [
            (
                accepted.lines.select(accepted.declared_columns(clock)),
                f"{output_dir}/tables/{name}",
            ),
            (
                rejected.select(*dump.lines.columns, "verdict"),
                f"{output_dir}/quarantine/{name}",
            ),
        ]
    map_concurrently(spark, lambda args: write_once(*args), pending_writes)
    return union_with_label(validation_results)


def _validate_load_order(specs: Sequence[TableSpec]) -> None:
    seen_tables: set[str] = set()
    for spec in specs:
        if missing_parents := [
            fk.parent for fk in spec.foreign_keys if fk.parent not in seen_tables
        ]:
            raise ValueError(f"{missing_parents} must be loaded before {spec.name!r}")
        seen_tables.add(spec.name)


def _remembered(clock_path: HadoopPath, clock: datetime) -> datetime:
    if not clock_path.exists():
        clock_path.create_text(clock.isoformat())
    return datetime.fromisoformat(clock_path.read_text())
