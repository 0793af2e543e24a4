"""Maintain a table with one readable version per day of captured changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count_if, row_number

from rowtide.functions.logic import is_distinct_from
from rowtide.functions.numbers import TOTAL_TYPE, zero_if_null
from rowtide.functions.times import DAY_MS, now_ms, utc_day
from rowtide.lake import Lake
from rowtide.lake.mirror import changes_to_mirror_rows, seed_mirror
from rowtide.lake.store import SEQUENCE
from rowtide.model import TableHistory
from rowtide.operators.frames import union_all
from rowtide.operators.history import compute_daily_net_changes


class LateChangesError(ValueError):
    """The log contains late-arriving changes for a day whose version is already committed."""


def commit_daily_versions(
    table: TableHistory,
    lake: Lake,
    keep: int,
    closed_ms: int | None = None,
    merge_late: bool = False,
) -> None:
    """Commit the snapshot as version 0, then one version per capture day; retain the last ``keep``.

    Only days that have ended by ``closed_ms`` (default: now) are committed. Each version stores
    only that day's changes, and all days are written in a single Spark job.

    Versions are immutable. Late-arriving changes for a committed day raise ``LateChangesError``
    unless ``merge_late`` is set, in which case they are added to the next version, or committed as
    a separate version if no day is pending.
    """
    spec = table.spec
    day_col = col("capture_day").cast("string")
    cutoff_ms = (now_ms() if closed_ms is None else closed_ms) // DAY_MS * DAY_MS
    closed_log = table.log.where(col("capture_ms") < cutoff_ms)
    changes = closed_log.withColumn("capture_day", utc_day(col("capture_ms")))
    day_counts = dict(changes.groupBy(day_col).count().collect())

    def get_mirror_rows(days: list[str]) -> DataFrame:
        return changes_to_mirror_rows(
            spec, changes.where(day_col.isin(days)), "capture_day"
        )

    with lake.transaction() as tx:
        seed_mirror(tx, spec, table.snapshot)
        committed_counts, late_parts = tx.notes.get("consumed", {}), []
        pending_days = [
            day for day in day_counts if day > max(committed_counts, default="")
        ]
        changed_days = [
            day
            for day in day_counts.keys() - pending_days
            if day_counts[day] > committed_counts.get(day, 0)
        ]
        if changed_days:
            # Duplicates of already committed changes can be safely ignored.
            stored = tx.stored(spec.name)
            late_changes = tx.stage(
                get_mirror_rows(changed_days).join(
                    stored, [*spec.keys, SEQUENCE], "left_anti"
                )
            )
            if late_days := sorted(
                day for (day,) in late_changes.select(day_col).distinct().collect()
            ):
                if not merge_late:
                    raise LateChangesError(
                        f"{late_days} gained changes after being committed"
                    )
                late_parts = tx.write(spec.name, late_changes.drop("capture_day"))
        daily_parts = tx.write(
            spec.name,
            get_mirror_rows(pending_days).hint("rebalance", "capture_day"),
            "capture_day",
        )

    for parts in [
        [*late_parts, *daily_parts[:1]],
        *([part] for part in daily_parts[1:]),
    ]:
        if parts:
            with lake.transaction() as tx:
                tx.attach(spec.name, parts)
                processed_days = [
                    *changed_days,
                    *(part.partition for part in parts if part.partition),
                ]
                committed_counts = tx.notes["consumed"] = committed_counts | {
                    day: day_counts[day] for day in processed_days
                }
    lake.expire(keep)


def describe_daily_versions(table: TableHistory, amount_col: str) -> DataFrame:
    """Return added, changed, removed and total row counts and the ``amount_col`` sum per version.

    Statistics are computed in one pass over the history, without reconstructing any version.
    """
    day_col = utc_day(col("capture_ms"))
    before, after = col("before"), col("after")
    exists_in_both = before.isNotNull() & after.isNotNull()
    net_changes = compute_daily_net_changes(table, day_col, table.spec.value_names)
    # Include days with no net changes, and version 0 even if the snapshot is empty.
    capture_days = table.log.select(day_col.alias("day")).distinct()
    snapshot_day = table.log.sparkSession.sql("SELECT CAST(NULL AS DATE) AS day")
    daily_stats = (
        union_all([net_changes, capture_days, snapshot_day])
        .groupBy("day")
        .agg(
            count_if(before.isNull() & after.isNotNull()).alias("added_rows"),
            count_if(exists_in_both & is_distinct_from(before, after)).alias(
                "changed_rows"
            ),
            count_if(before.isNotNull() & after.isNull()).alias("removed_rows"),
            F.sum(
                zero_if_null(after[amount_col]) - zero_if_null(before[amount_col])
            ).alias("gain"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy(asc_nulls_first("day"))
    return daily_stats.select(
        (row_number().over(cumulative_window) - 1).alias("version_no"),
        col("day").alias("capture_day"),
        "added_rows",
        "changed_rows",
        "removed_rows",
        F.sum(col("added_rows") - col("removed_rows"))
        .over(cumulative_window)
        .alias("row_count"),
        F.sum("gain").over(cumulative_window).cast(TOTAL_TYPE).alias("total"),
    )
