"""Change log monitoring: transactions, capture gaps, change rates, lag and heavy hitters.

``changes`` is the union of several tables' logs, as returned by :func:`union_change_logs`.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    expr,
    from_json,
    get,
    inline,
    isnull,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_json,
    try_element_at,
    when,
)

from rowtide.functions.numbers import zero_if_null
from rowtide.functions.times import DAY_MS, HOUR_MS, floor_div, floor_to, utc_day
from rowtide.model import DELETE, TableHistory
from rowtide.operators.events import extract_change_events
from rowtide.operators.frames import union_with_label
from rowtide.session import materialize

CHANGE_KEY = ("table_name", "id", "lsn")

# A sketch of 2**13 hashes takes 64 KB and has a standard error of about 1%.
SKETCH_SIZE_LOG2 = 13
# Maximum rank error of approximate quantiles, as a fraction of the group's row count.
QUANTILE_ERROR = 1 / 2_500
# Number of partial frequency sketches built before the final merge.
SKETCH_GROUPS = 64


def union_change_logs(tables: Iterable[TableHistory]) -> DataFrame:
    """Union the metadata columns of all logs, labelled by ``table_name``, keeping duplicates."""
    metadata_cols = ("lsn", "op", "tx_id", "ts_ms", "capture_ms")
    logs = {
        t.spec.name: t.log.select(col(t.spec.sole_key).alias("id"), *metadata_cols)
        for t in tables
    }
    return union_with_label(logs)


def summarize_transactions(
    changes: DataFrame, count_aliases: Mapping[str, str]
) -> DataFrame:
    """Summarize each source transaction, with one change count per table in ``count_aliases``.

    ``partial_ms`` is how long the transaction was only partially visible to consumers.
    """
    table_counts = [
        count_if(col("table_name") == t).alias(n) for t, n in count_aliases.items()
    ]
    return (
        changes.distinct()
        .groupBy("tx_id")
        .agg(
            *table_counts,
            count_if(col("op") == DELETE).alias("delete_count"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
            F.max("ts_ms").alias("commit_ms"),
            (F.max("capture_ms") - F.min("capture_ms")).alias("partial_ms"),
        )
    )


def find_capture_gaps(
    changes: DataFrame, threshold_ms: int, margin_ms: int
) -> DataFrame:
    """Find capture gaps over ``threshold_ms``, classified as an idle source or a stalled capture.

    Capture stalled if changes were committed during the gap, more than ``margin_ms`` from both
    ends. No gap fits inside a time bucket of width ``threshold_ms``, so only each bucket's first
    and last capture times are sorted: one row per bucket, regardless of change volume.
    """
    buckets = changes.groupBy(
        floor_div(col("capture_ms"), threshold_ms).alias("slot")
    ).agg(F.min("capture_ms").alias("first_ms"), F.max("capture_ms").alias("last_ms"))
    start = col("gap_start_ms")
    end = col("gap_end_ms")
    candidate_gaps = buckets.select(
        F.lag("last_ms").over(Window.orderBy("slot")).alias("gap_start_ms"),
        col("first_ms").alias("gap_end_ms"),
    )
    # Materialize the gaps so Spark knows their size and can broadcast them if they are small.
    gaps = materialize(candidate_gaps.where(end - start > threshold_ms))

    gap_buckets = sequence(floor_div(start, threshold_ms), floor_div(end, threshold_ms))
    pending_counts = (
        changes.withColumn("slot", floor_div(col("ts_ms"), threshold_ms))
        .join(gaps.withColumn("slot", explode(gap_buckets)), "slot")
        .where((col("ts_ms") - start > margin_ms) & (end - col("ts_ms") > margin_ms))
        .groupBy(start)
        .agg(count_distinct(*CHANGE_KEY).alias("waiting_changes"))
    )
    cause = when(isnull("waiting_changes"), "source_quiet").otherwise("capture_stalled")
    return gaps.join(pending_counts, "gap_start_ms", "left").select(
        start,
        end,
        zero_if_null("waiting_changes").alias("waiting_changes"),
        cause.alias("cause"),
    )


def hourly_volume(changes: DataFrame) -> DataFrame:
    """Return ``change_count`` per table and ``hour_start_ms``, omitting hours with no changes."""
    hour = floor_to(col("ts_ms"), HOUR_MS).alias("hour_start_ms")
    deduplicated = changes.select(*CHANGE_KEY, hour).distinct()
    return deduplicated.groupBy("table_name", "hour_start_ms").agg(
        F.count("*").alias("change_count")
    )


def fill_missing_hours(volume: DataFrame) -> DataFrame:
    """Zero-fill :func:`hourly_volume` so that each of a table's active days has all 24 hours."""
    hour = col("hour_start_ms")
    day = col("day_ms")
    counts_by_day = volume.groupBy(
        "table_name", floor_to(hour, DAY_MS).alias("day_ms")
    ).agg(map_from_entries(collect_list(struct(hour, "change_count"))).alias("counts"))
    hours = explode(sequence(day, day + DAY_MS - 1, lit(HOUR_MS)))
    count = zero_if_null(try_element_at("counts", hour)).alias("change_count")
    return counts_by_day.withColumn("hour_start_ms", hours).select(
        "table_name", hour, count
    )


def detect_rate_anomalies(
    changes: DataFrame, days: int = 7, factor: int = 3, tolerance: int = 10
) -> DataFrame:
    """Compare each hour with the median for that hour over the table's previous active ``days``.

    An hour is a ``spike`` or a ``drop`` if one value exceeds ``factor`` times the other by more
    than ``tolerance``, which prevents false alarms in low-volume hours.
    """
    lookback_window = (
        Window.partitionBy("table_name", pmod("hour_start_ms", lit(DAY_MS)))
        .orderBy("hour_start_ms")
        .rowsBetween(-days, -1)
    )
    recent_counts = sort_array(collect_list("change_count").over(lookback_window))
    count = col("change_count")
    baseline = col("baseline")
    verdict = (
        when(baseline.isNull(), "unknown")
        .when(count > factor * baseline + tolerance, "spike")
        .when(baseline > factor * count + tolerance, "drop")
        .otherwise("normal")
    )
    return (
        fill_missing_hours(hourly_volume(changes))
        .withColumn(
            "baseline", when(size(recent_counts) == days, get(recent_counts, days // 2))
        )
        .withColumn("verdict", verdict)
    )


def daily_key_sketches(changes: DataFrame) -> DataFrame:
    """Return ``log_rows`` and a theta sketch of the changed ids per table and ``change_day``.

    Theta sketches keep the smallest hashes, so unlike HyperLogLog their estimates are unaffected
    by row order or duplicates.
    """
    return changes.groupBy("table_name", utc_day(col("ts_ms")).alias("change_day")).agg(
        F.count("*").alias("log_rows"),
        theta_sketch_agg("id", SKETCH_SIZE_LOG2).alias("sketch"),
    )


def estimate_changed_rows(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge any subset of :func:`daily_key_sketches` to estimate ``changed_ids`` per group."""
    merged = theta_union_agg("sketch", SKETCH_SIZE_LOG2)
    return sketches.groupBy(*group_cols).agg(
        F.sum("log_rows").alias("log_rows"),
        theta_sketch_estimate(merged).alias("changed_ids"),
    )


def lag_quantiles(changes: DataFrame) -> DataFrame:
    """Return approximate p50, p95 and p99 and maximum commit-to-capture lag per table and day."""
    lag = col("capture_ms") - col("ts_ms")
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        lag, [p / 100 for p in percentiles], int(1 / QUANTILE_ERROR)
    )
    return changes.groupBy("table_name", utc_day(col("ts_ms")).alias("change_day")).agg(
        F.count("*").alias("row_count"),
        *(
            estimates[i].alias(f"p{percentile}_ms")
            for i, percentile in enumerate(percentiles)
        ),
        F.max(lag).alias("max_lag_ms"),
    )


def find_heavy_hitters(records: DataFrame, share: float) -> DataFrame:
    """Find source rows that account for at least ``share`` of all events, with estimated counts.

    The feed is parsed once and only sketches are shuffled. Their error is far below ``share / 4``,
    so every row at or above ``share`` is returned and no row below ``share / 2`` is.
    """
    key_cols = ("schema_name", "table_name", "id")
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(40 / share)
    events = extract_change_events(records).select(*key_cols)
    partial_sketches = (
        events.select(
            to_json(struct(*key_cols)).alias("row"), spark_partition_id().alias("task")
        )
        .groupBy(col("task") % SKETCH_GROUPS)
        .agg(
            F.count("*").alias("events"),
            expr(f"approx_top_k_accumulate(row, {max_tracked})").alias("sketch"),
        )
    )
    # Group by a constant so that an empty feed, which has no sketch to read, yields no rows.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("events").alias("total_events"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        merged.select(top_items, "total_events")
        .where(col("count") >= 0.75 * share * col("total_events"))
        .withColumn("row", from_json("item", events.schema))
        .select("row.*", col("count").alias("event_count"), "total_events")
    )
