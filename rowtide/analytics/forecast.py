"""Forecast hourly change volume per table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    greatest,
    least,
    lit,
    median,
    pmod,
    sequence,
    sqrt,
    when,
)

from rowtide.functions.numbers import zero_if_null
from rowtide.functions.times import DAY_MS, HOUR_MS, WEEK_MS, floor_div
from rowtide.session import materialize

# An hour more than this many standard deviations from the baseline is treated as an incident.
INCIDENT_DEVIATIONS = 3
# Day-to-day variation in hourly volume beyond Poisson noise, as a fraction of the baseline.
BASELINE_SPREAD = 0.25
# Pseudo-count of changes that shrinks each weekday factor towards 1.
WEEKDAY_PRIOR = 50


def forecast_volume(
    volume: DataFrame, tables: Sequence[str], from_ms: int, hours: int
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` volume per table for ``hours`` from ``from_ms``.

    The forecast is the table's mean volume for that hour of day times a weekday factor. It is
    fitted on all weeks before ``from_ms``, after clipping spikes and outages, which do not recur.
    Weeks with no changes are excluded because they carry no information about seasonality.
    ``volume`` is the output of :func:`rowtide.analytics.traffic.hourly_volume`, which aggregates
    the logs, so this function processes only one row per table and hour.
    """
    hour = col("hour_start_ms")
    count = col("change_count")
    volume = materialize(volume)
    training_weeks = volume.where(
        (hour < from_ms) & col("table_name").isin(list(tables))
    ).select(
        "table_name",
        (hour - pmod(hour - from_ms, lit(WEEK_MS))).alias("start"),
        lit(WEEK_MS).alias("span"),
    )
    horizon = volume.sparkSession.tvf.explode(lit(list(tables))).select(
        "col", lit(from_ms), lit(hours * HOUR_MS)
    )
    hour_starts = sequence("start", col("start") + col("span") - HOUR_MS, lit(HOUR_MS))
    calendar = (
        training_weeks.distinct()
        .union(horizon)
        .select("table_name", explode(hour_starts).alias("hour_start_ms"))
        .join(volume, ["table_name", "hour_start_ms"], "left")
    )
    table_window = Window.partitionBy("table_name")
    hour_window = Window.partitionBy("table_name", pmod(hour, lit(DAY_MS)))
    weekday_window = Window.partitionBy(
        "table_name", pmod(floor_div(hour, DAY_MS), lit(7))
    )

    # Ignore hours before a table's first change; later hours with no changes count as zero.
    first_seen = F.min(when(count.isNotNull(), hour)).over(table_window)
    observed, baseline = col("seen"), col("usual")
    tolerance = INCIDENT_DEVIATIONS * sqrt(
        1 + baseline + (BASELINE_SPREAD * baseline) ** 2
    )
    capped = when(
        observed.isNotNull(),
        greatest(least(observed, baseline + tolerance), baseline - tolerance),
    )
    # Exact decimal arithmetic makes the sums, and therefore the forecasts, independent of row order.
    fitted = (
        calendar.withColumn(
            "seen", when((hour >= first_seen) & (hour < from_ms), zero_if_null(count))
        )
        .withColumn("usual", median(observed).over(hour_window))
        .withColumn("capped", capped.cast("decimal(24, 4)"))
        .withColumn("profile", zero_if_null(avg("capped").over(hour_window)))
    )
    observed_total = zero_if_null(F.sum("capped").over(weekday_window))
    expected_total = zero_if_null(
        F.sum(when(observed.isNotNull(), col("profile"))).over(weekday_window)
    )
    weekday_factor = (observed_total + WEEKDAY_PRIOR).cast("double") / (
        expected_total + WEEKDAY_PRIOR
    ).cast("double")
    return fitted.select(
        "table_name",
        hour,
        (col("profile").cast("double") * weekday_factor).alias("forecast"),
        zero_if_null(count).alias("actual"),
    ).where(hour >= from_ms)
