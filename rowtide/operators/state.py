"""Reconstruct a table's point-in-time state from its snapshot and change log.

A row's changes are ordered by log position only: commit times can tie or go backwards, and arrival
order is arbitrary. Duplicates and hot-key changes are reduced map-side before the single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    row_number,
    struct,
    when,
)

from rowtide.functions.logic import is_distinct_from
from rowtide.model import (
    CREATE,
    DELETE,
    SNAPSHOT_POSITION,
    UPDATE,
    TableHistory,
    TableSpec,
    old,
)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, breaking ties arbitrarily.

    Spark also applies the rank filter before the shuffle (a partial ``WindowGroupLimit``), so
    each task emits one row per key and a hot key cannot skew a partition. Unlike ``max_by`` over
    a struct, this also allows unused columns to be pruned.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    ranked_df = df.withColumn("_rank", row_number().over(window))
    return ranked_df.where(col("_rank") == 1).drop("_rank")


def row_image(columns: Sequence[str]) -> Column:
    """Return a change's after image as a struct, or null for a delete."""
    return when(col("op") != DELETE, struct(*columns))


def image_columns(image: str, spec: TableSpec, as_old: bool = False) -> list[Column]:
    """Return the value columns of a row image, prefixed with ``old_`` if ``as_old`` is set."""
    return [
        col(image)[name].alias(old(name) if as_old else name)
        for name in spec.value_names
    ]


def current_rows(history: TableHistory) -> DataFrame:
    """Return the current table state. ``last_lsn`` is null for rows untouched since the snapshot."""
    spec = history.spec
    versions_df = history.rows().select(
        *spec.names, "position", (col("op") == DELETE).alias("_gone")
    )
    last_lsn = nullif("position", lit(SNAPSHOT_POSITION)).alias("last_lsn")
    latest_df = get_latest_per_key(versions_df, spec.keys, "position")
    return latest_df.where(~col("_gone")).select(*spec.names, last_lsn)


def rows_as_of(history: TableHistory, as_of_ms: int) -> DataFrame:
    """Return the table state after applying the changes committed at or before ``as_of_ms``."""
    return current_rows(history.where(col("ts_ms") <= as_of_ms))


def compare_states(
    history: TableHistory, before_filter: Column, after_filter: Column
) -> DataFrame:
    """Compute each key's row image in two table states in a single pass, null where absent.

    Each state is defined by a predicate that selects the log rows it includes.
    """

    def latest_image(log_filter: Column) -> Column:
        is_included = log_filter | (col("position") == SNAPSHOT_POSITION)
        return max_by(
            row_image(history.spec.value_names), when(is_included, col("position"))
        )

    return (
        history.where(before_filter | after_filter)
        .rows()
        .groupBy(history.spec.keys)
        .agg(
            latest_image(before_filter).alias("before"),
            latest_image(after_filter).alias("after"),
        )
    )


def net_changes(history: TableHistory, from_ms: int, to_ms: int) -> DataFrame:
    """Return the minimal change set between the table states at ``from_ms`` and ``to_ms``."""
    spec, commit_ms = history.spec, col("ts_ms")
    op = when(isnull("before"), CREATE).when(isnull("after"), DELETE).otherwise(UPDATE)
    states_df = compare_states(history, commit_ms <= from_ms, commit_ms <= to_ms)
    return states_df.where(is_distinct_from(col("before"), col("after"))).select(
        *spec.keys,
        op.alias("op"),
        *image_columns("after", spec),
        *image_columns("before", spec, as_old=True),
    )


def to_weighted_deltas(changes_df: DataFrame) -> DataFrame:
    """Explode changes into rows with ``weight`` -1 for ``before`` and +1 for ``after`` images.

    Weighted counts and sums over the result give the incremental update to any grouped total.
    """
    weighted_images = [
        struct(col(image).alias("row"), lit(weight).alias("weight"))
        for image, weight in (("before", -1), ("after", 1))
    ]
    other_columns = [
        name for name in changes_df.columns if name not in ("before", "after")
    ]
    exploded_df = changes_df.select(*other_columns, inline(array(weighted_images)))
    return exploded_df.where(isnotnull("row")).select(*other_columns, "row.*", "weight")


def compact_log(log_df: DataFrame, spec: TableSpec, horizon_ms: int) -> DataFrame:
    """Keep each key's latest change up to the horizon and all later changes, deduplicated.

    The table can still be reconstructed for any time from the horizon on. Deletes are kept as
    tombstones; otherwise the snapshot and late-arriving changes would resurrect their rows.
    """
    post_horizon_lsn = when(col("ts_ms") > horizon_ms, col("lsn"))
    tagged_df = log_df.withColumn("_kept_apart", post_horizon_lsn)
    return get_latest_per_key(tagged_df, [*spec.keys, "_kept_apart"], "lsn").select(
        log_df.columns
    )
