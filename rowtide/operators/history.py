"""Derive versions, before images, validity periods and audits from changes in log order.

Duplicate changes count once. Hot keys are split by :class:`rowtide.operators.ordered.KeyOrder`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)

from rowtide.functions.codec import encode
from rowtide.functions.logic import all_of, is_distinct_from, first_match
from rowtide.model import (
    CREATE,
    DELETE,
    SNAPSHOT_POSITION,
    UPDATE,
    ColumnSpec,
    TableHistory,
    TableSpec,
    old,
)
from rowtide.operators.ordered import (
    KeyOrder,
    following,
    last_before,
    previous,
    sum_before,
)
from rowtide.operators.skew import find_hot_keys, lookup_join
from rowtide.operators.state import image_columns, get_latest_per_key, row_image


def number_row_versions(table: TableHistory) -> DataFrame:
    """Number each row's versions from 1 across the snapshot and log, and flag the latest."""
    spec = table.spec
    columns = ["op", "lsn", "ts_ms", *spec.value_names]
    order, history = _prepare_ordered_history(table, columns)
    return order.scan(
        history, earlier=sum_before(lit(1)), next=following("position")
    ).select(
        spec.sole_key,
        (col("earlier") + 1).alias("version_no"),
        *columns,
        isnull("next").alias("is_latest"),
    )


def rebuild_before_images(table: TableHistory) -> DataFrame:
    """Rebuild the before image of every change, even if the source did not send one.

    If the source did send one, ``agrees`` indicates whether the two match. A mismatch means that
    an intermediate change was lost.
    """
    spec = table.spec
    old_columns = [old(name) for name in spec.value_names]
    had_row = isnotnull("before")
    images_match = all_of(
        col("before")[name].eqNullSafe(col(old(name))) for name in spec.value_names
    )
    return _with_before_image(table, ["has_old", *old_columns]).select(
        col("position").alias("lsn"),
        spec.sole_key,
        "op",
        had_row.alias("had_row"),
        *image_columns("before", spec, as_old=True),
        when(col("has_old"), had_row & images_match).alias("agrees"),
    )


def build_column_audit_trail(table: TableHistory) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings.

    Uses the source's before image, falling back to the one rebuilt from the history. Updates with
    neither are skipped.
    """
    spec = table.spec

    def build_audit_entry(column: ColumnSpec) -> Column:
        name = column.name
        old_value = when(col("has_old"), col(old(name))).otherwise(col("before")[name])
        return struct(
            lit(name).alias("column_name"),
            encode(old_value, column.type).cast("string").alias("old_value"),
            encode(col(name), column.type).cast("string").alias("new_value"),
        )

    changes = _with_before_image(
        table, ["tx_id", "ts_ms", "has_old", *map(old, spec.value_names)]
    )
    header_columns = [spec.sole_key, col("position").alias("lsn"), "tx_id", "ts_ms"]
    return (
        changes.where((col("op") == UPDATE) & (col("has_old") | isnotnull("before")))
        .select(
            *header_columns,
            inline(array([build_audit_entry(column) for column in spec.values])),
        )
        .where(is_distinct_from(col("old_value"), col("new_value")))
        .select(
            spec.sole_key,
            "lsn",
            "column_name",
            "tx_id",
            "ts_ms",
            "old_value",
            "new_value",
        )
    )


def find_sequence_violations(table: TableHistory) -> DataFrame:
    """Find operations that are invalid given the row's prior state, indicating a lost change."""
    order, history = _prepare_ordered_history(table, ["op"])
    op = col("op")
    row_existed = coalesce(col("earlier.op") != DELETE, lit(False))
    violation = first_match(
        [
            (~op.isin(CREATE, UPDATE, DELETE), "unknown_op"),
            ((op == CREATE) & row_existed, "create_on_present"),
            ((op == UPDATE) & ~row_existed, "update_on_absent"),
            ((op == DELETE) & ~row_existed, "delete_on_absent"),
        ]
    )
    return (
        order.scan(history, earlier=previous("op", "position"))
        .where(_is_change() & violation.isNotNull())
        .select(
            table.spec.sole_key,
            col("position").alias("lsn"),
            violation.alias("problem"),
            _position_to_lsn(col("earlier.position")).alias("previous_lsn"),
        )
    )


def build_validity_periods(
    table: TableHistory, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one row per period in which a row existed with unchanged ``tracked_columns``.

    ``to_lsn`` and ``to_ms`` come from the change that closed the period. ``successor`` holds that
    change's tracked values, or null if it was a delete.
    """
    order, history = _prepare_ordered_history(
        table, ["op", "lsn", "ts_ms", *tracked_columns]
    )
    state = row_image(tracked_columns).alias("state")
    transitions = order.scan(history, earlier=previous(state)).where(
        is_distinct_from(state, col("earlier.state"))
    )
    row_exists = col("op") != DELETE
    periods = order.scan(
        transitions,
        earlier_periods=sum_before(row_exists.cast("int")),
        end=following("lsn", "ts_ms", state),
    )
    return periods.where(row_exists).select(
        table.spec.sole_key,
        (col("earlier_periods") + 1).alias("version_no"),
        *tracked_columns,
        col("lsn").alias("from_lsn"),
        col("ts_ms").alias("from_ms"),
        col("end.lsn").alias("to_lsn"),
        col("end.ts_ms").alias("to_ms"),
        isnull("end").alias("is_current"),
        (~_is_change()).alias("from_snapshot"),
        col("end.state").alias("successor"),
    )


def build_scd_type2(table: TableHistory, tracked_columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 table: each version of ``tracked_columns`` with its validity period."""
    return build_validity_periods(table, tracked_columns).drop(
        "from_snapshot", "successor"
    )


def summarize_transitions(table: TableHistory, column: str) -> DataFrame:
    """Count transitions between values of ``column`` and summarize the time in the prior value.

    Periods that began before the snapshot have an unknown duration and are counted but not timed.
    """
    duration_ms = when(~col("from_snapshot"), col("to_ms") - col("from_ms"))
    return (
        build_validity_periods(table, [column])
        .where(isnotnull("successor"))
        .groupBy(
            col(column).alias(f"from_{column}"),
            col("successor")[column].alias(f"to_{column}"),
        )
        .agg(
            count("*").alias("transition_count"),
            count(duration_ms).alias("timed_count"),
            avg(duration_ms).alias("mean_ms"),
            F.max(duration_ms).alias("max_ms"),
        )
    )


def join_as_of(
    changes: DataFrame, foreign_key: str, parent: TableHistory, columns: Sequence[str]
) -> DataFrame:
    """Join each distinct change to its parent row as of the change's ``lsn``.

    The added ``parent`` struct holds ``columns`` and the ``lsn`` that wrote them, and is null if
    the parent did not exist then. Changes and parent versions are sorted into one timeline per
    parent and the latest version is forward-filled, which avoids joining to every version.
    """
    version = struct(*columns, _position_to_lsn(col("position")).alias("lsn"))
    parent_versions = parent.rows().select(
        col(parent.spec.sole_key).alias("_key"),
        "position",
        lit(0).alias("_side"),
        # The outer struct prevents the forward fill from skipping a delete as a null value.
        struct(when(col("op") != DELETE, version).alias("row")).alias("_version"),
    )
    keyed_changes = changes.where(isnotnull(foreign_key)).withColumns(
        {"_key": col(foreign_key), "position": col("lsn"), "_side": lit(1)}
    )
    # The hash is only a salt, to distribute changes with the same parent and LSN.
    timeline = parent_versions.unionByName(
        keyed_changes, allowMissingColumns=True
    ).withColumn("_spread", xxhash64(*changes.columns))
    order = KeyOrder.measure(timeline, ["_key"], ["position", "_side", "_spread"])
    joined = (
        order.scan(order.distinct(timeline), _then=last_before(col("_version")))
        .where(col("_side") == 1)
        .select(*changes.columns, col("_then.row").alias("parent"))
    )
    null_key_changes = changes.where(isnull(foreign_key)).distinct()
    return joined.unionByName(null_key_changes, allowMissingColumns=True)


def compute_daily_net_changes(
    table: TableHistory, day: Column, columns: Sequence[str]
) -> DataFrame:
    """Return each row's net change per ``day`` as ``before`` and ``after`` images of ``columns``.

    Snapshot rows have a null day. A day is ignored if an earlier day has a later log position for
    that row. The input is reduced to one row per key and day before the window is applied.
    """
    key = table.spec.sole_key
    history = table.rows().select(
        key,
        when(_is_change(), day).alias("day"),
        "position",
        row_image(columns).alias("after"),
    )
    day_window = Window.partitionBy(key).orderBy(asc_nulls_first("day"))
    return (
        get_latest_per_key(history, [key, "day"], "position")
        .withColumn("_newest", F.max("position").over(day_window))
        .where(col("position") == col("_newest"))
        .select(key, "day", lag("after").over(day_window).alias("before"), "after")
    )


def find_largest_transaction(log: DataFrame, spec: TableSpec) -> int | None:
    """Return the ``tx_id`` that changed the most rows (lowest on a tie); None for an empty log."""
    row_counts = log.groupBy("tx_id").agg(count_distinct(spec.sole_key).alias("rows"))
    largest = row_counts.orderBy(desc("rows"), "tx_id").first()
    return largest["tx_id"] if largest else None


def plan_transaction_rollback(table: TableHistory, tx_id: int | None) -> DataFrame:
    """Build a rollback plan with a ``remedy`` and the prior values for each affected row.

    The remedy is ``restore`` or ``remove``, or ``conflict`` if another transaction has since
    changed the row, which requires manual resolution.
    """
    spec = table.spec
    target_tx_id = lit(tx_id).cast("bigint")
    tx_changes = table.log.where(col("tx_id") == target_tx_id)
    affected_keys = tx_changes.groupBy(spec.sole_key).agg(F.min("lsn").alias("_first"))
    history = lookup_join(
        table.rows(),
        affected_keys,
        spec.sole_key,
        "inner",
        find_hot_keys(table.log, spec.sole_key),
    )
    position = col("position")
    first_lsn = col("_first")
    rollback_states = history.groupBy(spec.sole_key).agg(
        max_by(row_image(spec.value_names), when(position < first_lsn, position)).alias(
            "prior"
        ),
        bool_or((position > first_lsn) & (col("tx_id") != target_tx_id)).alias(
            "changed_since"
        ),
    )
    action = when(col("changed_since"), "conflict").when(isnull("prior"), "remove")
    return rollback_states.select(
        spec.sole_key,
        target_tx_id.alias("tx_id"),
        action.otherwise("restore").alias("remedy"),
        *image_columns("prior", spec),
    )


def sample_histories(
    log: DataFrame, spec: TableSpec, share: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction ``share`` of the keys and return all their distinct changes.

    Sampling hashes only the key and the seed, so it is deterministic across runs and stable as
    the log grows.
    """
    normalized_hash = pmod(xxhash64(lit(seed), spec.sole_key), lit(2**32)) / 2**32
    return log.where(normalized_hash < share).distinct()


def _is_change() -> Column:
    return col("position") != SNAPSHOT_POSITION


def _position_to_lsn(position: Column) -> Column:
    return nullif(position, lit(SNAPSHOT_POSITION))


def _prepare_ordered_history(
    table: TableHistory, columns: Sequence[str]
) -> tuple[KeyOrder, DataFrame]:
    """Return the scan order and the deduplicated history with its key, position and ``columns``."""
    key = table.spec.sole_key
    positions = table.log.select(key, col("lsn").alias("position"))
    order = KeyOrder.measure(positions, [key], ["position"])
    return order, order.distinct(table.rows().select(key, "position", *columns))


def _with_before_image(table: TableHistory, columns: Sequence[str]) -> DataFrame:
    """Return distinct changes with their values, ``columns`` and the rebuilt ``before`` image."""
    value_names = table.spec.value_names
    order, history = _prepare_ordered_history(table, ["op", *value_names, *columns])
    with_previous = order.scan(
        history, earlier=previous(row_image(value_names).alias("row"))
    )
    return with_previous.where(_is_change()).withColumn("before", col("earlier.row"))
