"""Data quality reports for loaded and staged data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StringType

from rowtide.functions.codec import encode
from rowtide.functions.numbers import zero_if_null
from rowtide.model import DELETE, SNAPSHOT_POSITION, ColumnSpec, TableHistory, TableSpec
from rowtide.operators.constraints import (
    TableDump,
    find_missing_parent_keys,
    count_duplicate_rows,
)
from rowtide.operators.envelope import rebuild_from_feed
from rowtide.operators.frames import union_with_label, union_all
from rowtide.operators.skew import lookup_join
from rowtide.operators.state import current_rows


def count_loaded_rows(table: TableHistory) -> DataFrame:
    """Return one row of counts for the snapshot, raw log, deduplicated log and current table."""
    key = table.spec.sole_key
    is_change = col("position") != SNAPSHOT_POSITION
    is_delete = (col("op") == DELETE).alias("gone")
    changes = table.rows().groupBy(key, "position", is_delete).count()
    key_counts = changes.groupBy(key).agg(
        F.sum(when(~is_change, col("count"))).alias("snapshot_rows"),
        F.sum(when(is_change, col("count"))).alias("log_rows"),
        count_if(is_change).alias("change_count"),
        (~max_by("gone", "position")).cast("int").alias("current_rows"),
    )
    return key_counts.agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in key_counts.columns[1:])
    )


def verify_feed(tables: Iterable[TableHistory], records: DataFrame) -> DataFrame:
    """Reconcile the tables a consumer would rebuild from ``records`` against the source tables.

    For each table, count the keys that are ``matching``, ``different``, ``missing`` (source only)
    or ``extra`` (consumer only).
    """

    def reconcile_table(table: TableHistory) -> DataFrame:
        keys = table.spec.keys
        values = struct(table.spec.value_names)
        source_rows = current_rows(table).select(*keys, values.alias("source"))
        consumer_rows = rebuild_from_feed(records, table.spec).select(
            *keys, values.alias("received")
        )
        source = col("source")
        received = col("received")
        return source_rows.join(consumer_rows, keys, "full").agg(
            count_if(source == received).alias("matching"),
            count_if(source != received).alias("different"),
            count_if(received.isNull()).alias("missing"),
            count_if(source.isNull()).alias("extra"),
        )

    return union_with_label(
        {table.spec.name: reconcile_table(table) for table in tables}
    )


def profile_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each column's null count, distinct count, top value frequency and max string length.

    All columns are counted in one shuffle. The key is unique, so its values are not shuffled.
    """

    def build_cell(column: ColumnSpec) -> Column:
        value = col(column.name)
        is_string = isinstance(column.type, StringType)
        encoded = (
            lit("")
            if column.name in spec.keys
            else encode(value, column.type).cast("string")
        )
        length = char_length(value) if is_string else lit(None).cast("int")
        name = lit(column.name).alias("column_name")
        return struct(name, encoded.alias("value"), length.alias("length"))

    cells = df.select(inline(array([build_cell(column) for column in spec.columns])))
    value_counts = cells.groupBy("column_name", "value", "length").count()
    # Emit a row for every column, even if the table is empty.
    column_names = df.sparkSession.tvf.explode(lit(spec.names)).toDF("column_name")
    is_key = col("column_name") == spec.sole_key
    row_count = zero_if_null(F.sum("count"))
    top_count = zero_if_null(F.max(when(isnotnull("value"), col("count"))))
    return (
        value_counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            row_count.alias("row_count"),
            zero_if_null(F.sum(when(isnull("value"), col("count")))).alias(
                "null_count"
            ),
            when(is_key, row_count).otherwise(count("value")).alias("distinct_count"),
            when(is_key, least(row_count, lit(1)))
            .otherwise(top_count)
            .alias("top_count"),
            F.max("length").alias("max_length"),
        )
    )


def find_staged_total_mismatches(orders: TableDump, items: TableDump) -> DataFrame:
    """Return staged orders whose valid total differs from the sum of their valid items."""
    amount = (items.typed("quantity") * items.typed("price")).alias("amount")
    valid_items = items.lines.select(col("order_id").alias("id"), amount).dropna()
    item_totals = valid_items.groupBy("id").agg(F.sum("amount").alias("summed"))
    order_totals = orders.lines.select(
        "id", orders.typed("total_amount").alias("total")
    ).dropna()
    return lookup_join(order_totals, item_totals, "id", "inner").where(
        col("total") != col("summed")
    )


def quality_report(
    dumps: Mapping[str, TableDump],
    extra_checks: Mapping[str, Mapping[str, DataFrame]] | None = None,
) -> DataFrame:
    """Return ``checked`` and ``failed`` row counts per table and check type.

    ``extra_checks`` adds business rules, given as their violating rows keyed by table and check
    name. All of a table's violations are summed in a single aggregation.
    """

    def build_table_report(dump: TableDump) -> DataFrame:
        failure_flags = [
            violated.cast("int").alias(check)
            for check, violated in dump.breaks().items()
        ]
        results = [
            dump.lines.select(lit(1).alias("checked"), *failure_flags),
            count_duplicate_rows(dump).toDF("unique"),
        ]
        foreign_keys = dump.spec.foreign_keys
        for column in foreign_keys:
            name = (
                "foreign_key"
                if len(foreign_keys) == 1
                else f"foreign_key_{column.name}"
            )
            missing_keys = find_missing_parent_keys(
                dump, column.name, dumps[column.parent]
            )
            results.append(missing_keys.select(col("uses").alias(name)))
        for name, violations in (extra_checks or {}).get(dump.spec.name, {}).items():
            results.append(violations.select(lit(1).alias(name)))
        combined = union_all(results)
        totals = combined.agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in combined.columns)
        )
        checks = totals.unpivot("checked", None, "check_name", "failed")
        return checks.select("check_name", "checked", "failed")

    return union_with_label(
        {name: build_table_report(dump) for name, dump in dumps.items()}
    )
