"""Schema drift detection for source tables, using only their change events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    map_keys,
    sort_array,
    when,
)

from rowtide.functions import json_values as js
from rowtide.functions.codec import json_kind
from rowtide.functions.logic import any_of, first_match
from rowtide.model import DELETE, ColumnSpec, TableSpec
from rowtide.operators.events import extract_change_events, is_of


def detect_schema_changes(records: DataFrame) -> DataFrame:
    """Return each column set observed for a table and how it differs from the previous version.

    ``added`` and ``removed`` are null for a table's first version. Events are aggregated to one row
    per column set first, so the window runs over schema versions rather than individual events.
    """

    def join_names(column_names: Column) -> Column:
        return array_join(column_names, ",")

    column_names = col("names")
    schema_versions = (
        _with_after_image_map(records)
        .groupBy(
            "schema_name", "table_name", sort_array(map_keys("row")).alias("names")
        )
        .agg(
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
            count("*").alias("record_count"),
        )
    )
    version_window = Window.partitionBy("schema_name", "table_name").orderBy(
        "first_lsn", join_names(column_names)
    )
    previous_names = lag(column_names).over(version_window)
    return schema_versions.select(
        "schema_name",
        "table_name",
        join_names(column_names).alias("column_names"),
        "first_lsn",
        "last_lsn",
        "record_count",
        join_names(array_except(column_names, previous_names)).alias("added"),
        join_names(array_except(previous_names, column_names)).alias("removed"),
    )


def detect_type_drift(records: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Classify each column's observed JSON types as ``ok``, ``conflict`` or ``added``."""
    observed_types = (
        _with_after_image_map(records)
        .where(any_of(map(is_of, specs)))
        .select("table_name", "lsn", explode("row").alias("field_name", "value"))
        .groupBy(
            "table_name",
            "field_name",
            js.get_json_type(col("value")).alias("json_kind"),
        )
        .agg(count("*").alias("record_count"), F.min("lsn").alias("first_lsn"))
    )
    verdict = first_match(
        (
            (col("table_name") == spec.name) & (col("field_name") == column.name),
            _classify_json_kind(column),
        )
        for spec in specs
        for column in spec.columns
    )
    return observed_types.withColumn("verdict", coalesce(verdict, lit("added")))


def _with_after_image_map(records: DataFrame) -> DataFrame:
    """Return non-delete events with the after image as the map column ``row``."""
    upserts = extract_change_events(records).where(col("op") != DELETE)
    return upserts.withColumn("row", js.get_all_members(col("event"), "$.after"))


def _classify_json_kind(column: ColumnSpec) -> Column:
    allowed_types = [json_kind(column.type), *([] if column.required else ["null"])]
    return when(col("json_kind").isin(allowed_types), "ok").otherwise("conflict")
