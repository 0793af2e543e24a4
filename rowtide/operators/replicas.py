"""Reconcile a downstream replica with its source table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rowtide.functions.logic import is_distinct_from, first_match
from rowtide.functions.numbers import zero_if_null
from rowtide.model import TableSpec


def find_discrepancies(
    source_df: DataFrame, replica_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return one row per ``missing``, ``extra``, ``doubled`` or ``different`` key in the replica.

    ``differing`` lists the columns in which any replica row differs from the source, and the
    source values are included. Replica rows are first aggregated to each column's min and max
    per key, so the join is one-to-one regardless of duplicates.
    """

    def column_stats(name: str) -> Column:
        return struct(
            F.min(name).alias("least"),
            F.max(name).alias("greatest"),
            count(name).alias("filled"),
        )

    def has_mismatch(name: str) -> Column:
        stats, value = col(f"_copy_{name}"), col(name)
        has_unexpected_null = value.isNotNull() & (
            stats["filled"] < col("replica_rows")
        )
        return (
            is_distinct_from(stats["least"], value)
            | is_distinct_from(stats["greatest"], value)
            | has_unexpected_null
        )

    replica_stats_df = replica_df.groupBy(spec.sole_key).agg(
        count("*").alias("replica_rows"),
        *(column_stats(name).alias(f"_copy_{name}") for name in spec.value_names),
    )
    flagged_source_df = source_df.select(*spec.names, lit(True).alias("_in_source"))
    in_both = isnotnull("_in_source") & isnotnull("replica_rows")
    differing_columns = concat_ws(
        ",", *(when(has_mismatch(name), name) for name in spec.value_names)
    )
    discrepancy_type = first_match(
        [
            (isnull("replica_rows"), "missing"),
            (isnull("_in_source"), "extra"),
            (col("replica_rows") > 1, "doubled"),
            (col("differing") != "", "different"),
        ]
    )
    return (
        flagged_source_df.join(replica_stats_df, spec.sole_key, "full")
        .withColumn("differing", when(in_both, differing_columns))
        .where(discrepancy_type.isNotNull())
        .select(
            spec.sole_key,
            discrepancy_type.alias("problem"),
            zero_if_null("replica_rows").alias("replica_rows"),
            "differing",
            *spec.value_names,
        )
    )


def plan_repairs(
    source_df: DataFrame, replica_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the ``insert``, ``delete`` or ``replace`` per key that brings the replica in sync."""
    discrepancy_type = col("problem")
    repair_action = when(discrepancy_type == "missing", "insert").when(
        discrepancy_type == "extra", "delete"
    )
    return find_discrepancies(source_df, replica_df, spec).select(
        spec.sole_key,
        repair_action.otherwise("replace").alias("remedy"),
        *spec.value_names,
        col("replica_rows").alias("removed_rows"),
    )
