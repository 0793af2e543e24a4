"""Keyed lake tables of grouped totals, maintained incrementally from inserts and retractions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rowtide.functions.numbers import sum_amounts
from rowtide.lake.merge import upsert
from rowtide.lake.store import Transaction


def add_to_totals(
    tx: Transaction, name: str, changes_df: DataFrame, group_column: str, amount: Column
) -> DataFrame:
    """Apply changes with a ``weight`` of 1 or -1 to each group's ``row_count`` and ``total``.

    Only groups whose aggregates change are read and upserted. Returns their updated rows.
    """

    def sum_by_group(df: DataFrame) -> DataFrame:
        aggregates = F.sum("row_count").alias("row_count"), sum_amounts("total").alias(
            "total"
        )
        return df.groupBy(group_column).agg(*aggregates)

    weight = col("weight").cast("bigint")
    delta_columns = {
        "row_count": weight,
        "total": when(weight > 0, amount).otherwise(-amount),
    }
    totals_df = sum_by_group(changes_df.withColumns(delta_columns)).where(
        "row_count != 0 OR total != 0"
    )
    if name in tx.tables:
        delta_df = tx.stage(totals_df)
        totals_df = sum_by_group(
            tx.read(name, among=delta_df.select(group_column)).unionByName(delta_df)
        )
    return upsert(tx, name, totals_df, [group_column], deleted=col("row_count") == 0)
