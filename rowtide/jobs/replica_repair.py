"""Reconcile a table replica with its source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowtide.lake import Lake
from rowtide.model import TableSpec
from rowtide.operators.replicas import find_discrepancies, plan_repairs
from rowtide.operators.skew import lookup_join
from rowtide.session import materialize


def repair_replica(
    source: DataFrame, replica: DataFrame, spec: TableSpec, lake: Lake
) -> DataFrame:
    """Update the lake table ``spec.name`` to match ``source`` and return the applied repairs.

    If the table does not exist, it is initialized from ``replica``. The repaired table is verified
    against the source and committed only if they match. The table is not rewritten if no repairs
    are needed.
    """
    source = materialize(source)
    with lake.transaction() as tx:
        if spec.name not in tx.tables:
            tx.append(spec.name, replica)
    with lake.transaction() as tx:
        stored = tx.read(spec.name)
        repairs = materialize(plan_repairs(source, stored, spec))
        if not repairs.isEmpty():
            unchanged_rows = lookup_join(
                stored, repairs.select(spec.sole_key), spec.sole_key, "left_anti"
            )
            repaired_rows = repairs.where(col("remedy") != "delete").select(spec.names)
            tx.replace(spec.name, repaired_rows.unionByName(unchanged_rows))
            if not find_discrepancies(source, tx.read(spec.name), spec).isEmpty():
                raise RuntimeError(f"{spec.name!r} would still differ from its source")
    return repairs
