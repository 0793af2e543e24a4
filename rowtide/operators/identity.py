"""Primary key lineage and entity resolution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rowtide.model import (
    CREATE,
    DELETE,
    TableHistory,
    TableSpec,
    old,
    snapshot_to_changes,
)
from rowtide.operators.graphs import find_connected_components, resolve_chains
from rowtide.operators.ordered import KeyOrder, min_after
from rowtide.operators.skew import find_hot_keys, lookup_join
from rowtide.operators.state import get_latest_per_key
from rowtide.session import materialize


def find_key_changes(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Find primary key changes: LSNs with one deleted key, one created key and no other changes."""
    op = col("op")

    def get_single_key(op_code: str) -> Column:
        key = when(op == op_code, col(spec.sole_key))
        return when(F.min(key) == F.max(key), F.min(key))

    by_lsn = log.groupBy("lsn").agg(
        get_single_key(DELETE).alias("old_id"),
        get_single_key(CREATE).alias("new_id"),
        bool_and(op.isin(CREATE, DELETE)).alias("nothing_else"),
    )
    return by_lsn.where("nothing_else").dropna().select("lsn", "old_id", "new_id")


def trace_key_lineage(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each key change with the row's final key and whether the row was deleted.

    A chain continues at the new key's next delete if that is also a key change. Chains link LSNs
    rather than keys, so returning to an earlier key does not create a cycle.
    """
    key_changes = find_key_changes(log, spec).withColumn("_key", col("new_id"))
    deletes = log.where(col("op") == DELETE).select(
        col(spec.sole_key).alias("_key"), "lsn"
    )
    creates_and_deletes = log.where(col("op").isin(CREATE, DELETE))
    order = KeyOrder.measure(
        creates_and_deletes.select(col(spec.sole_key).alias("_key"), "lsn"),
        ["_key"],
        ["lsn"],
    )
    timeline = order.distinct(
        key_changes.unionByName(deletes, allowMissingColumns=True)
    )
    delete_lsn = when(isnull("new_id"), col("lsn"))
    key_changes = materialize(
        order.scan(timeline, next=min_after(delete_lsn))
        .where(isnotnull("new_id"))
        .select(col("lsn").alias("node"), "old_id", "new_id", "next")
    )
    outcome = struct(
        col("new_id").alias("final_id"), isnotnull("next").alias("deleted")
    )
    resolved = resolve_chains(key_changes.withColumn("outcome", outcome))
    lineage = key_changes.join(resolved, "node").withColumnRenamed("node", "lsn")
    return lineage.select(
        "lsn", "old_id", "new_id", "outcome.final_id", "hops", "outcome.deleted"
    )


def find_erased_keys(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Find keys whose row was ultimately deleted, either directly or after key changes."""
    deleted_keys = (
        get_latest_per_key(log, spec.keys, "lsn")
        .where(col("op") == DELETE)
        .select(spec.sole_key, "lsn")
    )
    successors = deleted_keys.withColumnRenamed(spec.sole_key, "old_id").join(
        find_key_changes(log, spec), ["lsn", "old_id"], "left"
    )
    links = successors.select(
        col("old_id").alias("node"),
        col("new_id").alias("next"),
        isnull("new_id").alias("outcome"),
    )
    return (
        resolve_chains(links).where("outcome").select(col("node").alias(spec.sole_key))
    )


def redact_erased_pii(table: TableHistory, pii_columns: Sequence[str]) -> DataFrame:
    """Return the full history with ``pii_columns`` set to null in both images for erased keys."""
    spec = table.spec
    history = snapshot_to_changes(table.snapshot, spec, table.snapshot_ms).unionByName(
        table.log.distinct()
    )
    erased_keys = find_erased_keys(table.log, spec).withColumn("erased", lit(True))
    flagged = lookup_join(
        history, erased_keys, spec.sole_key, hot=find_hot_keys(table.log, spec.sole_key)
    )
    redacted_columns = {
        name: when(isnull("erased"), col(name))
        for name in [*pii_columns, *map(old, pii_columns)]
    }
    return flagged.withColumns({**redacted_columns, "erased": isnotnull("erased")})


def resolve_identities(table: TableHistory, match_key: Column) -> DataFrame:
    """Group all keys that ever shared a non-null ``match_key`` value, directly or transitively.

    Each key is linked to the smallest key with the same value, so a very common value adds one
    edge per row rather than one per pair of rows.
    """
    key = table.spec.sole_key
    node_values = table.rows().select(col(key).alias("node"), match_key.alias("link"))
    non_null_values = node_values.where(isnotnull("link"))
    shared_values = (
        non_null_values.groupBy("link")
        .agg(F.min("node").alias("a"), F.max("node").alias("last"))
        .where(col("a") != col("last"))
    )
    edges = lookup_join(non_null_values, shared_values, "link", "inner").select(
        "a", col("node").alias("b")
    )
    components = find_connected_components(edges)
    sizes = components.groupBy("root").agg((count("*") + 1).alias("group_size"))
    grouped = lookup_join(components, sizes, "root").unionByName(
        sizes.withColumn("node", col("root"))
    )
    all_nodes = node_values.select("node").distinct()
    return all_nodes.join(grouped, "node", "left").select(
        col("node").alias(key),
        coalesce("root", "node").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
