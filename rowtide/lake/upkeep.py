"""Lake table maintenance that leaves rows unchanged: file compaction and schema evolution."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit
from pyspark.sql.types import StructType

from rowtide.lake.merge import MAX_PARTS, compact_keyed_table
from rowtide.lake.schema import check_evolution
from rowtide.lake.store import Lake, Part, Transaction, Version
from rowtide.session import map_concurrently

TARGET_FILE_BYTES = 128 * 2**20


def compact_files(lake: Lake, name: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition's small files into a few large ones, in a single commit.

    Files are only coalesced, so there is no shuffle, and a large partition uses one task per
    output file. A keyed table is deduplicated by key instead, after which it can be read without
    a shuffle.
    """
    with lake.transaction() as tx:
        if not tx.table(name).key:
            _compact_small_parts(tx, name, target_bytes, min_parts=1)
        elif not tx.table(name).is_settled:
            compact_keyed_table(tx, name)


def compact_if_needed(tx: Transaction) -> None:
    """Compact small parts accumulated by streaming appends. Keyed tables compact during merges."""
    for name in [name for name, table in tx.tables.items() if not table.key]:
        _compact_small_parts(tx, name, TARGET_FILE_BYTES, MAX_PARTS)


def files_per_partition(version: Version, name: str) -> DataFrame:
    """Count the data ``files`` holding each partition's rows, to show when compaction is needed."""
    table = version.table(name)
    partition_columns = [table.partition_by] if table.partition_by else []
    # A table without files has no file metadata column.
    file_path = col("_metadata.file_path") if table.parts else lit(None)
    return (
        version.stored(name)
        .groupBy(partition_columns)
        .agg(count_distinct(file_path).alias("files"))
    )


def evolve_schema(lake: Lake, name: str, schema: StructType) -> None:
    """Add nullable columns or widen types without rewriting data files.

    Any other change raises ``IncompatibleSchemaError`` and leaves the table untouched.
    """
    with lake.transaction() as tx:
        table = tx.table(name)
        if table.key:
            schema = StructType(
                [*schema, *(f for f in table.schema if f.name.startswith("_"))]
            )
        check_evolution(name, table.schema, schema)
        tx.tables[name] = replace(table, schema=schema)


def _compact_small_parts(
    tx: Transaction, name: str, target_bytes: int, min_parts: int
) -> None:
    """Compact the small parts of each partition that has at least ``min_parts`` of them."""
    table = tx.table(name)

    def get_target_file_count(parts: Sequence[Part]) -> int:
        return max(1, math.ceil(sum(part.size for part in parts) / target_bytes))

    def needs_compaction(parts: Sequence[Part]) -> bool:
        return len(parts) >= min_parts and sum(
            part.files for part in parts
        ) > get_target_file_count(parts)

    def rewrite_parts(parts: Sequence[Part]) -> list[Part]:
        df = tx.stored(name, parts).coalesce(get_target_file_count(parts))
        written_parts = tx.write(name, df, table.partition_by)
        return [
            replace(part, lsn_range=_merge_lsn_ranges(parts)) for part in written_parts
        ]

    small_parts: dict[str | None, list[Part]] = defaultdict(list)
    for part in table.parts:
        if part.size < part.files * target_bytes / 2:
            small_parts[part.partition].append(part)
    groups = list(filter(needs_compaction, small_parts.values()))
    for old_parts, new_parts in zip(
        groups, map_concurrently(tx.lake.spark, rewrite_parts, groups)
    ):
        tx.attach(name, new_parts, instead_of=old_parts)


def _merge_lsn_ranges(parts: Sequence[Part]) -> list[int] | None:
    if not all(part.lsn_range for part in parts):
        return None
    return [
        min(part.lsn_range[0] for part in parts),
        max(part.lsn_range[1] for part in parts),
    ]
