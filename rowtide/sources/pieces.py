"""Split a table into bounded-size chunks that are stable across restarts."""

import hashlib
import json
from collections.abc import Iterator
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowtide.sources.files import HadoopPath, write_once

_FILE = "_metadata.file_path"
_ROW = "_metadata.row_index"

FilePosition = tuple[str, int]


def split_into_stable_chunks(
    df: DataFrame, max_rows: int, state_dir: HadoopPath
) -> list[DataFrame]:
    """Split ``df`` into contiguous chunks by file and row index. Each scans only its own files.

    The first call saves the chunk boundaries in ``state_dir``, and later calls reuse them. Rows
    not read directly from Parquet have no stable positions, so they are materialized there first.
    """
    try:
        df.select(_ROW)
    except AnalysisException:
        df = write_once(df, f"{state_dir.path}/rows")
    files_hash = hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()
    manifest_file = state_dir / "pieces.json"
    if not manifest_file.exists():
        row_counts = sorted(df.groupBy(_FILE).agg(F.max(_ROW) + 1).collect())
        manifest_file.create_text(
            json.dumps(
                {
                    "files": files_hash,
                    "cuts": list(_chunk_boundaries(row_counts, max_rows)),
                }
            )
        )
    manifest = json.loads(manifest_file.read_text())
    if manifest["files"] != files_hash:
        raise ValueError(
            f"the table's files have changed since it was cut up in {state_dir.path}"
        )
    return [
        _filter_position_range(df, start, end)
        for start, end in pairwise(manifest["cuts"])
    ]


def _chunk_boundaries(
    row_counts: list[FilePosition], max_rows: int
) -> Iterator[FilePosition]:
    """Yield the start position of each chunk, then the exclusive end of the last chunk."""
    start = 0
    for file, row_count in row_counts:
        yield from (
            (file, row_index) for row_index in range(start, row_count, max_rows)
        )
        start = (start - row_count) % max_rows
    yield from row_counts[-1:]


def _filter_position_range(
    df: DataFrame, start: FilePosition, end: FilePosition
) -> DataFrame:
    file, row_index = col(_FILE), col(_ROW)
    reached_start = (file > start[0]) | (row_index >= start[1])
    reached_end = (file == end[0]) & (row_index >= end[1])
    return df.where(file.between(start[0], end[0]) & reached_start & ~reached_end)
