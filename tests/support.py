"""Helpers shared by the tests."""

import json
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.operators import skew
from rowtide.session import build_session

Rows = DataFrame | pa.Table | Iterable[Any]

# Sentinel returned by :func:`parse_body` for text that does not start with strict JSON.
MALFORMED = object()


def data_dir(scale: str) -> str:
    """Return the sample data folder for a scale factor, such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def start_session(warehouse: Path) -> SparkSession:
    """Start a local session in a DST time zone. Results must not depend on the time zone."""
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(warehouse),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("rowtide-tests", "local[*]", options)


@contextmanager
def splitting_small_groups() -> Iterator[None]:
    """Lower the hot-key and broadcast thresholds so even tiny tables trigger skew handling."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SAMPLE_RATE", 1.0)
        patch.setattr(skew, "MIN_HOT_ROWS", 3)
        patch.setattr(skew, "MAX_BROADCAST_ROWS", 50)
        yield


def run_concurrently(
    request: pytest.FixtureRequest, action: Callable[[str], Any]
) -> dict[str, Future]:
    """Run ``action`` for the ``name`` of every selected test that uses the requesting fixture.

    Small Spark jobs spend most of their time waiting, so running them concurrently is much faster.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(action, name) for name in names}


def create_arrow_table(
    rows: Sequence[dict | tuple], schema: StructType | str
) -> pa.Table:
    """Build an Arrow table from rows. Fields missing from a dict row are set to null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_parquet_atomically(table: pa.Table, folder: Path) -> None:
    """Atomically add a Parquet file to a folder, as a CDC tool would."""
    folder.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(folder.iterdir())):04d}.parquet"
    pq.write_table(table, folder / f".{filename}")
    (folder / f".{filename}").rename(folder / filename)


def uncommit_last_batch(folder: Path) -> None:
    """Simulate a crash before the last batch commit in every checkpoint under ``folder``."""
    for commit_log in folder.rglob("commits"):
        drop_last_log_entry(commit_log)


def drop_last_log_entry(batch_log: Path) -> None:
    """Delete the latest batch entry and its checksum from a Spark streaming metadata log."""
    last_batch_id = max((path.name for path in batch_log.glob("[0-9]*")), key=int)
    (batch_log / last_batch_id).unlink()
    (batch_log / f".{last_batch_id}.crc").unlink(missing_ok=True)


def read_table_rows(folder: str | Path, table: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run DuckDB SQL with a view for every table in the folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def parse_body(body: str | None) -> Any:
    """Strictly parse a body's leading JSON value with Python's parser, or return ``MALFORMED``."""

    def reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated member")
        return dict(pairs)

    # int() rejects NaN and Infinity, which Python would otherwise accept.
    decoder = json.JSONDecoder(
        object_pairs_hook=reject_duplicate_keys, parse_float=Decimal, parse_constant=int
    )
    try:
        return decoder.raw_decode((body or "").lstrip(" \t\r\n"))[0]
    except ValueError:
        return MALFORMED


def get_nested_field(value: Any, *path: str) -> Any:
    """Return the field at ``path`` in a parsed JSON value, or None if it is missing."""
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def identity_of(event: Any) -> tuple | None:
    """Return (schema, table, id, lsn, op), or None if the parsed value is not a change event."""
    op = get_nested_field(event, "op")
    source_names = [
        get_nested_field(event, "source", name) for name in ("schema", "table")
    ]
    key = get_nested_field(event, "before" if op == "d" else "after", "id")
    bigint_values = [
        key,
        get_nested_field(event, "source", "lsn"),
        get_nested_field(event, "source", "ts_ms"),
    ]
    is_event = (
        op in ("r", "c", "u", "d")
        and all(isinstance(name, str) for name in source_names)
        and all(
            type(value) is int and -(2**63) <= value < 2**63 for value in bigint_values
        )
    )
    return (*source_names, *bigint_values[:2], op) if is_event else None


def collect_rows(df: DataFrame | pa.Table) -> list[dict[str, Any]]:
    return (df.toArrow() if isinstance(df, DataFrame) else df).to_pylist()


def to_multiset(rows: Rows) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to 12 significant digits."""
    return Counter(
        map(
            _normalize_value,
            collect_rows(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
        )
    )


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, like {unexpected[:3]}; "
        f"{len(missing)} missing rows, like {missing[:3]}"
    )


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> int:
    """Assert that ``df`` has the same columns and rows as the SQL result. Return the row count."""
    expected = run_sql(sql, folder)
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected)
    return expected.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as ``explain`` would print it."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
