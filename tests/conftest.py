from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.odd_shop import generate_edge_case_tables, write_tables
from tests.support import splitting_small_groups, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def odd(spark) -> dict[str, pa.Table]:
    """Generate the tables of the edge-case shop dataset."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory) -> str:
    """Write the edge-case dataset to a temporary directory and return its path."""
    return write_tables(odd, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def hot_splitting() -> Iterator[None]:
    with splitting_small_groups():
        yield
