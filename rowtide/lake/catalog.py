"""A mirror backed by a catalog table that supports ``MERGE INTO``, such as Iceberg or Delta Lake.

The catalog handles commits, versioning and table maintenance. Its connector must be on the
classpath and configured in the Spark session.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.lake.mirror import changes_to_mirror_rows, snapshot_to_mirror_rows
from rowtide.lake.store import DELETED, SEQUENCE
from rowtide.model import TableSpec

# Keep deletes as tombstones so that an older, late-arriving change cannot reinsert the key.
UPSERT_SQL = f"""
MERGE INTO {{target}} AS stored USING {{batch}} AS arrived ON stored.{{key}} = arrived.{{key}}
WHEN MATCHED AND arrived.{SEQUENCE} > stored.{SEQUENCE} THEN UPDATE SET *
WHEN NOT MATCHED THEN INSERT *
"""


@dataclass(frozen=True)
class CatalogMirror:
    """The catalog table ``name``, which mirrors the source table described by ``spec``."""

    name: str
    spec: TableSpec

    def seed(self, snapshot: DataFrame) -> None:
        """Create the table from its snapshot if it does not exist."""
        if not snapshot.sparkSession.catalog.tableExists(self.name):
            snapshot_to_mirror_rows(self.spec, snapshot).writeTo(self.name).create()

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes. Only newer changes are applied, so the merge is idempotent."""
        key = f"`{self.spec.sole_key}`"
        statement = UPSERT_SQL.format(target=self.name, key=key, batch="{batch}")
        changes.sparkSession.sql(
            statement, batch=changes_to_mirror_rows(self.spec, changes)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows, including ``last_lsn``."""
        return spark.table(self.name).where(~col(DELETED)).drop(SEQUENCE, DELETED)
