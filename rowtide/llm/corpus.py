"""The directory layout of a corpus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.sources.tables import repartition_for_parallelism


@dataclass(frozen=True)
class Corpus:
    """Tables stored as ``<folder>/<name>.parquet``, each a file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def whole_documents(self) -> DataFrame:
        """Read the documents with all their columns, partitioned to use all cores."""
        return repartition_for_parallelism(
            self.table("documents"), self.path("documents"), "doc_id"
        )

    def documents(self) -> DataFrame:
        return self.whole_documents().select("doc_id", "text")

    def labels(self, label_column: str) -> DataFrame:
        """Read ``doc_id`` and the given column, aliased as ``label``, from the labels table."""
        return self.table("labels").select("doc_id", col(label_column).alias("label"))
