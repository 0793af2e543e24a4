"""Change data capture on Spark: publish, relay, store, validate and analyse row changes."""

from rowtide.model import ColumnSpec, TableHistory, TableSpec

__all__ = ["ColumnSpec", "TableHistory", "TableSpec"]
