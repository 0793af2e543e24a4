"""Transactional outbox that publishes each change to a topic once, even if it is resubmitted."""

import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowtide.lake.dedup import insert_new_changes
from rowtide.lake.store import Lake, Transaction, Version
from rowtide.sources.files import HadoopPath
from rowtide.sources.tables import read_table
from rowtide.sources.topics import Topic

logger = logging.getLogger(__name__)

TABLE = "outbox"


@dataclass(frozen=True)
class Outbox:
    """A lake table that stores every change accepted for publishing to a topic.

    Changes are stored before they are sent, so a crash in between loses no data: the next
    :meth:`flush` sends any pending batches. ``render`` converts stored rows to topic records.
    """

    lake: Lake
    topic: Topic
    identity: Sequence[str]
    render: Callable[[DataFrame], DataFrame] | None = None

    def accept(self, tx: Transaction, changes: DataFrame) -> None:
        """Store changes that are not already in the outbox and mark them as pending."""
        existing_part_count = len(tx.parts(TABLE))
        insert_new_changes(tx, TABLE, changes, self.identity)
        tx.notes["owed"] = self._unsent(tx) + [
            part.folder for part in tx.parts(TABLE)[existing_part_count:]
        ]

    def flush(self) -> None:
        """Publish all pending batches."""
        lake, version = self.lake, self.lake.version()
        for folder in self._unsent(version):
            rows = read_table(
                lake.spark, f"{lake.path}/{folder}", version.table(TABLE).schema
            )
            records = self.render(rows) if self.render else rows
            send_once(records, self.topic, _batch_name(folder), lake)

    def _unsent(self, version: Version) -> list[str]:
        pending = version.notes.get("owed", [])
        return [
            folder for folder in pending if not is_sent(_batch_name(folder), self.lake)
        ]


def send_once(
    records: DataFrame,
    topic: Topic,
    batch_name: str,
    lake: Lake,
    records_per_file: int = 0,
) -> None:
    """Publish a batch unless ``lake`` already has a sent marker for ``batch_name``."""
    if not is_sent(batch_name, lake):
        topic.publish(records, batch_name, records_per_file)
        mark_sent(batch_name, lake)
        logger.info("published %s to %s", batch_name, topic.name)


def is_sent(batch_name: str, lake: Lake) -> bool:
    return _sent_marker_path(lake, batch_name).exists()


def mark_sent(batch_name: str, lake: Lake) -> None:
    _sent_marker_path(lake, batch_name).create_text("")


def _sent_marker_path(lake: Lake, batch_name: str) -> HadoopPath:
    return lake.root / f"_sent/{batch_name}"


def _batch_name(folder: str) -> str:
    return "changes-" + posixpath.basename(folder).partition("=")[2]
