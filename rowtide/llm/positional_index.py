"""A positional inverted index of a corpus, as a table that can be persisted and queried later.

The index is partitioned by document into bounded-size segments, and each posting list holds one
term's positions in one segment. Building it requires no shuffle, and posting lists stay bounded
even for the most frequent terms.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from rowtide.llm.arrays import sizes_to_bounds
from rowtide.llm.rows import text_hash
from rowtide.llm.text import chunk_slices, dictionary_encode_words, terms_of
from rowtide.llm.workers import Batches, Columns, map_batches

SEGMENT_BYTES = 8 * 2**20
INDEX_SCHEMA = (
    "segment long, term string, gaps binary, "
    "docs array<struct<doc_id: long, text_hash: long, n_words: long>>"
)

# A posting is packed into one integer: the position in these low bits and the term id above them.
POSITION_BITS = 32
_GAP_DTYPE = np.dtype("<u4")


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word of every document.

    Each segment has one row per ``term``, with its delta-encoded positions in ``gaps``, plus one
    metadata row with a null term, whose ``docs`` lists the documents in position order.
    """

    def build_segments(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for rows in chunk_slices(batch["text"], segment_bytes):
                yield from _segment(batch[rows])

    row_id = monotonically_increasing_id().alias("row")
    with_row_ids = docs.select(row_id, col("doc_id").cast("long"), text_hash(), "text")
    return map_batches(with_row_ids, build_segments, INDEX_SCHEMA)


def read_postings(term_ids: np.ndarray, gaps: pa.Array) -> np.ndarray:
    """Decode delta-encoded lists into packed postings, which are sorted if ``term_ids`` is."""
    _, offsets, data = gaps.cast(pa.binary()).buffers()
    bounds = np.frombuffer(offsets, np.int32, len(gaps) + 1) // _GAP_DTYPE.itemsize
    prefix_sums = sizes_to_bounds(np.frombuffer(data, _GAP_DTYPE, bounds[-1]))
    base_offsets = (term_ids.astype(np.int64) << POSITION_BITS) - prefix_sums[
        bounds[:-1]
    ]
    return prefix_sums[1:] + np.repeat(base_offsets, np.diff(bounds))


def _positions_by_term(term_ids: np.ndarray) -> np.ndarray:
    postings = np.left_shift(term_ids, POSITION_BITS, dtype=np.int64)
    postings |= np.arange(len(term_ids), dtype=_GAP_DTYPE)
    postings.sort()
    return postings.astype(_GAP_DTYPE)


def _segment(docs: pa.RecordBatch) -> Iterator[Columns]:
    vocabulary, term_ids, word_bounds = dictionary_encode_words(docs["text"], terms_of)
    num_terms = len(vocabulary)
    bounds = sizes_to_bounds(np.bincount(term_ids, minlength=num_terms))
    positions = _positions_by_term(term_ids)
    gaps = np.diff(positions, prepend=_GAP_DTYPE.type(0))
    gaps[bounds[:-1]] = positions[bounds[:-1]]
    buffers = [
        None,
        pa.py_buffer((bounds * _GAP_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(gaps),
    ]

    segment_id = docs["row"][0].as_py()
    doc_fields = [docs["doc_id"], docs["text_hash"], pa.array(np.diff(word_bounds))]
    doc_metadata = pa.StructArray.from_arrays(
        doc_fields, ["doc_id", "text_hash", "n_words"]
    )
    yield {
        "segment": [segment_id],
        "term": [None],
        "gaps": [None],
        "docs": pa.ListArray.from_arrays([0, len(docs)], doc_metadata),
    }
    yield {
        "segment": np.full(num_terms, segment_id),
        "term": vocabulary,
        "gaps": pa.Array.from_buffers(pa.binary(), num_terms, buffers),
        "docs": pa.nulls(num_terms, pa.list_(doc_metadata.type)),
    }
