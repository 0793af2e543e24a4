"""Benchmark decontamination by phrase search over a positional index of the corpus.

Only the posting lists of the benchmark's terms are read. For each window of a benchmark item, the
rarest term's postings give the candidate start positions. Candidates are then filtered against the
other terms' postings, shifted by their offsets in the window, in ascending order of frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    broadcast,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from rowtide.llm.arrays import sizes_to_bounds, concat_ranges, batch_slices
from rowtide.llm.positional_index import POSITION_BITS, build_index, read_postings
from rowtide.llm.rows import exclude_documents
from rowtide.llm.text import dictionary_encode_words, terms_of
from rowtide.llm.workers import arrow_schema, prepare_workers
from rowtide.operators.frames import union_all
from rowtide.session import materialize

WINDOW_WORDS = 10
# Approximate text size of a benchmark block. Each block is broadcast and searched separately.
BLOCK_BYTES = 8 * 2**20

_CANDIDATES_PER_BATCH = 2**17
_NO_TERM = -1
_MATCHES_SCHEMA = (
    "row long, doc_id long, text_hash long, n_words long, "
    "matches array<struct<start: long, end: long, item_id: string>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Materialize an index of the documents in shared storage and run :func:`search_index`."""
    return search_index(materialize(build_index(docs)), benchmark, window, slop)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    search = partial(find_contamination, docs, benchmark, window, slop)
    return exclude_documents(docs, lambda: search().where(col("n_hit") > 0))


def search_index(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the benchmark windows that occur in each indexed document.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window`` consecutive words of
    an item; a shorter item is a single window, and an item with no words has none. A window matches
    if its words appear in order with at most ``slop`` other words among them (0 for exact phrases).

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``matches`` (sorted ``[start, end)`` word spans,
    each with its ``item_id``), ``n_hit`` (number of words covered by any span) and ``item_ids``
    (sorted as strings). Items with a null id count towards ``n_hit`` but are not in ``item_ids``.
    """
    block_results = [
        _search_block(index, _Windows.of(items, window), slop)
        for items in _blocks(benchmark, block_bytes)
    ]
    docs = union_all(block_results)
    if len(block_results) > 1:
        all_matches = array_distinct(flatten(collect_list("matches"))).alias("matches")
        docs = docs.groupBy("row", "doc_id", "text_hash", "n_words").agg(all_matches)
    return docs.withColumn("matches", sort_array("matches")).select(
        "doc_id",
        "text_hash",
        "n_words",
        "matches",
        _count_covered_words("matches").alias("n_hit"),
        sort_array(array_distinct(array_compact("matches.item_id"))).alias("item_ids"),
    )


@dataclass(frozen=True)
class _Windows:
    """The windows of a benchmark block, as item indices (``item``) and term ids (``terms``)."""

    item_ids: pa.Array
    vocabulary: pa.Array
    item: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, width: int) -> _Windows:
        vocabulary, term_ids, bounds = dictionary_encode_words(items["text"], terms_of)
        sizes = np.diff(bounds)
        window_counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
        item_idx = np.repeat(np.arange(len(sizes)), window_counts)
        starts = concat_ranges(bounds[:-1], window_counts)
        terms = np.full((len(item_idx), width), _NO_TERM, np.int32)
        for offset in range(width):
            in_bounds = offset < sizes[item_idx]
            terms[in_bounds, offset] = term_ids[starts[in_bounds] + offset]
        ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        return cls(ids.dictionary, vocabulary, ids.indices.to_numpy()[item_idx], terms)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(col("item_id").cast("string"), "text")
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_blocks = total_bytes // block_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    for block in range(num_blocks):
        yield items.where(
            (col("text") != "") & (block_id == block)
        ).distinct().toArrow()


def _search_block(index: DataFrame, windows: _Windows, slop: int) -> DataFrame:
    spark = index.sparkSession
    prepare_workers(spark)
    windows_bc = spark.sparkContext.broadcast(windows)
    schema = arrow_schema(_MATCHES_SCHEMA)
    # The null term selects each segment's document list and sorts it first.
    terms = pa.concat_arrays([pa.nulls(1, pa.string()), windows.vocabulary])
    terms_df = spark.createDataFrame(
        pa.table({"wanted": terms, "number": np.arange(len(terms)) - 1})
    )

    def search(segment: pa.Table) -> pa.Table:
        return pa.table(
            _search_segment(segment.sort_by("number"), windows_bc.value, slop), schema
        )

    postings = index.join(broadcast(terms_df), col("term").eqNullSafe(col("wanted")))
    return (
        postings.drop("term", "wanted")
        .groupBy("segment")
        .applyInArrow(search, _MATCHES_SCHEMA)
    )


def _search_segment(segment: pa.Table, windows: _Windows, slop: int) -> dict:
    docs = segment["docs"][0].values
    word_bounds = sizes_to_bounds(docs.field("n_words").to_numpy())
    postings = read_postings(
        segment["number"].to_numpy(), segment["gaps"].combine_chunks()
    )

    spans = np.empty((3, 0), np.int64)
    for window, start, end in _find_occurrences(postings, windows, slop):
        doc_idx = np.searchsorted(word_bounds, start, "right") - 1
        within_doc = end <= word_bounds[doc_idx + 1]
        # Offset by the document index so that spans in adjacent documents are not merged.
        new_spans = np.stack([windows.item[window], start + doc_idx, end + doc_idx])[
            :, within_doc
        ]
        spans = _merge_spans(np.concatenate([spans, new_spans], axis=1))

    item, start, end = spans[:, np.argsort(spans[1])]
    doc_offsets = word_bounds + np.arange(len(word_bounds))
    offset = doc_offsets[np.searchsorted(doc_offsets, start, "right") - 1]
    fields = [
        pa.array(start - offset),
        pa.array(end - offset),
        windows.item_ids.take(item),
    ]
    matches = pa.StructArray.from_arrays(fields, ["start", "end", "item_id"])
    return {
        "row": segment["segment"][0].as_py() + np.arange(len(docs)),
        **{name: docs.field(name) for name in ("doc_id", "text_hash", "n_words")},
        "matches": pa.ListArray.from_arrays(
            np.searchsorted(start, doc_offsets), matches
        ),
    }


def _find_occurrences(
    postings: np.ndarray, windows: _Windows, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of matches as arrays of window index, start position and exclusive end."""
    base_keys = np.arange(len(windows.vocabulary) + 1) << POSITION_BITS
    bounds = np.searchsorted(postings, base_keys)
    # Treat the padding in short windows as more frequent than any term, so it sorts last.
    freq = np.append(np.diff(bounds), len(postings) + 1).astype(np.int32)
    min_freq = freq[windows.terms].min(axis=1)
    candidates = np.flatnonzero(min_freq)
    postings = np.append(postings, np.iinfo(np.int64).max)

    def find_next_position(term: np.ndarray, min_pos: np.ndarray) -> np.ndarray:
        """Return each term's first position >= ``min_pos``, or a value past the end if none."""
        return (
            postings[np.searchsorted(postings, base_keys[term] + min_pos)]
            - base_keys[term]
        )

    for batch in batch_slices(
        min_freq[candidates] * np.int64(slop + 1), _CANDIDATES_PER_BATCH
    ):
        terms = windows.terms[candidates[batch]]
        freq_order = np.argsort(freq[terms], axis=1)
        anchor = terms[np.arange(len(terms)), freq_order[:, 0]]
        window = np.repeat(np.arange(len(terms)), freq[anchor])
        anchor_pos = (
            postings[concat_ranges(bounds[anchor], freq[anchor])]
            - base_keys[anchor][window]
        )
        start = (
            (anchor_pos - freq_order[window, 0])[:, None] - np.arange(slop + 1)
        ).ravel()
        window = np.repeat(window, slop + 1)[start >= 0]
        start = start[start >= 0]

        for rank in range(1, terms.shape[1]):
            offset = freq_order[window, rank]
            term = terms[window, offset]
            expected = start + offset
            within_slop = (term == _NO_TERM) | (
                find_next_position(term, expected) <= expected + slop
            )
            window = window[within_slop]
            start = start[within_slop]

        is_valid_start = find_next_position(terms[window, 0], start) == start
        window = window[is_valid_start]
        start = start[is_valid_start]
        end = start + 1
        for offset in range(1, terms.shape[1]):
            term = terms[window, offset]
            last_pos = np.where(
                term == _NO_TERM, end - 1, find_next_position(term, end)
            )
            in_order = last_pos <= start + offset + slop
            window = window[in_order]
            start = start[in_order]
            end = last_pos[in_order] + 1
        yield candidates[batch][window], start, end


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans per item. The array's rows are item, start and end."""
    item, start, end = spans[:, np.lexsort(spans[1::-1])]
    max_end = np.maximum.accumulate(item << POSITION_BITS | end)
    is_first = np.ones(len(item), bool)
    is_first[1:] = (item << POSITION_BITS | start)[1:] > max_end[:-1]
    first_idx = np.flatnonzero(is_first)
    return np.stack(
        [item[first_idx], start[first_idx], np.maximum.reduceat(end, first_idx)]
    )


def _count_covered_words(matches_col: str) -> Column:
    def add_span(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["end"])
        word_count = acc["words"] + max_end - greatest(acc["reach"], match["start"])
        return struct(word_count.alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(
        matches_col, struct(zero.alias("words"), zero.alias("reach")), add_span
    )["words"]
