"""Test positional index search against a sliding-window reference implementation."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from rowtide.llm import queries
from rowtide.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    search_index,
)
from rowtide.llm.positional_index import build_index
from tests.llm.corpus import ascii_lower, create_docs_df, make_edge_case_docs
from tests.support import assert_rows_equal, data_dir, create_df, read_table_rows

ITEMS_SCHEMA = "item_id long, text string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_match_end(ngram, words, start, slop):
    """Return the exclusive end of a match at ``start`` skipping up to ``slop`` words, or None."""
    end = start
    for term in ngram:
        if term not in words[end : start + len(ngram) + slop]:
            return None
        end = words.index(term, end) + 1
    return end


def reference_contamination(rows, items, ngram_size, slop=0):
    ngrams_by_first_term = defaultdict(set)
    for item_id, text in items:
        words = terms(text)
        for i in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngrams_by_first_term[words[i]].add(
                (item_id, tuple(words[i : i + ngram_size]))
            )
    for doc_id, text in rows:
        words = terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for start, word in enumerate(words):
            for item_id, ngram in ngrams_by_first_term.get(word, ()):
                if end := find_match_end(ngram, words, start, slop):
                    matched_positions.update(range(start, end))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize("slop, block_bytes", [(0, 150), (2, 10**6)])
def test_persisted_index_with_small_segments_finds_all_matches(
    spark, tmp_path, slop, block_bytes
):
    rng = random.Random(slop)

    def generate_random_text(max_words):
        return " ".join(
            rng.choices("a A b, c d é".split(), k=rng.randint(0, max_words))
        )

    rows = make_edge_case_docs() + [
        (doc_id, generate_random_text(30)) for doc_id in range(100, 300)
    ]
    items = [
        (item_id, f"{generate_random_text(3)} b c a d") for item_id in range(5, 15)
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, "the SAME"),
        (3, "the SAME"),
        (None, "row without an id"),
    ]
    items += [(4, " ".join(rows[10][1].split()[-6:])), (20, "é é é é é")]
    build_index(create_docs_df(spark, rows, "term row segment"), 3000).write.parquet(
        f"{tmp_path}/index"
    )
    index_df = spark.read.parquet(f"{tmp_path}/index")
    result_df = search_index(
        index_df, create_df(spark, items, ITEMS_SCHEMA), 4, slop, block_bytes
    )
    expected = reference_contamination(rows, items, 4, slop)
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_matches_report_word_offsets_and_do_not_span_documents(spark):
    rows = [
        (1, "x one two"),
        (2, "three x"),
        (3, "x One, two-three four x one two three"),
    ]
    benchmark = create_df(spark, [(7, "one two three four")], ITEMS_SCHEMA)
    docs = create_docs_df(spark, rows, "n_hit text_hash").coalesce(1)
    result_df = find_contamination(docs, benchmark, window=3).select(
        "doc_id", "matches"
    )
    assert_rows_equal(result_df, [(1, []), (2, []), (3, [(1, 5, "7"), (6, 9, "7")])])
    assert_rows_equal(
        drop_contaminated(docs, benchmark, window=3), docs.where("doc_id < 3")
    )


def test_benchmark_overlap_query_matches_sliding_window_reference(spark):
    input_dir = data_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(input_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_table_rows(input_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_contamination(rows, items, 10)
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_overlap(spark, input_dir), expected)


def test_empty_input_returns_no_matches(spark):
    assert find_contamination(
        create_docs_df(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        create_docs_df(spark, [(1, "a"), (2, None)]), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit"), [(1, 1, 0), (2, 0, 0)]
    )
