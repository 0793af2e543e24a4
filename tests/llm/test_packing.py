"""Test the tokenize-and-pack round trip and the optimality of the bin-packing reduction."""

import math
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowtide.llm import queries
from rowtide.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    reduce_instance,
)
from rowtide.llm.tokens import tokenize_documents, resolve_tokenizer_path
from tests.llm.corpus import create_docs_df, make_edge_case_docs, generate_text
from tests.support import assert_rows_equal, data_dir, create_df, read_table_rows


def tokenize_and_chunk(rows, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(token_ids), max_tokens):
            chunk = token_ids[start : start + max_tokens]
            yield doc_id, start // max_tokens, start, len(chunk), chunk.tobytes()


def collect_validated_sequences(packed_rows, capacity):
    """Group chunks by sequence in offset order, asserting they are contiguous and fit capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(packed_rows, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for chunks in sequences.values():
        *offsets, total_length = accumulate(
            (chunk.length for chunk in chunks), initial=0
        )
        assert [
            chunk.offset for chunk in chunks
        ] == offsets and total_length <= capacity
    return sequences


def optimal_bin_count(lengths, capacity):
    @cache
    def solve(remaining):
        """Return the lexicographically smallest (bin count, last bin load) for ``remaining``."""
        candidates = []
        for item in remaining:
            num_bins, load = solve(remaining - {item})
            fits = load + lengths[item] <= capacity
            candidates.append(
                (num_bins, load + lengths[item])
                if fits
                else (num_bins + 1, lengths[item])
            )
        return min(candidates, default=(0, capacity))

    return solve(frozenset(range(len(lengths))))[0]


def test_reduction_preserves_optimal_bin_count():
    rng, bin_item_counts = random.Random(0), set()
    for _ in range(600):
        min_length = rng.choice([1, 15, 22, 26])
        lengths = [rng.randint(min_length, rng.choice([45, 100])) for _ in range(9)]
        fixed_bins, remaining = reduce_instance(lengths, 100)
        assert sorted(chain(remaining, *fixed_bins)) == sorted(lengths)
        assert all(sum(contents) <= 100 for contents in fixed_bins)
        assert len(fixed_bins) + optimal_bin_count(remaining, 100) == optimal_bin_count(
            lengths, 100
        )
        bin_item_counts.update(map(len, fixed_bins))
    assert bin_item_counts == {1, 2, 3}


def test_best_fit_prefers_the_fullest_bin():
    assert best_fit_decreasing([6, 4, 5, 1, 5], 11) == [[6, 5], [5, 4, 1]]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_docs_round_trip_through_packing(spark, name, by_word):
    rows = make_edge_case_docs(20_000) + [
        (seed, generate_text(seed % 40, seed % 40)) for seed in range(100, 400)
    ]
    docs = create_docs_df(spark, rows, "length piece ids")
    chunks = tokenize_documents(
        docs, resolve_tokenizer_path(name), max_tokens=64, by_word=by_word
    )
    packed_df = pack_pieces(
        chunks.withColumn("offset", chunks.start), 64, shard_pieces=300
    )
    packed_rows = packed_df.collect()
    assert_rows_equal(
        [(*chunk[:4], bytes(chunk.ids)) for chunk in packed_rows],
        tokenize_and_chunk(rows, name, 64),
    )
    expected = [
        (
            sequence_id,
            b"".join(chunk.ids for chunk in chunks),
            [chunk.doc_id for chunk in chunks],
        )
        for sequence_id, chunks in collect_validated_sequences(packed_rows, 64).items()
    ]
    assert_rows_equal(assemble_sequences(packed_df).drop("offsets"), expected)


def test_word_caching_preserves_token_ids(spark):
    fragments = [*"aZé×ß7'.,!~<= \n\t\u0338\u0301\u0958\xa0“中🙂"]
    fragments += ["'s", "<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(fragments, k=n % 30))) for n in range(3000)]
    rows = [(n, text.replace("~", "")) for n, text in rows] + rows
    tokenizer_name = queries.WORD_TOKENIZER
    result_df = tokenize_documents(
        create_docs_df(spark, rows),
        resolve_tokenizer_path(tokenizer_name),
        by_word=True,
    )
    assert_rows_equal(result_df, tokenize_and_chunk(rows, tokenizer_name, 2048))


def test_packing_query_is_near_optimal(spark):
    input_dir = data_dir("sf0.01")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(input_dir, "documents")
    ]
    packed_rows = queries.packed_sequences(spark, input_dir).collect()
    chunks = tokenize_and_chunk(rows, queries.WORD_TOKENIZER, 2048)
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert_rows_equal([row[:5] for row in packed_rows], expected)
    min_sequences = math.ceil(sum(chunk.length for chunk in packed_rows) / 2048)
    assert len(collect_validated_sequences(packed_rows, 2048)) <= min_sequences + 1


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack_pieces(
            create_df(spark, [(1, 0, length)], "doc_id long, piece int, length long"),
            10,
        )


def test_empty_input_returns_no_chunks(spark):
    chunks = tokenize_documents(
        create_docs_df(spark, []), resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    assert pack_pieces(chunks).isEmpty()
