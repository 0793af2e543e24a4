"""Test the PPM and unigram language models against textbook reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import queries
from rowtide.llm.arrays import count_unique
from rowtide.llm.count_models import score_documents
from rowtide.llm.ppm import ESCAPES, PPMScorer, train_ppm
from rowtide.llm.unigram import train_unigram
from tests.llm.corpus import (
    ascii_lower,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    tokenize_on_whitespace,
)
from tests.support import assert_rows_equal, data_dir, read_table_rows


def steps(text, order):
    padded = b"\xff" * order + ascii_lower(text).encode() + b"\xff"
    return ((padded[i - order : i], padded[i]) for i in range(order, len(padded)))


def train_reference_ppm(train_texts, order, escape):
    trie = defaultdict(Counter)
    ngram_counts = Counter(
        ngram for text in train_texts for ngram in steps(text, order)
    )
    for (context, symbol), count in ngram_counts.items():
        for backoff in range(order + 1):
            trie[context[backoff:]][symbol] += count

    @cache
    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                s: n for s, n in trie[context[backoff:]].items() if s not in excluded
            }
            total = sum(counts.values())
            num_distinct = len(counts)
            denominator = {"A": total + 1, "C": total + num_distinct, "D": total}[
                escape
            ]
            if symbol in counts:
                return (
                    escape_prob * (counts[symbol] - 0.5 * (escape == "D")) / denominator
                )
            if counts:
                escape_prob *= {"A": 1, "C": num_distinct, "D": num_distinct / 2}[
                    escape
                ] / denominator
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(probability(*ngram)) for ngram in steps(text, order)
    )


def train_reference_unigram(train_texts):
    counts = Counter(
        token for text in train_texts for token in [*tokenize_on_whitespace(text), None]
    )
    total = counts.total()

    def score(text):
        token_counts = [
            counts[token] for token in [*tokenize_on_whitespace(text), None]
        ]
        log_prob = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), total, log_prob

    return score


@pytest.mark.parametrize("order, escape", [(1, "A"), (4, "D"), (6, "C")])
def test_edge_case_scores_match_reference_across_blocks_and_shards(
    spark, order, escape
):
    train_rows = [
        (seed, generate_text(seed, seed).title()) for seed in range(40)
    ] + make_edge_case_docs(50)[:5]
    rows = make_edge_case_docs(20_000) + train_rows
    train_df = create_docs_df(spark, train_rows, "key count route")
    models = [train_unigram(train_df), train_ppm(train_df, order, escape)]
    docs = create_docs_df(spark, rows, "score _block")
    scored_rows = score_documents(
        docs, models, block_bytes=2000, shard_rows=3000
    ).collect()

    assert_rows_equal(
        [row[:3] for row in scored_rows], [(*row, "clash") for row in rows]
    )
    train_texts = [text for _, text in train_rows]
    ppm = train_reference_ppm(train_texts, order, escape)
    unigram = train_reference_unigram(train_texts)
    for row in scored_rows:
        assert row[3:8] == pytest.approx((*unigram(row.text), ppm(row.text)), rel=1e-9)


@pytest.mark.parametrize("escape", ESCAPES)
def test_ppm_probabilities_sum_to_one_for_each_context(escape):
    scorer = PPMScorer(3, escape)
    train_keys, _ = scorer.keys(pa.array([generate_text(0, 300)]))
    trie = count_unique(np.concatenate(list(scorer.counted(train_keys))))
    for key in scorer.keys(pa.array(["bade unseen"]))[0]:
        log_probs = scorer.prices(*trie, (key >> 8 << 8) + np.arange(256))
        assert (10**log_probs).sum() == pytest.approx(1)


def test_scoring_query_excludes_held_out_docs_from_training(spark):
    input_dir = data_dir("sf0.001")
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(input_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    ppm = train_reference_ppm(train_texts, 4, "D")
    unigram = train_reference_unigram(train_texts)
    scored_rows = queries.language_model_scores(spark, input_dir).collect()
    assert_rows_equal(
        [row[:2] for row in scored_rows],
        [(doc_id, doc_id in held_out_ids) for doc_id in texts],
    )
    for row in scored_rows:
        text = texts[row.doc_id]
        assert row[2:7] == pytest.approx((*unigram(text), ppm(text)), rel=1e-9)


def test_training_and_scoring_handle_empty_input(spark):
    empty_df = create_docs_df(spark, [])
    models = [train_unigram(empty_df), train_ppm(empty_df)]
    assert score_documents(empty_df, models).isEmpty()
    (row,) = score_documents(
        create_docs_df(spark, [(1, "new words")]), models
    ).collect()
    assert (row.n_known, row.base_score, row.bits_per_byte) == (0, 0, pytest.approx(8))
