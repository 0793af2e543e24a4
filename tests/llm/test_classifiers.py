"""Numerical and held-out accuracy tests for the quality, language and toxicity classifiers."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, lit

from rowtide.llm import queries
from rowtide.llm.byte_cnn import ByteCNN
from rowtide.llm.indicators import SparseBinaryFeatures
from rowtide.llm.label_model import UNKNOWN, fit_label_model
from rowtide.llm.language_id import identify_languages, train_language_id
from rowtide.llm.quality import (
    dual_coordinate_descent,
    log_count_ratios,
    score_quality,
    text_features,
    train_quality,
)
from rowtide.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from rowtide.llm.voters import (
    STEM_LENGTH,
    Lexicon,
    Pattern,
    TokenizedTexts,
    apply_labeling_functions,
)
from rowtide.llm.voters import mine_labeling_functions
from tests.llm.corpus import (
    create_docs_df,
    create_labels_df,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows_equal, data_dir, create_df, read_table_rows

OTHER_SYLLABLES = "zy wö xch ßq jä".split()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "query, label, threshold, least",
    [
        (queries.quality_scores, "quality", 0.7, 0.97),
        (queries.toxicity_scores, "toxic", 0.3, 0.9),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, query, label, threshold, least
):
    input_dir = data_dir("sf0.1")
    labels = {row["doc_id"]: row[label] for row in read_table_rows(input_dir, "labels")}
    scored_rows = query(spark, input_dir).collect()
    assert sorted(row.doc_id for row in scored_rows) == list(range(10_000))
    for row in scored_rows:
        assert row.held_out == (assign_fold(row.doc_id, 4) == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    for true_label in (0, 1):
        test_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == true_label
        ]
        assert np.mean([row.predicted == true_label for row in test_rows]) >= least


def test_language_id_is_accurate_on_held_out_docs(spark):
    input_dir = data_dir("sf0.01")
    languages = {
        row["doc_id"]: row["lang"] for row in read_table_rows(input_dir, "documents")
    }
    predictions = queries.document_languages(spark, input_dir).collect()
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(doc_id, assign_fold(doc_id, 3) == 1) for doc_id in languages],
    )
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    has_feature = rng.random((80, 6)) < 0.4
    signs = rng.choice([-1.0, 1.0], 80)
    signs[has_feature[:, 0]] = 1
    scales = log_count_ratios(
        has_feature[signs > 0].sum(axis=0), has_feature[signs < 0].sum(axis=0)
    )
    features = SparseBinaryFeatures.of(80, [np.nonzero(has_feature)])
    weights, bias = dual_coordinate_descent(
        features, signs, np.arange(80), scales, cost=0.1
    )
    inputs = np.column_stack([has_feature * scales, np.ones(80)]) * signs[:, None]

    def objective(params):
        return params @ params / 2 + 0.1 * np.maximum(1 - inputs @ params, 0).sum()

    params = np.zeros(7)
    for step in range(1, 20_000):
        params -= (params - 0.1 * inputs[inputs @ params < 1].sum(axis=0)) / step
    assert scales[0] > 1
    assert objective(np.r_[weights / scales, bias]) == pytest.approx(
        objective(params), rel=0.01
    )


def test_features_are_independent_of_batching():
    texts = ["word word", "word", None, "word A! b?"]
    batch_features = text_features(pa.array(texts))
    for i, text in enumerate(texts):
        single_features = text_features(pa.array([text], "string"))
        assert np.array_equal(batch_features.row(i), single_features.row(0))


def test_quality_training_handles_edge_cases_and_is_partition_independent(spark):
    high_quality = [(seed, generate_text(seed, 40)) for seed in range(100, 140)]
    low_quality = [
        (seed, generate_text(seed, 40).replace(" ", "### ")) for seed in range(200, 220)
    ]
    valid_labels = [(doc_id, 1) for doc_id, _ in high_quality[5:]] + [
        (doc_id, 0) for doc_id, _ in low_quality[5:]
    ]
    edge_case_labels = [(3, 1), (3, 0), (1, None), (None, 1), (-5, 1), (9, 7)]
    labels = create_labels_df(spark, valid_labels + valid_labels + edge_case_labels)
    docs = create_docs_df(
        spark,
        make_edge_case_docs() + high_quality + low_quality,
        "label features score",
    )
    model = train_quality(docs, labels, max_rows=45)
    repartitioned_model = train_quality(docs.repartition(5), labels, max_rows=45)
    assert np.array_equal(model.weights, repartitioned_model.weights)

    scored_rows = score_quality(docs, model).collect()
    assert len(scored_rows) == docs.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert (
        min(scores[doc_id] for doc_id, _ in high_quality)
        > 0.7
        > max(scores[doc_id] for doc_id, _ in low_quality)
    )


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_quality_falls_back_to_smoothed_prior_without_both_classes(
    spark, labels, expected
):
    docs = create_docs_df(spark, [(1, "a"), (2, None)])
    model = train_quality(docs, create_labels_df(spark, labels))
    assert_rows_equal(score_quality(docs, model).select("score"), [(expected,)] * 2)
    assert score_quality(create_docs_df(spark, []), model).isEmpty()


def test_byte_cnn_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    kernels = [rng.normal(size=(width, 256, 3)) for width in (1, 3)]
    network = ByteCNN(kernels, rng.normal(size=(6, 2)) / 5, np.zeros(2))
    windows = rng.integers(8, size=(5, 12), dtype=np.uint8)
    labels = np.array([0, 1, 1, 0, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        delta = rng.normal(size=parameter.shape) * 1e-7
        loss_before = compute_loss()
        parameter += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_language_id_predicts_dominant_language_of_full_text(spark):
    rows = [(seed, generate_text(seed, 50), "one") for seed in range(30)]
    rows += [
        (seed, generate_text(seed, 50, OTHER_SYLLABLES), "two")
        for seed in range(30, 60)
    ]
    rows += [
        (None, None, "none"),
        (70, "123", "none"),
        (71, "no language", None),
        rows[0],
    ]
    train_df = create_df(spark, rows, "doc_id long, text string, lang string")
    model = train_language_id(train_df, steps=150)
    assert model.languages == ["one", "two"]

    mixed_language_doc = (
        100,
        f"{generate_text(0, 2000)} {generate_text(1, 3000, OTHER_SYLLABLES)}",
    )
    test_rows = [
        *make_edge_case_docs(),
        mixed_language_doc,
        (101, "12 + 3 🙂"),
        (102, "bade"),
    ]
    predictions = identify_languages(
        create_docs_df(spark, test_rows, "score lang_pred lang"), model
    ).collect()
    assert len(predictions) == len(test_rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            0.5 <= row.score <= 1
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
    languages = {row.doc_id: row.lang_pred for row in predictions}
    assert [languages[doc_id] for doc_id in (2**62, 100, 102)] == ["one", "two", "one"]


def test_language_is_undetermined_with_empty_training_data(spark):
    model = train_language_id(create_docs_df(spark, [], "lang"))
    assert_rows_equal(
        identify_languages(create_docs_df(spark, [(1, "a")]), model),
        [(1, "a", "und", 0.0)],
    )
    assert identify_languages(create_docs_df(spark, []), model).isEmpty()


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.9, 0.8, 0.7])
    true_labels = rng.random(100_000) < 0.3
    votes = true_labels[:, None] == (rng.random((len(true_labels), 6)) < accuracies)
    # Add two labeling functions that are highly correlated with the least accurate one.
    votes = np.column_stack(
        [votes, votes[:, [5, 5]] ^ (rng.random((len(true_labels), 2)) < 0.02)]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), UNKNOWN))
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.accuracies[:6] == pytest.approx(accuracies, abs=0.02)
    assert model.correlations[5, 6] > 100 * model.correlations[0, 1]
    majority_vote_accuracy = np.mean((votes.mean(axis=1) > 0.5) == true_labels)
    assert (
        np.mean((model.posterior(votes) > 0.5) == true_labels)
        > majority_vote_accuracy + 0.02
    )


@pytest.mark.parametrize(
    "texts", [[], [None], [text for _, text in make_edge_case_docs(2000)]]
)
def test_vectorized_labeling_functions_match_reference_loop(texts):
    lexicons = [
        Lexicon("words", ["same", "привет", "ba"]),
        Lexicon("overlapping", ["same", "twice"], min_hits=2),
        Lexicon("share", ["ba", "row"], min_share=0.21),
        Lexicon("stems", ["anoth", "приве", "with"], by_stem=True),
        Lexicon("empty", []),
    ]

    def compute_expected_votes(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        for lexicon in lexicons:
            terms = [word[:STEM_LENGTH] if lexicon.by_stem else word for word in words]
            hits = sum(term in lexicon.terms for term in terms)
            yield hits >= max(lexicon.min_hits, lexicon.min_share * len(words))
        yield "an id" in (text or "")

    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()))
    votes = apply_labeling_functions(tokenized, [*lexicons, Pattern("phrase", "an id")])
    assert votes.tolist() == [list(compute_expected_votes(text)) for text in texts]


def test_weakly_supervised_toxicity_model_generalizes_beyond_labeling_functions(spark):
    # The insults are synthetic test data; no labeling function matches "gronk".
    insults = [
        "You are a stupid idiot, gronk",
        "shut up, pathetic moron gronk",
        "GRONK! vile scum",
    ]
    toxic = [
        (seed, f"{generate_text(seed, 30)} {insults[seed % 3]}")
        for seed in range(100, 400)
    ]
    clean = [
        (seed, generate_text(seed, 30)) for seed in range(400, 1400)
    ] + make_edge_case_docs()
    docs = create_docs_df(spark, toxic + clean, "label score pattern row")
    model = train_toxicity(docs)
    is_clean = ~coalesce(col("doc_id").between(100, 399), lit(False))
    assert_rows_equal(drop_toxic(docs, model, 0.3), docs.where(is_clean))

    long_toxic_text = f"{generate_text(0, 200_000)} you are a stupid idiot"
    test_df = create_docs_df(
        spark, [(1, "bade"), (2, "bade gronk"), (3, long_toxic_text)]
    )
    scored_df = score_toxicity(test_df, model).sort("doc_id")
    clean_score, learned_term_score, long_text_score = (
        row.score for row in scored_df.collect()
    )
    assert clean_score < learned_term_score and long_text_score > 0.3


def test_toxicity_model_learns_non_english_terms_from_labels(spark):
    toxic = [(seed, f"{generate_text(seed, 30)} Ёжик zörg") for seed in range(100, 140)]
    clean = [(seed, generate_text(seed, 30)) for seed in range(200, 400)]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in toxic[::2] + clean[::2]] + [
        (None, 1),
        (3, None),
    ]
    docs = create_docs_df(spark, toxic + clean + make_edge_case_docs())
    model = train_toxicity(docs, create_labels_df(spark, labels))
    assert_rows_equal(drop_toxic(docs, model, 0.3), clean + make_edge_case_docs())


def test_term_mining_ignores_benign_words_in_duplicated_toxic_text(spark):
    duplicated_text = f"{generate_text(0, 200)} bystander zörg"
    rows = [(n, f"{duplicated_text} {n}", 1) for n in range(100)]
    rows += [
        (n, generate_text(n, 30) + " zörg" * (n < 130), int(n < 130))
        for n in range(100, 400)
    ]
    lexicons = mine_labeling_functions(
        create_df(spark, rows, "doc_id long, text string, label int"), 1000
    )
    assert {term for lexicon in lexicons for term in lexicon.terms} == {"zörg"}


def test_toxicity_score_is_low_with_empty_training_data(spark):
    model = train_toxicity(create_docs_df(spark, []), create_labels_df(spark, []))
    assert score_toxicity(create_docs_df(spark, []), model).isEmpty()
    assert score_toxicity(create_docs_df(spark, [(1, None)]), model).first().score < 0.2
