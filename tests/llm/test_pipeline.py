"""End-to-end tests that each pipeline stage removes exactly the expected rows."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import make_edge_case_docs, generate_text
from tests.support import assert_rows_equal, create_arrow_table

# The extra columns deliberately collide with column names the stages use internally.
DOCUMENTS_SCHEMA = (
    "doc_id long, text string, score string, kept string, n_hit string, length string"
)


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(docs, labels, benchmark_items):
        tables = {
            "documents": create_arrow_table(
                [(*doc, "a", None, "b", "c") for doc in docs], DOCUMENTS_SCHEMA
            ),
            "labels": create_arrow_table(labels, "doc_id long, toxic int"),
            "benchmark": create_arrow_table(
                benchmark_items, "item_id long, text string"
            ),
        }
        for name, table in tables.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")

    return run_pipeline


def test_each_stage_removes_only_expected_rows(spark, run, tmp_path):
    clean = [(seed, generate_text(seed, 120)) for seed in range(100, 300)]
    # The insults are synthetic test data.
    toxic = [
        (seed, f"{generate_text(seed, 40)} stupid idiot") for seed in range(300, 330)
    ]
    exact_duplicates = [
        (400 + n, clean[0][1].replace(" ", "\n", n)) for n in range(100)
    ]
    near_duplicates = [(500, f"{clean[1][1]} and more"), (501, clean[2][1].upper())]
    contaminated = [(600, f"{generate_text(600, 50)} {generate_text(7, 12)}")]
    edge_cases = make_edge_case_docs(20_000)
    docs = (
        clean + toxic + exact_duplicates + near_duplicates + contaminated + edge_cases
    )
    labels = [(doc_id, int(doc_id >= 300)) for doc_id, _ in (clean + toxic)[::2]]
    packed_df = run(docs, labels, [(1, generate_text(7, 30))])

    removed_by_stage = [
        toxic,
        [*exact_duplicates, (1, ""), (None, None), edge_cases[3]],
        [*near_duplicates, edge_cases[2]],
        contaminated,
    ]
    for (name, _), removed_rows in zip(corpus_pipeline.STAGES, removed_by_stage):
        for row in removed_rows:
            docs.remove(row)
        stage_df = spark.read.parquet(f"{tmp_path}/stages/{name}")
        assert_rows_equal(stage_df, [(*doc, "a", None, "b", "c") for doc in docs])
    assert_rows_equal(
        packed_df.where("piece = 0").select("doc_id"), [doc[:1] for doc in docs]
    )


def test_empty_input_returns_no_sequences_and_rerun_skips_completed_stages(
    run, monkeypatch
):
    assert run([], [], []).isEmpty()
    non_callable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", non_callable_stages)
    assert run([], [], []).isEmpty()
