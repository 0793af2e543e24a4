"""Test exact deduplication against a reference that groups by normalized text."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex, when

from rowtide.llm import exact_dedup, queries
from rowtide.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, merge_runs
from rowtide.plans.catalog import get_equivalent_sql
from tests.llm.corpus import create_docs_df, min_doc_id, make_edge_case_docs
from tests.llm.plans import assert_no_python_udfs, recorded_plans
from tests.support import assert_matches_sql, assert_rows_equal, data_dir

WHITESPACE_VARIANTS = [
    (10, "a  b"),
    (9, "a\tb"),
    (9, "a\r\n b"),
    (None, "a b"),
    (11, " a b"),
    (12, "a b"),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return groups


def test_duplicate_groups_query_matches_equivalent_sql(spark):
    query = queries.exact_duplicate_groups
    input_dir = data_dir("sf0.01")
    assert (
        assert_matches_sql(
            query(spark, input_dir), get_equivalent_sql(query), input_dir
        )
        == 1000
    )


def test_groups_edge_case_rows_without_python_udfs(spark):
    rows = make_edge_case_docs() + WHITESPACE_VARIANTS
    with recorded_plans(exact_dedup) as plans:
        result_df = exact_duplicates(
            create_docs_df(spark, rows, "keep_id kept run digest normal text_hash")
        )
    assert_no_python_udfs(plans, result_df)
    expected = [
        (doc_id, min_doc_id(ids), len(ids), doc_id == min_doc_id(ids), digest)
        for text, ids in group_duplicates(rows).items()
        for digest in [hashlib.sha256(text.encode()).hexdigest()]
        for doc_id in ids
    ]
    assert_rows_equal(result_df.drop("text_hash"), expected)


def test_keeps_exactly_one_complete_row_per_group(spark):
    rows = make_edge_case_docs() + WHITESPACE_VARIANTS
    deduped_rows = drop_exact_duplicates(
        create_docs_df(spark, rows, "kept _doc_id count")
    ).collect()
    assert all(row[:2] in rows and row[2:] == ("clash",) * 3 for row in deduped_rows)
    expected = {text: [min_doc_id(ids)] for text, ids in group_duplicates(rows).items()}
    assert group_duplicates(row[:2] for row in deduped_rows) == expected


@pytest.mark.parametrize("fan_in", [2, 5])
def test_multi_pass_merge_handles_hash_collisions(spark, fan_in):
    # Skew a third of the rows onto one text, and make each pair of texts collide on a digest.
    text_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 200)
    df = spark.range(3000).withColumn("witness", text_id)
    digest = unhex(sha2((text_id % 100).cast("string"), 256)).alias("digest")
    digests_df = df.select(
        (df.id % 13).alias("run"), digest, "witness", df.id.alias("holder")
    )
    merged_df = merge_runs(digests_df, fan_in, block_entries=16)
    assert_rows_equal(
        merged_df.drop("digest"), df.groupBy("witness").agg(F.min("id"), count("*"))
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(create_docs_df(spark, [])).isEmpty()
