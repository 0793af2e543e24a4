"""Helpers for identifying, labelling, sampling and filtering corpus rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    lit,
    struct,
    xxhash64,
)

from rowtide.llm.columns import unique_column_name
from rowtide.operators.skew import broadcast_if_small
from rowtide.session import materialize_with_cleanup

# Builds a DataFrame with ``doc_id`` and ``text_hash`` columns. Any intermediate data it writes is
# cleaned up before the documents are filtered.
DataFrameFactory = Callable[[], DataFrame]

_OVERSAMPLING_MARGIN = 3


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_hash() -> Column:
    """Hash the text. With ``doc_id``, this identifies a row even if ids are null or duplicated."""
    return xxhash64("text").alias("text_hash")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_labels(docs: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents to labels on ``doc_id``, returning ``doc_id``, ``text`` and ``label``.

    Labels other than 0 and 1 are ignored. Conflicting labels resolve to 1.
    """
    valid_labels = labels.where(col("label").isin(0, 1))
    deduplicated = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    label_lookup = broadcast_if_small(deduplicated, valid_labels.count())
    return docs.select("doc_id", "text").join(label_lookup, "doc_id", how)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, one per ``doc_id``, independently of input partitioning."""
    id_hash = xxhash64("doc_id")
    # Hashes are uniform, so the smallest fall in a known range and only that range needs sorting.
    fraction = (
        _OVERSAMPLING_MARGIN
        * max_rows
        / max(df.agg(approx_count_distinct(id_hash)).first()[0], 1)
    )
    candidates = (
        df.where(id_hash / 2.0**64 + 0.5 <= fraction)
        .select(id_hash.alias("draw"))
        .distinct()
    )
    cutoff = candidates.orderBy("draw").limit(max_rows).agg(F.max("draw")).first()[0]
    sampled = df.where(id_hash <= lit(cutoff))
    return sampled.groupBy(id_hash).agg(F.min(struct("*")).alias("row")).select("row.*")


def exclude_documents(docs: DataFrame, build_excluded: DataFrameFactory) -> DataFrame:
    """Drop documents whose ``doc_id`` and ``text_hash`` appear in ``build_excluded()``."""
    keys = materialize_with_cleanup(
        docs.sparkSession,
        lambda: build_excluded().select("doc_id", "text_hash").distinct(),
    )
    return join_on_document_key(docs, keys, keys.count(), "left_anti")


def filter_kept_documents(
    docs: DataFrame, build_verdicts: DataFrameFactory
) -> DataFrame:
    """Return the documents flagged as ``kept``, deduplicated by id and text.

    ``build_verdicts`` returns one row per document. Only dropped or duplicated keys are joined,
    so texts are not shuffled as long as those keys are few enough to broadcast.
    """

    def find_dropped_or_duplicate_keys() -> DataFrame:
        key_counts = build_verdicts().groupBy("doc_id", "text_hash", "kept").count()
        return key_counts.where(~col("kept") | (col("count") > 1))

    flagged_keys = materialize_with_cleanup(
        docs.sparkSession, find_dropped_or_duplicate_keys
    )
    num_flagged, num_duplicated = flagged_keys.agg(count("*"), count_if("kept")).first()
    unique_docs = join_on_document_key(docs, flagged_keys, num_flagged, "left_anti")
    if not num_duplicated:
        return unique_docs
    duplicates = join_on_document_key(
        docs, flagged_keys.where("kept"), num_duplicated, "left_semi"
    )
    return unique_docs.union(duplicates.dropDuplicates(["doc_id", "text"]))


def join_on_document_key(
    docs: DataFrame, keys: DataFrame, max_keys: int, how: str
) -> DataFrame:
    """Join documents to a narrow table of up to ``max_keys`` rows on id and ``text_hash``."""
    id_col = unique_column_name(docs, "_doc_id")
    hash_col = unique_column_name(docs, "_text_hash")
    join_keys = keys.withColumnsRenamed({"doc_id": id_col, "text_hash": hash_col})
    condition = col("doc_id").eqNullSafe(col(id_col)) & (text_hash() == col(hash_col))
    return docs.join(broadcast_if_small(join_keys, max_keys), condition, how).drop(
        id_col, hash_col
    )
