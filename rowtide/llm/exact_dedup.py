"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition becomes a sorted run of its distinct digests, each with its minimum id and row
count. Each round merges the runs whose ids differ only in their last base-``fan_in`` digit, as in
a binomial tree, until one run remains. This avoids skew: even a text with a billion duplicates has
one entry per run from the start, and at most ``fan_in`` entries in any merge.

No task holds an entire run. Runs are shuffled as blocks that each cover one digest range, and each
round narrows the ranges in proportion to the growth of the merged runs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    conv,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnull,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from rowtide.llm.rows import filter_kept_documents, text_hash, text_or_empty
from rowtide.operators.skew import lookup_join
from rowtide.session import materialize

FAN_IN = 8
BLOCK_ENTRIES = 2048

# Matches any sequence of ASCII whitespace except a single space.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_RANGE_DIGITS = 15


def exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Map each document to the canonical document of its duplicate group.

    Texts are compared after collapsing ASCII whitespace to single spaces; null is treated as empty.
    Returns ``doc_id``, ``keep_id`` (the group's minimum id; null only if all ids are null),
    ``group_size`` (including repeated rows), ``kept`` (whether the two ids match), ``text_sha256``
    of the normalized text, and ``text_hash``.
    """
    assignments = _assign_canonical_docs(docs, fan_in)
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return assignments.select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "text_hash"
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Keep exactly one row per duplicate group, choosing the minimum id. Preserves all columns."""
    is_canonical = col("doc_id").eqNullSafe(col("keep_id")) & (
        col("text_hash") == col("keep_hash")
    )
    return filter_kept_documents(
        docs,
        lambda: _assign_canonical_docs(docs, fan_in).withColumn("kept", is_canonical),
    )


def merge_runs(
    digests: DataFrame, fan_in: int = FAN_IN, block_entries: int = BLOCK_ENTRIES
) -> DataFrame:
    """Return the minimum holder (``least``) and row count (``size``) per digest and witness.

    ``digests`` has ``run``, ``digest``, ``witness`` and ``holder`` (the source document) columns.
    ``witness`` is a secondary hash of the text, independent of the digest. Every merge compares it
    before combining entries, so texts with colliding digests stay in separate groups.
    """
    if fan_in < 2:
        raise ValueError("a merge takes at least two runs")
    run_sizes = digests.groupBy("run").count()
    max_run_id, max_run_size, total = run_sizes.agg(
        F.max("run"), F.max("count"), F.sum("count")
    ).first()
    max_run_id = max_run_id or 0
    max_run_size = max_run_size or 0
    total = total or 0

    entries = digests.groupBy("run", "digest", "witness").agg(
        F.min("holder").alias("least"), count("*").alias("size")
    )
    bits = (max_run_size // block_entries).bit_length()
    digest_prefix = conv(substring(F.hex("digest"), 1, _RANGE_DIGITS), 16, 10).cast(
        "long"
    )
    entry = struct(digest_prefix.alias("place"), "digest", "witness", "least", "size")
    blocks = entries.groupBy("run", _range_id(digest_prefix, bits).alias("range")).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    while max_run_id:
        max_run_id = max_run_id // fan_in
        max_run_size = min(max_run_size * fan_in, total)
        new_bits = (max_run_size // block_entries).bit_length()
        blocks = _merge_round(_split_blocks(blocks, bits, new_bits), fan_in)
        bits = new_bits
    return blocks.select(inline("entries")).drop("place")


def _assign_canonical_docs(docs: DataFrame, fan_in: int) -> DataFrame:
    normalized_text = regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, " ").alias(
        "normal"
    )
    digests = materialize(
        docs.select("doc_id", text_hash(), normalized_text).select(
            spark_partition_id().alias("run"),
            unhex(sha2("normal", 256)).alias("digest"),
            xxhash64("normal", octet_length("normal")).alias("witness"),
            struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash").alias(
                "holder"
            ),
        )
    )
    join_key = struct("digest", "witness").alias("identity")
    canonical_docs = materialize(
        merge_runs(digests, fan_in).select(join_key, "least", "size")
    )
    return lookup_join(
        digests.select(join_key, "holder"), canonical_docs, "identity", "inner"
    ).select(
        "holder.doc_id",
        "holder.text_hash",
        col("least.doc_id").alias("keep_id"),
        col("least.text_hash").alias("keep_hash"),
        col("size").alias("group_size"),
        lower(F.hex("identity.digest")).alias("text_sha256"),
    )


def _range_id(digest_prefix: Column, bits: int) -> Column:
    return shiftright(digest_prefix, 4 * _RANGE_DIGITS - bits)


def _split_blocks(blocks: DataFrame, bits: int, new_bits: int) -> DataFrame:
    """Split each block into narrower digest ranges, preserving sort order."""
    first_range = shiftleft("range", new_bits - bits)
    last_range = first_range + 2 ** (new_bits - bits) - 1
    sub_blocks = blocks.withColumn("range", explode(sequence(first_range, last_range)))
    in_range = F.filter(
        "entries", lambda entry: _range_id(entry["place"], new_bits) == col("range")
    )
    return sub_blocks.withColumn("entries", in_range)


def _merge_round(blocks: DataFrame, fan_in: int) -> DataFrame:
    # Spark sorts structs with TimSort, which detects the presorted blocks and only merges them.
    merged = blocks.groupBy(expr(f"run div {fan_in}").alias("run"), "range").agg(
        sort_array(flatten(collect_list("entries"))).alias("entries")
    )

    def keys_match(left: Column, right: Column) -> Column:
        return left["digest"].eqNullSafe(right["digest"]) & (
            left["witness"] == right["witness"]
        )

    def merge_duplicates(entry: Column, index: Column) -> Column:
        """Sum sizes into each key's first entry, which has the minimum holder; null the rest."""
        duplicates = F.filter(
            F.slice("entries", index + 1, fan_in),
            lambda other: keys_match(entry, other),
        )
        size = aggregate(
            duplicates["size"], lit(0).cast("long"), lambda acc, x: acc + x
        )
        return when(
            ~keys_match(entry, get("entries", index - 1)), entry.withField("size", size)
        )

    return merged.withColumn(
        "entries", array_compact(transform("entries", merge_duplicates))
    )
