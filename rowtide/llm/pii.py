"""Pseudonymization of PII and secrets with realistic surrogates, using only DataFrame functions.

Unlike masking, this keeps the text natural. An entity maps to the same surrogate regardless of
where it appears or how it is formatted, so references stay consistent. No two entities share a
surrogate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from rowtide.llm.columns import unique_column_name
from rowtide.llm.entities import MENTION_REGEX, normalize_entity, parse_mention
from rowtide.llm.rows import text_or_empty
from rowtide.llm.surrogates import (
    propose_surrogate,
    match_original_format,
    replace_given_names,
)
from rowtide.operators.frames import with_pushdown_barrier, union_all
from rowtide.operators.skew import broadcast_if_small, lookup_join
from rowtide.session import materialize

_MAX_ATTEMPTS = 64
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` and add ``spans``: each surrogate's ``kind`` and new text offsets.

    Detects emails, phone, card, social security and bank account numbers, IPv4 addresses, keys
    and passwords, and names with a title or a known given name. Surrogates preserve the script,
    case, separators, length, country, check digits and gender of the original. Texts with no
    matches, including nulls, pass through unchanged without a shuffle.

    The result is deterministic for a given ``key`` and corpus. The key appears in the query plan,
    so protect Spark's event log as you would the key itself.
    """
    docs = docs.drop("spans")
    id_col = unique_column_name(docs, "_row")
    rewritten_col = unique_column_name(docs, "_rewritten")
    has_mention = text_or_empty().rlike(MENTION_REGEX)
    pii_docs = materialize(
        docs.where(has_mention).withColumn(id_col, monotonically_increasing_id())
    )

    replacements = _build_replacements(
        pii_docs.select(id_col, "text").toDF("row", "text"), key
    )
    joined = pii_docs.join(replacements.toDF(id_col, rewritten_col, "spans"), id_col)
    gaps = split("text", MENTION_REGEX)
    fragments = zip_with(
        gaps, rewritten_col, lambda gap, surrogate: concat_ws("", gap, surrogate)
    )
    rewritten = joined.withColumn("text", array_join(fragments, "")).drop(
        id_col, rewritten_col
    )
    return (
        docs.where(~has_mention)
        .withColumn("spans", array().cast(_SPANS_TYPE))
        .union(rewritten)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``entity`` (a ``kind``, ``value`` struct).

    A candidate is rejected if it collides with a real value of that kind anywhere in the corpus,
    is already assigned, or is also proposed for an entity that sorts earlier. Only entities with
    a rejected candidate are retried.
    """
    pending = materialize(entities)
    reserved = [pending.select(col("entity").alias("claim"))]
    assignments, pending_count = [], pending.count()
    for attempt in range(_MAX_ATTEMPTS):
        proposed_value = propose_surrogate(
            col("entity.kind"), col("entity.value"), key, attempt
        )
        candidate = struct("entity.kind", proposed_value.alias("value")).alias("claim")
        candidates = materialize(pending.select("entity", candidate))
        hashes = broadcast_if_small(
            candidates.select(xxhash64("claim").alias("hash")), pending_count
        )
        collisions = union_all(reserved).join(
            hashes, xxhash64("claim") == col("hash"), "left_semi"
        )
        # Reserved values have a null entity, so they sort first and take precedence.
        rank = row_number().over(Window.partitionBy("claim").orderBy("entity"))
        ranked = union_all([candidates, collisions]).withColumn("won", rank == 1)
        results = materialize(ranked.where(isnotnull("entity")))

        surrogate = col("claim.value").alias("surrogate")
        assignments.append(results.where("won").select("entity", surrogate))
        reserved.append(results.where("won").select("claim"))
        pending = results.where(~col("won"))
        if not (pending_count := pending.count()):
            return union_all(assignments)
    raise RuntimeError(f"no free surrogate is left for {pending_count} entities")


def _build_replacements(texts: DataFrame, key: str) -> DataFrame:
    """Return the replacement strings and their spans for each ``row``, in mention order."""
    mentions = materialize(_extract_mentions(texts))
    entities = mentions.where(col("value") != "").select("entity").distinct()
    matched = lookup_join(mentions, assign_surrogates(entities, key), "entity")
    formatted = match_original_format(
        col("kind"), col("value"), coalesce("surrogate", lit(""))
    )
    replacement = concat(
        replace_given_names(col("lead"), key), formatted, "tail"
    ).alias("new")

    end = F.sum(col("gap") + length("new")).over(
        Window.partitionBy("row").orderBy("place")
    )
    replacements = matched.select("row", "place", "gap", "kind", replacement)
    with_offsets = replacements.withColumn("end", end.cast("int"))
    span = struct("kind", (col("end") - length("new")).alias("start"), "end").alias(
        "span"
    )
    ordered = sort_array(collect_list(struct("place", "new", span))).alias("in_order")
    return (
        with_offsets.groupBy("row")
        .agg(ordered)
        .select("row", "in_order.new", "in_order.span")
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return each mention's parsed fields, normalized ``entity`` and preceding ``gap`` length."""
    gaps = transform(split("text", MENTION_REGEX), lambda gap: length(gap)).alias("gap")
    zipped = arrays_zip(
        gaps, regexp_extract_all("text", lit(MENTION_REGEX), 0).alias("mention")
    )
    exploded = texts.select("row", posexplode(zipped).alias("place", "step"))
    mentions = exploded.select("row", "place", "step.*").where(isnotnull("mention"))
    parsed = with_pushdown_barrier(mentions, parts=parse_mention(col("mention")))
    entity = struct("kind", normalize_entity(col("kind"), col("value")).alias("value"))
    return parsed.select("row", "place", "gap", "parts.*").withColumn("entity", entity)
