"""Train and apply count-based language models of any size.

Models are never broadcast. Each model is split into shards, and the corpus into blocks. A block
sends each shard one request for the scores of its distinct keys, then aggregates them per document.
A frequent key is therefore shuffled once per block rather than once per occurrence.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rowtide.llm.arrays import sizes_to_bounds, run_bounds
from rowtide.llm.columns import unique_column_name
from rowtide.llm.text import Strings, chunks
from rowtide.llm.workers import (
    Batches,
    Columns,
    arrow_schema,
    map_batches,
    prepare_workers,
)
from rowtide.operators.frames import union_all
from rowtide.session import materialize

BLOCK_BYTES = 24 * 2**20
SHARD_ROWS = 1_000_000
# Routing value for counts that must be replicated to every shard.
ALL_SHARDS = -1

_CHUNK_BYTES = 2 * 2**20
_ROW_BYTES = 64
_MAX_BUFFERED_COUNTS = 1_500_000
# Each shard replica serves about as many keys as this many full blocks request.
_BLOCKS_PER_REPLICA = 4
_ROUTING_KEYS = ["model", "shard", "copy"]
_REQUEST_SCHEMA = "model int, shard long, copy long, block long, keys binary"
_REPLY_SCHEMA = "model int, block long, keys binary, prices binary"


class Scorer(Protocol):
    """Defines what a model type counts and how it computes scores from those counts."""

    columns: str

    def keys(self, texts: Strings) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit key per token, and the bounds of each text's tokens."""

    def counted(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the model keys whose counts each token key increments, one array per count type."""

    def routes(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's route. Its score depends on rows with that route or ``ALL_SHARDS``."""

    def prices(
        self, keys: np.ndarray, counts: np.ndarray, query_keys: np.ndarray
    ) -> np.ndarray:
        """Score each query key, given a shard's keys in ascending order and their counts."""

    def totals(self, scores: np.ndarray, bounds: np.ndarray) -> Columns:
        """Aggregate token scores into the output columns for each text."""


@dataclass(frozen=True)
class CountModel:
    """A trained model. Save ``counts`` (``key``, ``route``, ``count``) to reuse it."""

    scorer: Scorer
    counts: DataFrame


def count_keys(docs_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute a model's counts over all texts, with map-side aggregation before the shuffle."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        text_chunks = (
            chunk for batch in batches for chunk in chunks(batch["text"], _CHUNK_BYTES)
        )
        for keys, counts in _accumulate_counts(
            scorer.keys(chunk)[0] for chunk in text_chunks
        ):
            for model_keys in scorer.counted(keys):
                model_keys, sums = _sum_by_key([model_keys], [counts])
                yield {
                    "key": model_keys,
                    "route": scorer.routes(model_keys),
                    "count": sums,
                }

    partial_counts_df = map_batches(
        docs_df.select("text"), count_partition, "key long, route long, count long"
    )
    return materialize(
        partial_counts_df.groupBy("key", "route").agg(F.sum("count").alias("count"))
    )


def score_documents(
    docs_df: DataFrame,
    models: Sequence[CountModel],
    block_bytes: int = BLOCK_BYTES,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Add each model's score columns to the documents, shuffling the documents once."""
    prepare_workers(docs_df.sparkSession)
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    scorers = [model.scorer for model in models]
    score_fields = StructType.fromDDL(", ".join(scorer.columns for scorer in scorers))
    docs_df = docs_df.drop(*score_fields.names)

    num_rows, text_bytes = docs_df.agg(
        F.count("*"), F.sum(octet_length("text"))
    ).first()
    num_blocks = max(
        parallelism, ((text_bytes or 0) + num_rows * _ROW_BYTES) // block_bytes + 1
    )
    shard_counts = [
        max(parallelism, model.counts.count() // shard_rows + 1) for model in models
    ]
    replica_counts = [
        -(-num_blocks // (count * _BLOCKS_PER_REPLICA)) for count in shard_counts
    ]
    block_column = unique_column_name(docs_df, "_block")

    def build_requests(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block_id = key[0].as_py()
        requests = [
            dict(
                model=model,
                shard=shard,
                copy=block_id % replica_counts[model],
                block=block_id,
                keys=keys,
            )
            for model, scorer in enumerate(scorers)
            for shard, keys in _lookup_keys_by_shard(
                block["text"], scorer, shard_counts[model]
            )
        ]
        return pa.Table.from_pylist(requests, request_schema)

    def serve_requests(
        key: tuple[pa.Scalar, ...], requests: pa.Table, shard: pa.Table
    ) -> pa.Table:
        scores = _score_requested_keys(
            requests["keys"], shard.sort_by("key"), scorers[key[0].as_py()]
        )
        return requests.select(["model", "block", "keys"]).append_column(
            "prices", scores
        )

    def score_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        scored = block.drop_columns(block_column)
        for model, (scorer, schema) in enumerate(zip(scorers, score_schemas)):
            model_replies = replies.filter(pc.equal(replies["model"], model))
            score_tables = [
                pa.table(scores, schema)
                for scores in _compute_text_scores(block["text"], model_replies, scorer)
            ]
            for field, column in zip(schema, pa.concat_tables(score_tables).columns):
                scored = scored.append_column(field, column)
        return scored

    request_schema = arrow_schema(_REQUEST_SCHEMA)
    score_schemas = [arrow_schema(scorer.columns) for scorer in scorers]
    block_id_expr = pmod(xxhash64("doc_id", "text"), lit(num_blocks))
    grouped_docs = docs_df.withColumn(block_column, block_id_expr).groupBy(block_column)
    shards_df = union_all(
        map(
            _shard_and_replicate,
            range(len(models)),
            models,
            shard_counts,
            replica_counts,
        )
    )
    grouped_requests = grouped_docs.applyInArrow(
        build_requests, _REQUEST_SCHEMA
    ).groupBy(_ROUTING_KEYS)
    replies_df = grouped_requests.cogroup(
        shards_df.groupBy(_ROUTING_KEYS)
    ).applyInArrow(serve_requests, _REPLY_SCHEMA)
    output_schema = StructType([*docs_df.schema.toNullable(), *score_fields])
    return grouped_docs.cogroup(replies_df.groupBy("block")).applyInArrow(
        score_block, output_schema
    )


def _accumulate_counts(
    key_chunks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct keys and their partial counts, flushing when the buffer grows too large."""
    keys, counts = [], []
    for chunk in key_chunks:
        value_counts = pc.value_counts(chunk)
        keys.append(value_counts.field("values").to_numpy())
        counts.append(value_counts.field("counts").to_numpy())
        if sum(map(len, keys)) > _MAX_BUFFERED_COUNTS:
            keys, counts = ([merged] for merged in _sum_by_key(keys, counts))
            if len(keys[0]) > _MAX_BUFFERED_COUNTS // 2:
                yield keys.pop(), counts.pop()
    if keys:
        yield _sum_by_key(keys, counts)


def _sum_by_key(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    encoded = pc.dictionary_encode(np.concatenate(keys))
    sums = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(sums, encoded.indices.to_numpy(), np.concatenate(counts))
    return encoded.dictionary.to_numpy(), sums


def _shard_and_replicate(
    number: int, model: CountModel, shards: int, copies: int
) -> DataFrame:
    """Explode the model's counts to one row per assigned shard and replica."""
    zero = lit(0).cast("long")
    shard_ids = when(col("route") == ALL_SHARDS, sequence(zero, lit(shards - 1)))
    shard = explode(shard_ids.otherwise(array(col("route") % shards))).alias("shard")
    sharded_df = model.counts.select(lit(number).alias("model"), shard, "key", "count")
    return sharded_df.withColumn("copy", explode(sequence(zero, lit(copies - 1))))


def _lookup_keys_by_shard(
    texts: Strings, scorer: Scorer, shards: int
) -> Iterator[tuple[int, bytes]]:
    key_chunks = [
        pc.unique(scorer.keys(chunk)[0]) for chunk in chunks(texts, _CHUNK_BYTES)
    ]
    keys = pc.unique(pa.chunked_array(key_chunks)).to_numpy()
    shard_ids = scorer.routes(keys) % shards
    for indices in np.split(
        order := np.argsort(shard_ids), run_bounds(shard_ids[order])[1:-1]
    ):
        yield int(shard_ids[indices[0]]), keys[indices].tobytes()


def _score_requested_keys(
    requests: pa.ChunkedArray, shard: pa.Table, scorer: Scorer
) -> pa.Array:
    if not len(requests):
        return pa.array([], pa.binary())
    query_keys, inverse = np.unique(
        _unpack_array(requests, np.int64), return_inverse=True
    )
    scores = scorer.prices(
        shard["key"].to_numpy(), shard["count"].to_numpy(), query_keys
    )[inverse]
    split_points = sizes_to_bounds(
        pc.binary_length(requests).to_numpy() // query_keys.itemsize
    )[1:-1]
    return pa.array(
        [chunk.tobytes() for chunk in np.split(scores, split_points)], pa.binary()
    )


def _compute_text_scores(
    texts: Strings, replies: pa.Table, scorer: Scorer
) -> Iterator[Columns]:
    scored_keys = pa.array(_unpack_array(replies["keys"], np.int64))
    scores = _unpack_array(replies["prices"], np.float64)
    for chunk in chunks(texts, _CHUNK_BYTES):
        keys, bounds = scorer.keys(chunk)
        yield scorer.totals(
            scores.take(pc.index_in(keys, scored_keys).to_numpy()), bounds
        )


def _unpack_array(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
