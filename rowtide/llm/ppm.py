"""Prediction by partial matching (PPM): a text's likelihood, or compressibility, given a corpus.

The model is a trie of byte contexts with counts of the bytes that follow each one. A byte is
encoded in the longest context in which it was observed. Each longer context first incurs an escape
and excludes its own bytes from the shorter contexts, since it would have encoded them itself.

The trie is stored as a flat array. Each edge is packed into one integer: the depth in the top byte,
then the context bytes, and the next byte lowest. When sorted, a node's edges are contiguous.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from rowtide.llm.arrays import find_in_sorted, mix64, row_sums, run_bounds
from rowtide.llm.count_models import ALL_SHARDS, CountModel, count_keys
from rowtide.llm.text import Strings, TextBuffer
from rowtide.llm.workers import Columns

ORDER = 4
# Sentinel byte that never occurs in UTF-8. It terminates each text and left-pads its first contexts.
BOUNDARY = 0xFF
# Standard PPM escape methods, as (count discount, escape weight per context, escape weight per
# distinct byte).
ESCAPES = {"A": (0.0, 1.0, 0.0), "C": (0.0, 0.0, 1.0), "D": (0.5, 0.0, 0.5)}

_DEPTH_SHIFT = 56
# Contexts are sharded by their last two bytes; shorter contexts are replicated to every shard.
_ROUTED_BYTES = 2


def train_ppm(docs: DataFrame, order: int = ORDER, escape: str = "D") -> CountModel:
    """Train a PPM model by counting all contexts of up to ``order`` bytes, lowercasing A-Z.

    Scoring adds ``score``, the log10 probability of a text including its terminator, and
    ``bits_per_byte``. An empty text is scored on the terminator alone. With no training data,
    every byte costs eight bits.
    """
    if not 0 <= order <= 6 or escape not in ESCAPES:
        raise ValueError(
            f"the order is 0 to 6, and the escape one of {', '.join(ESCAPES)}"
        )
    scorer = PPMScorer(order, escape)
    return CountModel(scorer, count_keys(docs, scorer))


@dataclass(frozen=True)
class PPMScorer:
    """A :class:`~rowtide.llm.count_models.Scorer` backed by a PPM context trie."""

    order: int
    escape: str
    columns = "score double, bits_per_byte double"

    def keys(self, texts: Strings) -> tuple[np.ndarray, np.ndarray]:
        lowered = TextBuffer.of(texts).lower()
        padded = np.concatenate([np.zeros(7, np.uint8), lowered.data])
        padded[lowered.bounds[1:] + 6] = BOUNDARY
        windows = np.ndarray(len(lowered.data), ">i8", padded, strides=(1,)).astype(
            np.int64
        )
        starts = lowered.bounds[:-1]
        sizes = np.diff(lowered.bounds)
        for offset in range(self.order):
            windows[starts[sizes > offset] + offset] |= -1 << 8 * (offset + 1)
        return _edges(windows, self.order), lowered.bounds

    def counted(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        return (_edges(keys, depth) for depth in range(self.order + 1))

    def routes(self, keys: np.ndarray) -> np.ndarray:
        context_suffix = (keys >> 8) & (256**_ROUTED_BYTES - 1)
        shard_key = (mix64(context_suffix.view(np.uint64)) >> np.uint64(40)).view(
            np.int64
        )
        is_replicated = (keys >> _DEPTH_SHIFT) < min(_ROUTED_BYTES, self.order)
        return np.where(is_replicated, ALL_SHARDS, shard_key)

    def prices(
        self, keys: np.ndarray, counts: np.ndarray, query_keys: np.ndarray
    ) -> np.ndarray:
        # A node's bytes are a subset of the next shorter context's. Its exclusions there are
        # therefore independent of the text, and include those of all longer contexts.
        bounds = run_bounds(keys >> 8)
        nodes = keys[bounds[:-1]] >> 8
        num_distinct = np.diff(bounds)
        has_suffix, suffix_idx = find_in_sorted(
            keys, _edges(keys, np.maximum((keys >> _DEPTH_SHIFT) - 1, 0))
        )
        suffix_counts = np.zeros(len(keys))
        suffix_counts[has_suffix] = counts[suffix_idx]
        totals = row_sums(counts, bounds)
        exclusion_totals = row_sums(suffix_counts, bounds)

        discount, per_context, per_byte = ESCAPES[self.escape]
        probability = np.ones(len(query_keys))
        is_pending = np.ones(len(query_keys), bool)
        excluded_count, excluded_bytes = np.zeros((2, len(query_keys)))
        for depth in range(self.order, -1, -1):
            idx = np.flatnonzero(is_pending)
            has_node, node = find_in_sorted(nodes, _edges(query_keys[idx], depth) >> 8)
            idx = idx[has_node]
            num_symbols = num_distinct[node] - excluded_bytes[idx]
            weight = per_context + per_byte * num_symbols
            total = totals[node] - excluded_count[idx] - discount * num_symbols + weight
            is_seen, edge = find_in_sorted(keys, _edges(query_keys[idx], depth))
            weight[is_seen] = counts[edge] - discount
            probability[idx] *= np.divide(
                weight, total, out=np.ones(len(idx)), where=num_symbols > 0
            )
            excluded_count[idx], excluded_bytes[idx] = (
                exclusion_totals[node],
                num_distinct[node],
            )
            is_pending[idx[is_seen]] = False
        probability[is_pending] /= 256 - excluded_bytes[is_pending]
        return np.log10(probability)

    def totals(self, log_probs: np.ndarray, bounds: np.ndarray) -> Columns:
        score = row_sums(log_probs, bounds)
        return {"score": score, "bits_per_byte": -score * np.log2(10) / np.diff(bounds)}


def _edges(windows: np.ndarray, depth: int | np.ndarray) -> np.ndarray:
    """Build edge keys from each window's lowest byte and the ``depth`` context bytes above it."""
    return depth << _DEPTH_SHIFT | windows & ((1 << 8 * (depth + 1)) - 1)
