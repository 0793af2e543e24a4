"""Unigram language model with add-one smoothing, used as a baseline for other models' scores."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rowtide.llm.arrays import find_in_sorted, row_sums
from rowtide.llm.count_models import CountModel, count_keys
from rowtide.llm.text import Strings, TextBuffer
from rowtide.llm.workers import Columns

_END_TOKEN = 0
_ROUTES = 2**20


def train_unigram(docs: DataFrame) -> CountModel:
    """Train a unigram model by counting ASCII-lowercased words plus one end token per text.

    Scoring adds ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and
    ``base_score``, the log10 probability. Words are keyed by a 64-bit hash.
    """
    counts = count_keys(docs, UnigramScorer())
    vocab_size, total_tokens = counts.agg(count("*"), F.sum("count")).first()
    return CountModel(UnigramScorer(total_tokens or 0, vocab_size), counts)


@dataclass(frozen=True)
class UnigramScorer:
    """A :class:`~rowtide.llm.count_models.Scorer` based on unigram counts."""

    tokens: int = 0
    distinct: int = 0
    columns = "n_tokens long, n_known long, train_tokens long, base_score double"

    def keys(self, texts: Strings) -> tuple[np.ndarray, np.ndarray]:
        words = TextBuffer.of(texts).lower().words()
        keys_with_eos = np.insert(
            words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN
        )
        return keys_with_eos, words.bounds + np.arange(len(words.bounds))

    def counted(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        yield keys

    def routes(self, keys: np.ndarray) -> np.ndarray:
        return keys & (_ROUTES - 1)

    def prices(
        self, keys: np.ndarray, counts: np.ndarray, query_keys: np.ndarray
    ) -> np.ndarray:
        is_known, indices = find_in_sorted(keys, query_keys)
        train_counts = np.zeros(len(query_keys))
        train_counts[is_known] = counts[indices]
        return train_counts

    def totals(self, train_counts: np.ndarray, bounds: np.ndarray) -> Columns:
        smoothed = (train_counts + 1) / (self.tokens + self.distinct + 1)
        return {
            "n_tokens": np.diff(bounds),
            "n_known": row_sums(train_counts > 0, bounds).astype(np.int64),
            "train_tokens": np.full(len(bounds) - 1, self.tokens),
            "base_score": row_sums(np.log10(smoothed), bounds),
        }
