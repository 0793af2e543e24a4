"""Sparse matrices of hashed binary features for linear classifiers."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rowtide.llm.arrays import (
    sizes_to_bounds,
    row_indices,
    concat_ranges,
    row_sums,
    batch_slices,
    count_unique,
)
from rowtide.llm.text import ROW_BITS

FEATURE_BITS = 32 - ROW_BITS
FEATURES = 2**FEATURE_BITS

_VALUES_PER_BATCH = 2**20


@dataclass(frozen=True)
class SparseBinaryFeatures:
    """A binary matrix in CSR layout, with each row's distinct ``features`` in ascending order."""

    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, num_rows: int, coords: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> SparseBinaryFeatures:
        """Build a chunk's ``num_rows`` rows from pairs of row index and feature index arrays."""
        keys = [
            row.astype(np.uint32) << FEATURE_BITS | col.astype(np.uint32)
            for row, col in coords
        ]
        unique_keys, _ = count_unique(np.concatenate(keys))
        bounds = np.searchsorted(
            unique_keys >> FEATURE_BITS, np.arange(num_rows + 1, dtype=np.uint32)
        )
        return cls((unique_keys & np.uint32(FEATURES - 1)).view(np.int32), bounds)

    @classmethod
    def from_arrow(cls, feature_lists: pa.ChunkedArray) -> SparseBinaryFeatures:
        rows = feature_lists.combine_chunks()
        return cls(
            rows.flatten().to_numpy(), sizes_to_bounds(rows.value_lengths().to_numpy())
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds, self.features)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def row(self, index: int) -> np.ndarray:
        return self.features[self.bounds[index] : self.bounds[index + 1]]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(weights.take(self.features), self.bounds)

    def feature_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Sum the weights of the rows that contain each feature."""
        rows = np.flatnonzero(row_weights)
        sums = np.zeros(FEATURES)
        sizes = np.diff(self.bounds)[rows]
        for batch in batch_slices(sizes, _VALUES_PER_BATCH):
            features = self.features[
                concat_ranges(self.bounds[rows[batch]], sizes[batch])
            ]
            sums += np.bincount(
                features, np.repeat(row_weights[rows[batch]], sizes[batch]), FEATURES
            )
        return sums

    def holders(self, feature_ids: np.ndarray) -> list[np.ndarray]:
        """Return the rows that contain each of ``feature_ids``, which must be sorted ascending."""
        positions = np.flatnonzero(np.isin(self.features, feature_ids, kind="table"))
        positions = positions[np.argsort(self.features[positions], kind="stable")]
        rows = np.searchsorted(self.bounds, positions, "right") - 1
        return np.split(rows, np.searchsorted(self.features[positions], feature_ids))[
            1:
        ]


def ngrams(
    tokens: np.ndarray, bounds: np.ndarray, max_n: int
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and n-gram hashes of hashed tokens, for each n up to ``max_n``."""
    rows, hashes = row_indices(bounds), tokens
    yield rows, hashes
    for offset in range(1, max_n):
        hashes = hashes[:-1] * np.uint64(3) + tokens[offset:]
        within_row = rows[offset:] == rows[: len(hashes)]
        yield rows[offset:][within_row], hashes[within_row]


def hash_to_features(hashes: np.ndarray, feature_range: range) -> np.ndarray:
    """Map 64-bit hashes uniformly onto a range of feature indices."""
    scaled = (hashes >> np.uint64(32)) * np.uint64(len(feature_range)) >> np.uint64(32)
    return scaled + np.uint64(feature_range.start)
