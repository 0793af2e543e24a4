"""Weighted shingle sets, their Jaccard similarity and their DartMinHash signatures.

DartMinHash (Christiani, 2020) generates random points ("darts") in each element's weight-rank plane
using a Poisson process seeded only by the element. A dart hits a set if it lies below the element's
weight in that set. Each dart hashes to one signature coordinate, which keeps the lowest-ranked hit,
so two sets match in a coordinate with probability equal to their weighted Jaccard similarity.
Only low-rank darts are generated: about ``size * log(size)`` plus one per element,
instead of ``size`` hashes per element.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rowtide.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    find_in_sorted,
    mix64,
    row_indices,
    concat_ranges,
    row_sums,
    count_unique,
)
from rowtide.llm.text import ROW_BITS, Strings, TextBuffer

_ELEMENT_BITS = np.uint64(64 - ROW_BITS)
_SETS_PER_BATCH = 64
# Inverse CDF lookup table for Poisson(1), indexed by 16 random bits.
_POISSON = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True)
class WeightedSets:
    """Non-empty sets, each with its hashed ``elements`` in ascending order."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, texts: Strings, width: int) -> WeightedSets:
        """Build sets of ``width``-word shingles, lowercasing A-Z. A shorter text is one shingle.

        A shingle that occurs n times has weight ``1 + ln(n)``, so that repetition counts but one
        line repeated a thousand times cannot dominate the rest of a text.
        """
        words = TextBuffer.of(texts).lower().words()
        word_counts = np.diff(words.bounds)
        padded_bounds = sizes_to_bounds(np.maximum(word_counts, width))
        hashes = np.zeros(padded_bounds[-1] + width, np.uint64)
        hashes[concat_ranges(padded_bounds[:-1], word_counts)] = words.hashes()
        rolling_hashes = np.zeros(padded_bounds[-1], np.uint64)
        for offset in range(width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64
                + hashes[offset : offset + len(rolling_hashes)]
            )

        shingle_counts = np.diff(padded_bounds) - width + 1
        shingles = mix64(
            rolling_hashes[concat_ranges(padded_bounds[:-1], shingle_counts)]
        ) >> np.uint64(ROW_BITS)
        keys, frequencies = count_unique(
            _tag_with_row_index(shingles, sizes_to_bounds(shingle_counts))
        )
        rows = keys >> _ELEMENT_BITS
        bounds = np.searchsorted(rows, np.arange(len(word_counts) + 1, dtype=np.uint64))
        return cls(keys - (rows << _ELEMENT_BITS), 1 + np.log(frequencies), bounds)

    def totals(self) -> np.ndarray:
        return row_sums(self.weights, self.bounds)

    def take(self, rows: np.ndarray) -> WeightedSets:
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], sizes)
        return WeightedSets(
            self.elements[indices], self.weights[indices], sizes_to_bounds(sizes)
        )

    def overlaps(self, other: WeightedSets) -> np.ndarray:
        """Return each row's weighted intersection: the sum of shared elements' minimum weights."""
        found, indices = find_in_sorted(
            *(_tag_with_row_index(sets.elements, sets.bounds) for sets in (other, self))
        )
        min_weights = np.zeros(len(self.weights))
        min_weights[found] = np.minimum(self.weights[found], other.weights[indices])
        return row_sums(min_weights, self.bounds)


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Return a 64-bit value identifying the lowest-ranked dart for each set and coordinate."""
    ranks = np.full((len(sets.bounds) - 1, size), np.inf)
    for start in range(0, len(ranks), _SETS_PER_BATCH):
        rows = np.arange(start, min(start + _SETS_PER_BATCH, len(ranks)))
        # Enough darts to fill every coordinate with 90% probability; unfilled sets retry with more.
        expected_darts = size * (math.log(size) + 2.3)
        while len(rows):
            pending_sets = sets.take(rows)
            for set_index, dart_hash, rank in _generate_darts(
                pending_sets, expected_darts / pending_sets.totals()
            ):
                coordinate = (dart_hash & np.uint64(0xFFFFFFFF)).astype(
                    np.int64
                ) * size >> 32
                np.minimum.at(ranks.ravel(), rows[set_index] * size + coordinate, rank)
            rows = rows[np.isinf(ranks[rows]).any(axis=1)]
            expected_darts = 2 * expected_darts
    return ranks.view(np.uint64)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and return one hash per band."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys ^ values)
    return keys.view(np.int64)


def _generate_darts(
    sets: WeightedSets, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the set index, hash and rank of all darts that hit each set below its rank limit.

    The plane is split into regions that double along both axes, and each region into unit-area
    cells. For any weight and limit, few of the visited cells therefore lie mostly out of range.
    """
    set_indices = row_indices(sets.bounds)
    element_limits = rank_limits[set_indices]
    for weight_level in range(math.ceil(math.log2(1 + sets.weights.max()))):
        min_weight = 2**weight_level - 1
        active = np.flatnonzero(sets.weights > min_weight)
        for rank_level in range(math.ceil(math.log2(1 + rank_limits.max()))):
            min_rank = 2**rank_level - 1
            active = active[element_limits[active] > min_rank]
            if not len(active):
                break
            cell_width = 2.0 ** (weight_level - rank_level)
            num_columns = np.minimum(
                np.ceil((sets.weights[active] - min_weight) / cell_width), 2**rank_level
            )
            num_rows = np.minimum(
                np.ceil((element_limits[active] - min_rank) * cell_width),
                2**weight_level,
            )
            cell_counts = (num_columns * num_rows).astype(np.int64)
            cell_elements = np.repeat(active, cell_counts)
            column, row = np.divmod(
                concat_ranges(0, cell_counts),
                np.repeat(num_rows.astype(np.int64), cell_counts),
            )
            cell_ids = column << 38 | row << 12 | (weight_level << 6 | rank_level)
            cell_hashes = mix64(
                sets.elements[cell_elements] + mix64(cell_ids.view(np.uint64))
            )

            dart_counts = _POISSON[cell_hashes >> np.uint64(48)].astype(np.int64)
            dart_cells = np.repeat(np.arange(len(cell_hashes)), dart_counts)
            dart_hashes = mix64(
                cell_hashes[dart_cells] + concat_ranges(1, dart_counts).view(np.uint64)
            )
            dart_elements = cell_elements[dart_cells]
            weight = (
                min_weight
                + (column[dart_cells] + _hash_to_uniform(dart_hashes, 32)) * cell_width
            )
            rank = (
                min_rank
                + (row[dart_cells] + _hash_to_uniform(mix64(dart_hashes), 53))
                / cell_width
            )
            is_hit = (weight < sets.weights[dart_elements]) & (
                rank < element_limits[dart_elements]
            )
            yield set_indices[dart_elements[is_hit]], dart_hashes[is_hit], rank[is_hit]


def _hash_to_uniform(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64) * 2.0**-bits


def _tag_with_row_index(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Pack each element's row index into its high bits."""
    return row_indices(bounds).view(np.uint64) << _ELEMENT_BITS | elements
