"""Vectorized text processing on flat byte buffers and word spans, avoiding per-row Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    batch_slices,
)

# Text is processed in chunks of about this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 2**19
# A chunk has at most 2 ** ROW_BITS rows, so a row index and a hash can be packed into one integer.
ROW_BITS = 12

_BYTES = np.arange(256)
# Lookup tables of word bytes: all except ASCII whitespace, or all except ASCII non-alphanumerics.
NOT_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

_LOW_BYTES = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)

Strings = pa.Array | pa.ChunkedArray


def chunk_slices(texts: Strings, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a text column into slices of bounded byte size. Oversized texts get their own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return batch_slices(np.maximum(sizes, CHUNK_BYTES >> ROW_BITS), max_bytes)


def chunks(texts: Strings, max_bytes: int = CHUNK_BYTES) -> Iterator[Strings]:
    return (texts[row_slice] for row_slice in chunk_slices(texts, max_bytes))


@dataclass(frozen=True)
class TextBuffer:
    """The concatenated UTF-8 bytes of a batch of texts, each followed by one space."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Strings) -> TextBuffer:
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        if isinstance(padded, pa.ChunkedArray):
            padded = padded.combine_chunks()
        _, offsets, data = padded.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(padded) + 1).astype(np.int64)
        return cls(np.frombuffer(data, np.uint8, bounds[-1]), bounds)

    def lower(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBuffer(
            self.data + is_upper.view(np.uint8) * np.uint8(32), self.bounds
        )

    def words(self, is_word_byte: np.ndarray = NOT_SPACE) -> WordSpans:
        """Split into maximal runs of word bytes. ``is_word_byte`` must be false for a space."""
        # Use bytes.translate because NumPy indexing would first widen every byte to 64 bits.
        word_mask = np.frombuffer(
            self.data.tobytes().translate(is_word_byte.tobytes()), bool
        )
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = np.ascontiguousarray(edges[::2])
        return WordSpans(
            self.data,
            starts,
            edges[1::2] - starts,
            np.searchsorted(starts, self.bounds),
        )


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in ``data``; ``bounds`` delimits the spans of each text."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as strings, from a zero-copy view of alternating gaps and words."""
        offsets = np.zeros(2 * len(self.sizes) + 1, np.int32)
        offsets[1::2], offsets[2::2] = self.starts, self.starts + self.sizes
        segments = pa.StringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, self.data))
        )
        return segments.take(np.arange(1, len(segments), 2, dtype=np.int32))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            block = blocks[positions] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            return mix64(block + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_blocks(self.starts, self.sizes)
        long_words = np.flatnonzero(self.sizes > 8)
        num_tail_blocks = (self.sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_tail_blocks)
        offsets = 8 * concat_ranges(1, num_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + offsets, self.sizes[word_indices] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, sizes_to_bounds(num_tail_blocks)[:-1]
        )
        return hashes


def terms_of(chunk: Strings) -> WordSpans:
    """Lowercase A-Z and split into runs of ASCII alphanumerics and non-ASCII characters."""
    return TextBuffer.of(chunk).lower().words(ALPHANUMERIC)


def dictionary_encode_words(
    texts: Strings, split_words: Callable[[Strings], WordSpans]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of the texts, each word's vocabulary index, and each text's bounds.

    Splitting uses about 20 times the text size in memory, so it is done chunk by chunk.
    """
    strings = [pa.array([], pa.string())]
    word_counts = [np.empty(0, np.int64)]
    for words in map(split_words, chunks(texts)):
        strings.append(words.strings())
        word_counts.append(np.diff(words.bounds))
    encoded = pa.concat_arrays(strings).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_bounds(np.concatenate(word_counts)),
    )
