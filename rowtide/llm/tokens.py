"""Tokenize documents into chunks of token ids that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from rowtide.llm.arrays import sizes_to_bounds, concat_ranges
from rowtide.llm.text import (
    Strings,
    TextBuffer,
    WordSpans,
    chunk_slices,
    dictionary_encode_words,
)
from rowtide.llm.workers import Batches, Columns, map_batches

MAX_SEQUENCE_TOKENS = 2048
TOKEN_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_ENCODE_CHUNK_BYTES = 4 * 2**20
_WORDS_PER_CALL = 512
# Each worker caches the token ids of this many words, using about 60 MB.
_MAX_CACHED_WORDS = 2**21
# Words are batch-encoded with this rare separator, whose token id marks the end of each word.
_WORD_SEPARATOR = "~"
# Punctuation that is not used in contractions or special tokens, and the Latin-1 letters.
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*,.:;?'))
_LETTERS = [chr(code).encode() for code in range(256) if chr(code).isalpha()]


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a file name against the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int = 0,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``max_tokens``.

    Columns: ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). An empty text yields only the EOS token.

    ``tokenizer_path`` is a ``tokenizers`` library file that only the driver needs to read.
    Set ``by_word`` if the tokenizer splits on and discards whitespace, and splits punctuation
    from the preceding letter. A word's token ids are then independent of context, so each worker
    encodes it once and caches the result.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        # Workers retain the broadcast, and with it the word cache, until they run unrelated tasks.
        broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
            _Encoder(file.read())
        )

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        encode = (
            broadcast_encoder.value.by_word
            if by_word
            else broadcast_encoder.value.whole
        )
        for batch in batches:
            for row_slice in chunk_slices(batch["text"], _ENCODE_CHUNK_BYTES):
                ids, bounds = encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, bounds[1:], eos_id)
                yield _build_token_chunks(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(bounds) + 1,
                    max_tokens,
                )

    return map_batches(
        docs.select(col("doc_id").cast("long"), "text"),
        tokenize_batches,
        TOKEN_CHUNK_SCHEMA,
    )


def _build_token_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> Columns:
    chunk_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * max_tokens, max_tokens
    )
    offsets = (sizes_to_bounds(lengths) * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return {
        "doc_id": doc_ids.take(doc_indices),
        "piece": chunk_indices,
        "start": chunk_indices * max_tokens,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
    }


def _split_words_and_punctuation(chunk: Strings) -> WordSpans:
    """Split on whitespace and before punctuation after a letter, for far fewer distinct words."""
    texts = TextBuffer.of(chunk)
    punct_positions = np.flatnonzero(_IS_PUNCTUATION.take(texts.data))
    last_byte, lead_byte = (
        texts.data.take(punct_positions - offset, mode="wrap").astype(int)
        for offset in (1, 2)
    )
    prev_char = np.where(last_byte < 128, last_byte, lead_byte << 8 | last_byte)
    split_points = punct_positions[
        np.isin(prev_char, [int.from_bytes(letter, "big") for letter in _LETTERS])
    ]
    spaced = np.insert(texts.data, split_points, ord(" "))
    return TextBuffer(
        spaced, texts.bounds + np.searchsorted(split_points, texts.bounds)
    ).words()


class _Encoder:
    """Encodes a batch of texts into a flat array of token ids and per-text bounds."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._remembered: list[tuple[pa.Array, pa.Array]] = []

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _narrow_id(self) -> np.dtype:
        return np.min_scalar_type(max(self._tokenizer.get_vocab().values()))

    def whole(self, texts: Strings) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._plain_ids(text or "") for text in texts.to_pylist()]
        return np.concatenate(ids), sizes_to_bounds([len(text_ids) for text_ids in ids])

    def by_word(self, texts: Strings) -> tuple[np.ndarray, np.ndarray]:
        vocabulary, word_indices, bounds = dictionary_encode_words(
            texts, _split_words_and_punctuation
        )
        ids = self._ids_of(vocabulary).take(word_indices)
        return ids.values.to_numpy().astype(_TOKEN_ID_DTYPE), ids.offsets.to_numpy()[
            bounds
        ].astype(np.int64)

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's token ids. The cache never evicts, as frequent words appear early."""
        cached_words = pa.chunked_array(
            [words for words, _ in self._remembered], vocabulary.type
        )
        vocab_indices = pc.index_in(cached_words, vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        is_new = np.ones(len(vocabulary), bool)
        is_new[hit_indices] = False

        new_words = vocabulary.filter(is_new)
        new_ids = self._encode(new_words)
        cached_ids = pa.chunked_array(
            [ids for _, ids in self._remembered], new_ids.type
        )
        combined_ids = pa.concat_arrays(
            [*cached_ids.filter(vocab_indices.is_valid()).chunks, new_ids]
        )
        if len(new_words) and len(cached_words) < _MAX_CACHED_WORDS:
            self._remembered.append((new_words, new_ids))
        order = np.empty(len(vocabulary), np.int64)
        order[np.concatenate([hit_indices, np.flatnonzero(is_new)])] = np.arange(
            len(vocabulary)
        )
        return combined_ids.take(order)

    def _encode(self, words: pa.Array) -> pa.Array:
        ids = [np.empty(0, _TOKEN_ID_DTYPE)]
        sizes = np.zeros(len(words), np.int64)
        separator_ids = self._plain_ids(_WORD_SEPARATOR)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            batch_ids = self._plain_ids(
                f" {_WORD_SEPARATOR} ".join([*batch.to_pylist(), ""])
            )
            ends = np.flatnonzero(np.isin(batch_ids, separator_ids))
            if len(ends) == len(batch):
                batch_ids = np.delete(batch_ids, ends)
                bounds = np.r_[0, ends - np.arange(len(ends))]
            else:
                batch_ids, bounds = self.whole(batch)
            ids.append(batch_ids)
            sizes[start : start + len(batch)] = np.diff(bounds)
        flat_ids = np.concatenate(ids).astype(self._narrow_id)
        return pa.ListArray.from_arrays(
            sizes_to_bounds(sizes).astype(np.int32), flat_ids
        )

    def _plain_ids(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, _TOKEN_ID_DTYPE)
