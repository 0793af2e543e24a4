"""Language identification with a byte-level CNN over sliding windows of the full text."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from rowtide.llm.arrays import sizes_to_bounds, row_indices, concat_ranges, row_sums
from rowtide.llm.byte_cnn import PADDING, ByteCNN
from rowtide.llm.rows import bounded_sample, text_or_empty
from rowtide.llm.text import Strings, TextBuffer, chunk_slices
from rowtide.llm.workers import Batches, Columns, map_batches, with_text_columns

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 20_000
WINDOW_BYTES = 128
WIDTHS = (2, 3, 5)

# Windows overlap just enough for every filter to be applied at every byte position.
_STRIDE = WINDOW_BYTES - max(WIDTHS) + 1
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """A byte-level CNN and the language label of each output class."""

    languages: Sequence[str]
    network: ByteCNN


def train_language_id(
    docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    windows_per_row: int = 4,
    num_filters: int = 16,
    steps: int = 1000,
) -> LanguageModel:
    """Train on evenly spaced windows of at most ``max_rows`` texts with a letter and a ``lang``."""

    def sample_windows(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in (batch[rows] for rows in chunk_slices(batch["text"])):
                windows, bounds = _windows(chunk["text"])
                fractions = (np.arange(windows_per_row) + 0.5) / windows_per_row
                indices = bounds[:-1, None] + np.outer(
                    np.diff(bounds), fractions
                ).astype(np.int64)
                packed = [doc_windows.tobytes() for doc_windows in windows[indices]]
                yield {
                    "doc_id": chunk["doc_id"],
                    "lang": chunk["lang"],
                    "windows": packed,
                }

    labeled_docs = docs.where(isnotnull("lang")).select(
        col("doc_id").cast("long"), "lang", "text"
    )
    sample = bounded_sample(labeled_docs, max_rows).where(_has_letter())
    table = map_batches(
        sample, sample_windows, "doc_id long, lang string, windows binary"
    ).toArrow()
    table = table.sort_by("doc_id")

    languages, classes = np.unique(table["lang"].to_numpy(), return_inverse=True)
    windows = np.frombuffer(b"".join(table["windows"].to_pylist()), np.uint8)
    rng = np.random.default_rng(0)
    network = ByteCNN.random(WIDTHS, num_filters, max(len(languages), 1), rng)
    if len(languages) > 1:
        classes = np.repeat(classes, windows_per_row)
        network.fit(windows.reshape(-1, WINDOW_BYTES), classes, steps, rng)
    return LanguageModel(languages.tolist() or [UNDETERMINED], network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its mean probability over windows weighted by letter count.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    had no training data. Ties go to the language that sorts first.
    """

    def predict(texts: Strings) -> Columns:
        windows, bounds = _windows(texts)
        letter_counts = _IS_LETTER.take(windows).sum(axis=1, keepdims=True)
        scores = row_sums(model.network.probabilities(windows) * letter_counts, bounds)
        return {
            "lang_pred": pa.array(model.languages).take(scores.argmax(axis=1)),
            "score": scores.max(axis=1) / np.maximum(scores.sum(axis=1), 1e-9),
        }

    scored = with_text_columns(docs, predict, "lang_pred string, score double")
    is_determined = _has_letter() & (col("lang_pred") != UNDETERMINED)
    return scored.withColumns(
        {
            "lang_pred": when(is_determined, col("lang_pred")).otherwise(UNDETERMINED),
            "score": when(is_determined, col("score")).otherwise(0.0),
        }
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _windows(texts: Strings) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding byte windows and each text's window bounds, padding its last window."""
    lowered = TextBuffer.of(texts).lower()
    window_counts = 1 + np.maximum(
        -((WINDOW_BYTES - np.diff(lowered.bounds)) // _STRIDE), 0
    )
    bounds = sizes_to_bounds(window_counts)
    text_idx = row_indices(bounds)
    starts = lowered.bounds[text_idx] + _STRIDE * concat_ranges(0, window_counts)
    padded = np.pad(lowered.data, (0, WINDOW_BYTES))
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[starts]
    windows[
        np.arange(WINDOW_BYTES) >= (lowered.bounds[text_idx + 1] - starts)[:, None]
    ] = PADDING
    return windows, bounds
