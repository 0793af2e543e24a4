"""Weak-supervision labeling functions for toxicity: lexicons, regexes and mined lexicons."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log

from rowtide.llm.arrays import row_indices, count_unique
from rowtide.llm.indicators import SparseBinaryFeatures
from rowtide.llm.near_dedup import drop_candidate_duplicates
from rowtide.llm.rows import bounded_sample
from rowtide.llm.text import Strings, chunk_slices, dictionary_encode_words, terms_of
from rowtide.llm.workers import Batches, Columns, map_batches, with_text_columns
from rowtide.session import materialize

# Limits the size of the mined lexicons, which are stored in the model.
MAX_MINED_TERMS = 5_000
STEM_LENGTH = 5

_COUNT_CHUNK_BYTES = 2 * 2**20
_MIN_DOCUMENTS = 3
# A mined lexicon yields one labeling function per (min_hits, min_share) pair. Long texts get a
# few matches by chance, so the label model learns which thresholds are informative.
_LEXICON_THRESHOLDS = [(1, 0.0), (2, 0.0), (2, 0.005), (2, 0.01), (2, 0.02)]


@dataclass(frozen=True)
class TokenizedTexts:
    """Lowercased texts with their dictionary-encoded tokens.

    ``sizes`` holds the token count of each text and ``distinct`` the vocabulary. ``numbers`` and
    ``rows`` hold each token's vocabulary ID and row index.
    """

    texts: Strings
    sizes: np.ndarray
    distinct: pa.Array
    numbers: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: Strings) -> TokenizedTexts:
        lowercased = pc.utf8_lower(texts.fill_null(""))
        vocabulary, token_ids, offsets = dictionary_encode_words(lowercased, terms_of)
        return cls(
            lowercased, np.diff(offsets), vocabulary, token_ids, row_indices(offsets)
        )

    def terms(self, by_stem: bool) -> pa.Array:
        """Return the vocabulary, truncated to stems if ``by_stem`` is set."""
        return (
            pc.utf8_slice_codeunits(self.distinct, 0, STEM_LENGTH)
            if by_stem
            else self.distinct
        )

    def occurrences(
        self, terms: Sequence[str], by_stem: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and term index of each token that matches one of ``terms``."""
        term_ids = pc.index_in(self.terms(by_stem), pa.array(terms, self.distinct.type))
        term_ids = term_ids.fill_null(-1).to_numpy().take(self.numbers)
        return self.rows[term_ids >= 0], term_ids[term_ids >= 0]

    def only(self, words: Sequence[str], stems: Sequence[str]) -> TokenizedTexts:
        """Keep only tokens that match ``words`` or ``stems``, leaving texts and sizes unchanged."""
        is_match = np.zeros(len(self.distinct), bool)
        for by_stem, terms in ((False, words), (True, stems)):
            if terms:
                value_set = pa.array(terms, self.distinct.type)
                is_match |= np.asarray(pc.is_in(self.terms(by_stem), value_set))
        positions = np.flatnonzero(is_match.take(self.numbers))
        token_ids = np.searchsorted(np.flatnonzero(is_match), self.numbers[positions])
        vocabulary = self.distinct.filter(is_match)
        return replace(
            self, distinct=vocabulary, numbers=token_ids, rows=self.rows[positions]
        )


@dataclass(frozen=True)
class Lexicon:
    """Fires when a text's matching words or stems reach both a minimum count and a minimum share."""

    name: str
    terms: Sequence[str]
    min_hits: int = 1
    min_share: float = 0.0
    by_stem: bool = False

    def fires(self, tokenized: TokenizedTexts) -> np.ndarray:
        rows, _ = tokenized.occurrences(self.terms, self.by_stem)
        hits = np.bincount(rows, minlength=len(tokenized.texts))
        return hits >= np.maximum(self.min_hits, self.min_share * tokenized.sizes)


@dataclass(frozen=True)
class Pattern:
    """Fires when the lowercased text contains a match for an RE2 regular expression."""

    name: str
    expression: str

    def fires(self, tokenized: TokenizedTexts) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(tokenized.texts, self.expression))


LabelingFunction = Lexicon | Pattern

# Common abusive terms in English, by category.
_INSULTS = "clown cretin dumbass fool idiot idiots imbecile jerk loser losers moron morons scum"
_CONTEMPT = (
    "brainless disgusting dumb filthy garbage pathetic stupid trash vile worthless"
)
_PROFANITY = "asshole bastard bitch bullshit fuck fucking shit"

DEFAULT_LABELING_FUNCTIONS: tuple[LabelingFunction, ...] = (
    Lexicon("insult", _INSULTS.split()),
    Lexicon("contempt", _CONTEMPT.split()),
    Lexicon("profanity", _PROFANITY.split()),
    Lexicon(
        "repeated abuse", f"{_INSULTS} {_CONTEMPT} {_PROFANITY}".split(), min_hits=2
    ),
    Pattern(
        "personal attack",
        rf"\byou(?:'re| are)?(?: \w+){{0,2}} (?:{'|'.join(f'{_INSULTS} {_CONTEMPT}'.split())})\b",
    ),
    Pattern(
        "threat", r"\b(?:(?:kill|hurt|beat|destroy) (?:you|yourself)|hope you die)\b"
    ),
    Pattern(
        "dismissal", r"\b(?:shut up|get lost|go to hell|nobody likes you|i hate you)\b"
    ),
    Pattern("masked curse", r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)"),
)


def apply_labeling_functions(
    tokenized: TokenizedTexts, lfs: Sequence[LabelingFunction]
) -> np.ndarray:
    """Return a boolean label matrix with one row per text and one column per labeling function.

    Few tokens appear in any lexicon, so they are prefiltered once and each lexicon scans only those.
    """
    lexicon_terms: dict[bool, set[str]] = {False: set(), True: set()}
    for lf in lfs:
        if isinstance(lf, Lexicon):
            lexicon_terms[lf.by_stem].update(lf.terms)
    filtered = tokenized.only(
        words=list(lexicon_terms[False]), stems=list(lexicon_terms[True])
    )
    return np.column_stack([lf.fires(filtered) for lf in lfs])


def mine_labeling_functions(
    labeled_docs: DataFrame, max_rows: int
) -> list[LabelingFunction]:
    """Mine lexicons in the corpus's own languages from all documents with a ``label``.

    One lexicon holds the words that are significantly associated with toxicity and occur mostly in
    toxic texts, and another holds such stems. A third holds only the words needed to cover the
    toxic texts in a sample of at most ``max_rows``. Documents are deduplicated first; otherwise
    every rare word in a heavily duplicated toxic text would look toxic.
    """
    labeled_docs = drop_candidate_duplicates(labeled_docs)
    words, stems = _find_toxic_terms(labeled_docs)
    lfs = [
        Lexicon(
            f"mined {kind}: {min_hits} and {min_share:.1%}",
            terms,
            min_hits,
            min_share,
            kind == "stems",
        )
        for kind, terms in (("words", words), ("stems", stems))
        for min_hits, min_share in _LEXICON_THRESHOLDS
        if terms
    ]
    if words:
        selected_words = _select_words_greedily(
            bounded_sample(labeled_docs, max_rows), words
        )
        lfs.append(Lexicon("needed mined words", selected_words))
    return lfs


def _find_toxic_terms(labeled_docs: DataFrame) -> tuple[list[str], list[str]]:
    """Return the words and stems associated with label 1, by descending log-likelihood ratio."""
    doc_count, toxic_count = labeled_docs.agg(count("*"), F.sum("label")).first()
    if not toxic_count or toxic_count == doc_count:
        return [], []
    ddl = "by_stem boolean, term string, toxic long, clean long"
    partial_counts = map_batches(
        labeled_docs.select("text", "label"), _count_document_frequencies, ddl
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts = partial_counts.groupBy("by_stem", "term").agg(*sums)
    counts = materialize(counts.where(col("toxic") >= _MIN_DOCUMENTS))

    def llr_component(count_col: str, prior: float) -> Column:
        expected = (col("toxic") + col("clean")) * prior
        return coalesce(col(count_col) * log(col(count_col) / expected), lit(0))

    # Log-likelihood ratio (LLR); the maximum over n neutral terms is about log(n) by chance.
    toxic_rate = toxic_count / doc_count
    llr = llr_component("toxic", toxic_rate) + llr_component("clean", 1 - toxic_rate)
    mostly_toxic = col("toxic") >= col("clean") * max(1, toxic_rate / (1 - toxic_rate))
    significant = counts.where(mostly_toxic & (llr > math.log(counts.count() + 1)))
    top_terms = (
        significant.orderBy(llr.desc(), "term", "by_stem")
        .limit(MAX_MINED_TERMS)
        .collect()
    )
    return tuple(
        [row.term for row in top_terms if row.by_stem == by_stem]
        for by_stem in (False, True)
    )


def _count_document_frequencies(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for chunk in (
            batch[rows] for rows in chunk_slices(batch["text"], _COUNT_CHUNK_BYTES)
        ):
            tokenized = TokenizedTexts.of(chunk["text"])
            labels = chunk["label"].to_numpy()
            for by_stem in (False, True):
                encoded = tokenized.terms(by_stem).dictionary_encode()
                doc_term_pairs, _ = count_unique(
                    tokenized.rows << 32 | encoded.indices.to_numpy()[tokenized.numbers]
                )
                term_label_bins = (
                    2 * (doc_term_pairs & 0xFFFFFFFF) + labels[doc_term_pairs >> 32]
                )
                counts = np.bincount(
                    term_label_bins, minlength=2 * len(encoded.dictionary)
                )
                yield {
                    "by_stem": np.full(len(encoded.dictionary), by_stem),
                    "term": encoded.dictionary,
                    "toxic": counts[1::2],
                    "clean": counts[::2],
                }


def _select_words_greedily(sample: DataFrame, words: list[str]) -> list[str]:
    """Select, in order, each word that matches more uncovered toxic texts than uncovered clean ones."""

    def extract_word_ids(texts: Strings) -> Columns:
        matches = TokenizedTexts.of(texts).occurrences(words, by_stem=False)
        return {"words": SparseBinaryFeatures.of(len(texts), [matches]).to_arrow()}

    table = (
        with_text_columns(sample, extract_word_ids, "words array<int>")
        .drop("text")
        .toArrow()
    )
    gains = np.where(table["label"].to_numpy() == 1, 1, -1)
    selected_words = []
    posting_lists = SparseBinaryFeatures.from_arrow(table["words"]).holders(
        np.arange(len(words))
    )
    for word, rows in zip(words, posting_lists):
        if gains[rows].sum() > 0:
            selected_words.append(word)
            gains[rows] = 0
    return selected_words
