"""Test batch word tokenization against a per-text regex reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.text import TextBuffer, dictionary_encode_words, terms_of
from tests.llm.corpus import ascii_lower, tokenize_on_whitespace

TEXTS = st.lists(st.none() | st.text() | st.text(" \t\n\x00aB1,é中🙂"), max_size=6)


def tokenize_texts(texts, split_fn):
    vocabulary, word_ids, offsets = dictionary_encode_words(
        pa.array(texts, pa.string()), split_fn
    )
    vocabulary.validate(full=True)
    words = vocabulary.take(word_ids).to_pylist()
    return [words[start:end] for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_split_on_ascii_whitespace(texts):
    actual = tokenize_texts(texts, lambda chunk: TextBuffer.of(chunk).lower().words())
    assert actual == [tokenize_on_whitespace(text) for text in texts]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_terms_split_on_ascii_whitespace_and_punctuation(texts):
    term_pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert tokenize_texts(texts, terms_of) == [
        term_pattern.findall(ascii_lower(text)) for text in texts
    ]
