"""Lossless, token-based extraction of values from JSON text.

A variant stores numbers with an exponent or over 38 digits as doubles, and cannot represent
unpaired surrogates. This is the slow path for the few inputs that may contain such values. The
input must be known to start with strictly valid JSON.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    get,
    lit,
    regexp_extract_all,
    struct,
    transform,
    try_parse_json,
    when,
)

_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\],:]|true|false|null|[-+.\deE]++'


def may_be_lossy_as_variant(text: Column) -> Column:
    """Cheaply check whether parsing as a variant could alter a value; no false negatives."""
    return text.contains("\\u") | text.rlike("[0-9](?:[eE]|[0-9.]{37})")


def extract_leading_value(text: Column) -> Column:
    """Extract the leading JSON value, dropping whitespace between tokens."""
    return _extract_value(text, lambda tokens, state: state["count"] == 0)


def extract_member_value(text: Column, name: str) -> Column:
    """Extract a top-level field of the leading object as compact JSON. The field must exist."""

    def follows_key(tokens: Column, state: Column) -> Column:
        is_field_value = (state["depth"] == 1) & (
            get(tokens, state["count"] - 1) == ":"
        )
        key = try_parse_json(get(tokens, state["count"] - 2)).cast("string")
        return is_field_value & (key == name)

    return _extract_value(text, follows_key)


def _extract_value(
    text: Column, is_value_start: Callable[[Column, Column], Column]
) -> Column:
    def extract_from_tokens(tokens: Column) -> Column:
        def consume_token(state: Column, token: Column) -> Column:
            depth_delta = (
                when(token.isin("{", "["), 1)
                .when(token.isin("}", "]"), -1)
                .otherwise(0)
            )
            at_start = (state["taken"] == 0) & is_value_start(tokens, state)
            in_value = (state["open"] > 0) | at_start
            return struct(
                (state["count"] + 1).alias("count"),
                (state["depth"] + depth_delta).alias("depth"),
                when(state["taken"] == 0, state["count"])
                .otherwise(state["first"])
                .alias("first"),
                (state["taken"] + when(in_value, 1).otherwise(0)).alias("taken"),
                (state["open"] + when(in_value, depth_delta).otherwise(0)).alias(
                    "open"
                ),
            )

        def join_tokens(state: Column) -> Column:
            return array_join(F.slice(tokens, state["first"] + 1, state["taken"]), "")

        initial_state = [
            lit(0).alias(name) for name in ("count", "depth", "first", "taken", "open")
        ]
        return aggregate(tokens, struct(initial_state), consume_token, join_tokens)

    # Wrapping in an array binds the tokens to a lambda variable, so tokenization runs only once.
    return transform(
        array(regexp_extract_all(text, lit(_TOKEN), 0)), extract_from_tokens
    )[0]
