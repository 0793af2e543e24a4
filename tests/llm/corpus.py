"""Small synthetic corpora and text helpers for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

Doc = tuple[int | None, str | None]

_SYLLABLES = "ba de ki lo mu na pe ri so tu".split()


def generate_text(
    seed: int, num_words: int, syllables: Iterable[str] = _SYLLABLES
) -> str:
    rng = random.Random(seed)
    choices = list(syllables)
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_docs(long_doc_words: int = 150_000) -> list[Doc]:
    """Return rows covering nulls, blanks, duplicate rows and IDs, Unicode and multi-chunk text."""
    return [
        (-5, None),
        (1, ""),
        (2, " \t\r\n\v\f"),
        (3, "Twice the SAME row"),
        (3, "Twice the SAME row"),
        (3, "The same id with another text"),
        (None, "A row without an id"),
        (None, None),
        (4, "Ünḯcode 中文 Привет 🙂 joined\x00nul <|endoftext|> İ ß it's 1,234"),
        (5, "x" * 3000),
        (2**62, generate_text(-1, long_doc_words)),
    ]


def create_docs_df(
    spark: SparkSession, rows: Iterable[Doc], extra_columns: str = ""
) -> DataFrame:
    """Create a documents DataFrame with up to three partitions.

    ``extra_columns`` is a space-separated list of columns to add for testing name collisions.
    """
    docs = create_df(spark, list(rows), "doc_id long, text string").coalesce(3)
    return docs.withColumns({name: lit("clash") for name in extra_columns.split()})


def create_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return create_df(spark, list(rows), "doc_id long, label int")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def min_doc_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
