"""URL parsing and classification using manually curated site rules."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
)

from rowtide.llm.columns import collection_lit

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct host, path and query tokens, such as ``host:shop`` or ``path:0``.

    Digit sequences are normalized to 0. A URL that is null or lacks ``://`` has no tokens.
    """

    def tokenize_part(prefix: str, group: int) -> Column:
        normalized = regexp_replace(lower(_extract_url_part(url, group)), r"\d+", "0")
        tokens = regexp_extract_all(normalized, lit(r"\p{L}+|0"), 0)
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def with_site_rule(pages: DataFrame, site_rules: Mapping[str, str]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    ``site_rules`` maps rules like ``example.com/en/`` to verdicts. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. Ties go to the rule with the longer
    host. A URL that is null or lacks ``://`` has an empty host and path.
    """
    rules = [
        {"rule": rule, "verdict": verdict, "host": f".{host}", "path": slash + path}
        for rule, verdict in site_rules.items()
        for host, slash, path in [rule.partition("/")]
    ]
    rules.sort(key=lambda rule: (len(rule["rule"]), len(rule["host"])), reverse=True)
    rules_array = collection_lit(rules, "array<map<string, string>>")

    def matches_rule(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(rule["host"])
        return host_matches & col("path").startswith(rule["path"])

    best_match = get(F.filter(rules_array, matches_rule), 0)
    parsed = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
