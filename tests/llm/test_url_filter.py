"""Test site rules and mined URL rules against brute-force reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations, product

from pyspark.sql.functions import lit

from rowtide.llm import queries, url_filter
from rowtide.llm.url_filter import filter_urls, mine_url_rules
from tests.llm.corpus import ascii_lower
from tests.llm.plans import recorded_counts
from tests.support import assert_rows_equal, data_dir, create_df, read_table_rows

LABELLED_URL_SCHEMA = "url string, verdict string"
# All URLs here are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/no-scheme",
    "https://WWW.Example.COM/en/1?next=http://example.net/es/",
    "https://WWW.Example.COM/en/1?next=http://example.net/es/",
    "http://deep.www.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com",
    "http://example.com?/en/",
    "http://example.com:80/en/",
    "http://Ä.net/fr/line\nbreak#top",
    "://net/es/" + "long/" * 20_000,
]


def reference_site_match(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = ascii_lower(host)
    matching_rules = [
        rule
        for rule in queries.SITE_RULES
        for domain, _, prefix in [rule.partition("/")]
        if (host == domain or host.endswith(f".{domain}"))
        and path.startswith(f"/{prefix}")
    ]
    return host, path, max(matching_rules, key=len, default=None)


def test_edge_case_urls_match_site_rules_or_fall_back_to_default(spark):
    rules = mine_url_rules(create_df(spark, [], LABELLED_URL_SCHEMA))
    pages = create_df(
        spark, [(url, "clash") for url in EDGE_CASE_URLS], LABELLED_URL_SCHEMA
    )
    pages = pages.withColumns(
        {name: lit("clash") for name in ("host", "tokens", "_url")}
    )
    classified_df = filter_urls(pages, rules, queries.SITE_RULES)
    expected = [
        (
            url,
            *reference_site_match(url),
            queries.SITE_RULES.get(reference_site_match(url)[2], "allow"),
            "clash",
        )
        for url in EDGE_CASE_URLS
    ]
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict", "_url"), expected
    )
    assert filter_urls(pages.limit(0), rules, {}).isEmpty()


def test_mines_multi_token_rule_when_no_single_token_is_predictive(spark):
    rng, examples = random.Random(0), {}
    for i in range(400):
        site, page = map(
            rng.choice, (["free", "news", "shop"], ["bonus", "help", "faq"])
        )
        verdict = (
            "block" if (site, page) == ("free", "bonus") or i % 50 == 0 else "allow"
        )
        tokens = sorted([f"host:{site}", "host:test", f"path:{page}", "path:0"])
        examples[f"http://{site}.test/{page}/{i}", verdict] = tokens
    counts = Counter(
        (subset, label)
        for (_, verdict), tokens in examples.items()
        for size in (1, 2, 3)
        for subset in combinations(tokens, size)
        for label in (verdict, None)
    )
    confidences = {
        rule: count / counts[rule[0], None] for rule, count in counts.items() if rule[1]
    }
    expected = [
        (tokens, verdict, counts[tokens, verdict], confidence)
        for (tokens, verdict), confidence in confidences.items()
        if counts[tokens, verdict] >= 20 and confidence >= 0.9
        for subsets in [combinations(tokens, len(tokens) - 1)]
        if all(confidences.get((subset, verdict), 0) < confidence for subset in subsets)
    ]
    rows = [*examples, *examples, ("http://free.test/", None), (None, "unsure")]
    rules = mine_url_rules(
        create_df(spark, rows, LABELLED_URL_SCHEMA), min_support=0.05
    )
    assert_rows_equal(
        rules.select("tokens", "verdict", "support", "confidence"), expected
    )

    unseen = [
        ("http://m.FREE.other/bonus", "block"),
        ("http://free.other/about", "allow"),
    ]
    unseen += [
        ("http://bonus.other/free", "allow"),
        ("http://free.safe/bonus", "allow"),
    ]
    classified_df = filter_urls(
        create_df(spark, unseen, LABELLED_URL_SCHEMA).select("url"),
        rules,
        {"safe/": "allow"},
    )
    assert_rows_equal(classified_df.select("url", "verdict"), unseen)


def test_long_common_path_does_not_add_or_hide_rules(spark):
    path = "/".join(first + second for first in "bcdef" for second in "bcdefg")
    rows = [
        (f"http://site.test/{first}/{path}/{last}/{i}", verdict)
        for first, last in product(["aa", "ab"], ["zy", "zz"])
        for verdict in ["block" if (first, last) == ("aa", "zz") else "allow"]
        for i in range(3)
    ]
    rules = mine_url_rules(create_df(spark, rows, LABELLED_URL_SCHEMA)).select(
        "tokens", "verdict", "support"
    )
    allow_rules = [(["path:ab"], "allow", 6), (["path:zy"], "allow", 6)]
    assert_rows_equal(rules, [(["path:aa", "path:zz"], "block", 3), *allow_rules])


def test_examples_differing_only_in_rare_tokens_are_joined_once_with_full_support(
    spark,
):
    slugs = ["".join(letters) for letters in product("bcdfg", repeat=3)]
    verdicts = ["block"] * 120 + ["allow"] * 5
    rows = [
        (f"http://shop.test/{slug}", verdict) for slug, verdict in zip(slugs, verdicts)
    ]
    rows += [*rows[:10], (None, "allow"), ("", "block"), ("http://shop.test/", None)]
    with recorded_counts(
        url_filter, r"Join \[anchor", "numOutputRows"
    ) as join_row_counts:
        rules = mine_url_rules(create_df(spark, rows, LABELLED_URL_SCHEMA))
    expected = [
        ([token], "block", 120, 120 / 125) for token in ("host:shop", "host:test")
    ]
    assert_rows_equal(
        rules.select("tokens", "verdict", "support", "confidence"), expected
    )
    assert 0 < sum(join_row_counts) < len(slugs)


def test_site_rules_take_precedence_over_mined_rules_on_sample_data(spark):
    folder = data_dir("sf0.1")
    classified_rows = queries.url_verdicts(spark, folder).collect()
    expected = [
        (row["page_id"], *reference_site_match(row["url"]))
        for row in read_table_rows(folder, "pages")
    ]
    assert_rows_equal([row[:4] for row in classified_rows], expected)
    for row in classified_rows:
        unwanted_words = set(re.split(r"\W", row.host)) & set(
            queries.UNWANTED_HOST_WORDS
        )
        assert row.verdict == queries.SITE_RULES.get(
            row.rule, "block" if unwanted_words else "allow"
        )
    assert {row.verdict for row in classified_rows if row.rule is None} == {
        "allow",
        "block",
    }
