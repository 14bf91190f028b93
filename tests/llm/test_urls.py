"""Test URL rules against known cases and URL models against a Witten-Bell reference model."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pathspan.llm.queries import URL_RULES
from pathspan.llm.urls import UrlModelConfig, classify_urls, build_rule_table
from pathspan.operators import skew
from tests.llm.corpus import make_df, generate_text

SCHEMA = "page_id bigint, url string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?q=/1",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        (
            "x://example.com/de/#://org/fr/",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("://org/fr/a\nb", "org", "/fr/a\nb", "org/fr/", "allow"),
        ("http://É.internet/😀", "É.internet", "/😀", None),
        ("http://example.net?x=/en/", "example.net", "", None),
        ("http://a.com/" + "ab/" * 20_000, "a.com", "/" + "ab/" * 20_000, None),
        ("example.net/en/", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    pages = make_df(spark, enumerate(case[0] for case in cases), SCHEMA)
    classified_df = classify_urls(pages, build_rule_table(spark, URL_RULES))
    for row, case in zip(sorted(classified_df.collect()), cases, strict=True):
        assert row[1 : len(case)] == case[1:] and row.verdict in ("allow", "block")


def test_non_broadcast_rule_join_matches_brute_force_search(
    spark, monkeypatch, split_hot_keys
):
    rng = random.Random(1)

    def generate_url() -> str:
        host = ".".join(rng.choices(["a", "b", "ab", "org"], k=rng.randint(2, 4)))
        return host + "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    def find_best_match(url: str) -> tuple:
        host, path = url.split("/", 1)
        matches = [
            (len(rule), len(domain), verdict, rule)
            for rule, verdict in rules
            for domain, prefix in [rule.split("/", 1)]
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches, default=())[2:]

    rules = [(generate_url(), rng.choice(["allow", "block"])) for _ in range(200)]
    rules += [("hot.org/", "block"), ("hot.org/", "allow")]
    urls = [generate_url() for _ in range(400)] + ["hot.org/x"] * 200
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    pages = make_df(spark, enumerate(f"http://{url}" for url in urls), SCHEMA)
    rules_df = make_df(spark, rules, "rule string, verdict string")
    classified_rows = sorted(
        classify_urls(pages, rules_df, models=UrlModelConfig(2)).collect()
    )
    assert [(row.verdict, row.rule) if row.rule else () for row in classified_rows] == [
        *map(find_best_match, urls)
    ]


@pytest.mark.parametrize("rules", [{"net": "block"}, {"net/": "ban"}, {None: "block"}])
def test_rejects_malformed_rules(spark, rules):
    with pytest.raises(ValueError):
        classify_urls(make_df(spark, [], SCHEMA), build_rule_table(spark, rules))


def fit_witten_bell_model(texts: list[str], order: int):
    next_char_counts = defaultdict(Counter)

    def iter_ngrams(text: str):
        padded = "^" * (order - 1) + text + "$"
        for pos in range(order - 1, len(padded)):
            yield [padded[pos - length : pos] for length in range(order)], padded[pos]

    def mean_log_likelihood(text: str) -> float:
        total = 0
        for contexts, character in iter_ngrams(text):
            p = 1 / 128
            for counts in (
                next_char_counts[context]
                for context in contexts
                if next_char_counts[context].total() >= 2
            ):
                p = (counts[character] + len(counts) * p) / (
                    counts.total() + len(counts)
                )
            total += math.log(p)
        return total / (len(text) + 1)

    for contexts, character in (ngram for text in texts for ngram in iter_ngrams(text)):
        for context in contexts:
            next_char_counts[context][character] += 1
    return mean_log_likelihood


def test_models_generalize_rules_to_unlisted_hosts(spark):
    rng = random.Random(1)
    topics = {"allow": "library/history", "block": "casino/jackpot"}
    hosts = [
        ("good.org", "allow"),
        ("bad.org", "block"),
        *[("new.com", v) for v in topics],
    ]
    expected = {
        f"{h}/{topics[v]}/{generate_text(rng, 1)}": v
        for h, v in hosts
        for _ in range(40)
    }
    pages = make_df(spark, enumerate(f"http://{url}" for url in expected), SCHEMA)
    rules = build_rule_table(spark, {"good.org/": "allow", "bad.org/": "block"})
    classified_df = classify_urls(pages, rules, models=UrlModelConfig(3))
    classified_df = classified_df.withColumn("url", F.concat("host", "path"))
    rows = classified_df.withColumn(
        "trains", F.pmod(F.xxhash64("url"), F.lit(5)) > 0
    ).collect()
    assert {row.url: row.verdict for row in rows} == expected

    allow_model, block_model = (
        fit_witten_bell_model(
            [row.url for row in rows if row.trains and row.rule == rule], 3
        )
        for rule in ("good.org/", "bad.org/")
    )
    for row in rows:
        assert row.log_ratio == pytest.approx(
            block_model(row.url) - allow_model(row.url), abs=1e-4
        )


def test_unmatched_urls_are_allowed_when_a_training_class_is_missing(spark):
    pages = make_df(spark, [(1, "http://a.net/"), (None, "http://a.net.org/")], SCHEMA)
    classified_df = classify_urls(pages, build_rule_table(spark, {"net/": "block"}))
    assert classified_df.filter("rule IS NULL").first().verdict == "allow"
    assert (
        classify_urls(make_df(spark, [], SCHEMA), build_rule_table(spark, {})).collect()
        == []
    )
