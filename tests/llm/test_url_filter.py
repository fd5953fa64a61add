"""Test URL rules and compare the character models with a Witten-Bell reference. All URLs are synthetic."""

import random
from collections import Counter, defaultdict
from math import log

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from loadledger.llm import url_filter
from loadledger.llm.queries import URL_RULES
from tests.llm.samples import uses_python_udf


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(2)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.NET/en/A?x=/de/": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/#top": ("notexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://example.net?to=http://a.org/fr/": ("example.net", "", None, None),
        "http://É.planet/": ("É.planet", "/", None, None),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result = url_filter.apply_rules(make_urls_df(spark, expected), URL_RULES).collect()
    assert {row.url: tuple(row[1:]) for row in result} == expected


def log_likelihood(examples, url, order):
    def extract_ngrams(text):
        padded = url_filter.START * order + text + url_filter.END
        return [
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        ]

    ngram_counts = defaultdict(Counter)
    for context, character in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for start in range(order + 1):
            ngram_counts[context[start:]][character] += 1
    total = 0.0
    for context, character in extract_ngrams(url):
        probability = 1 / url_filter.ALPHABET_SIZE
        for counts in filter(
            None, (ngram_counts[context[start:]] for start in range(order, -1, -1))
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += log(probability)
    return total


def generate_urls(seed, keywords, domain, count):
    rng = random.Random(seed)
    return [
        f"http://{'-'.join(rng.sample(keywords, 2))}.{domain}/{rng.randrange(9999)}"
        for _ in range(count)
    ]


def test_log_ratios_match_reference_and_classify_unseen_hosts(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "COMMON_SUBSTRINGS", 50)
    spam = ["casino", "pills", "jackpot", "bonus", "xxx"]
    benign = ["library", "garden", "history", "recipes", "museum"]
    known = {
        "block": generate_urls(1, spam, "a.test", 150),
        "allow": generate_urls(2, benign, "b.test", 150),
    }
    unseen = {
        "block": generate_urls(3, spam, "c.test", 40),
        "allow": generate_urls(4, benign, "c.test", 40),
    }
    edge_cases = [
        None,
        "",
        "no scheme",
        "http://😀.test/\n",
        "http://c.test/" + "long/" * 4000,
        "twice",
        "twice",
    ]
    urls = [
        *known["block"],
        *known["allow"],
        *unseen["block"],
        *unseen["allow"],
        *edge_cases,
    ]
    urls_df = make_urls_df(spark, urls).withColumns(
        dict.fromkeys(["url_key", "weight", "verdict", "log_ratio"], lit("own"))
    )
    classified_df = url_filter.filter_urls(
        urls_df, {"a.test/": "block", "b.test/": "allow"}
    )
    assert not uses_python_udf(classified_df)
    result = classified_df.withColumn(
        "fold", pmod(xxhash64("url"), lit(url_filter.CALIBRATION_SAMPLE_MODULUS))
    ).collect()

    assert Counter(row.url for row in result) == Counter(urls)
    assert {(row.url_key, row.weight) for row in result} == {("own", "own")}
    rows_by_url = {row.url: row for row in result}
    assert all(
        rows_by_url[url].verdict == verdict
        for verdict in unseen
        for url in unseen[verdict] + known[verdict]
    )
    blocked, allowed = (
        {url for url in known[verdict] if rows_by_url[url].fold}
        for verdict in ("block", "allow")
    )
    for url in [*edge_cases, *unseen["block"][:3], *known["allow"][:3]]:
        log_ratio = log_likelihood(blocked, url or "", 4) - log_likelihood(
            allowed, url or "", 4
        )
        assert rows_by_url[url].log_ratio == pytest.approx(
            log_ratio / (len(url or "") + 1)
        )


def test_single_class_model_allows_unmatched_urls(spark):
    urls_df = make_urls_df(
        spark, ["http://a.test/1", "http://a.test/2", "http://b.test/1"]
    )
    rules = {"a.test": "block"}
    model = url_filter.train(url_filter.apply_rules(urls_df, rules), order=1)
    result = url_filter.filter_urls(urls_df, rules, model).orderBy("url").collect()
    assert [(row.verdict, row.block_probability) for row in result] == [
        ("block", 0.5),
        ("block", 0.5),
        ("allow", 0.5),
    ]
