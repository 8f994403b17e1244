"""All URLs in these tests are synthetic; "grack" and "zonk" are placeholders for blocked topics."""

import math
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpora import get_physical_plan, generate_text
from tillwise.llm import queries
from tillwise.llm.url_filter import (
    Rule,
    UrlModel,
    drop_blocked,
    fit_url_model,
    classify_urls,
    hash_url_ngrams,
)

LABELLED_URLS_SCHEMA = "url string, blocked int"
RULES_SCHEMA = "host string, path string, verdict string"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ALLOWS_ALL = UrlModel([0.0], -9.0)
BLOCKS_ALL = UrlModel([0.0], 9.0)


def generate_labelled_rows(seed: int, count: int) -> list[tuple[str, int]]:
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = generate_text(rng, 4).split()
        if i % 3 == 0:
            words[rng.randrange(4)] += rng.choice(["grack", "-GRACKS", "zonk"])
        rows.append(("https://{}.{}.test/{}/{}".format(*words), int(i % 3 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(frame):
    rows = generate_labelled_rows(1, 600)
    invalid_rows = [
        (None, 1),
        ("no address", 1),
        ("http://a.test", None),
        ("http://a.test", 7),
    ]
    return fit_url_model(
        frame(LABELLED_URLS_SCHEMA, [*rows, *invalid_rows, rows[1], (rows[0][0], 0)])
    )


def test_parses_host_and_path(frame):
    cases = [
        ("HTTP://WWW.Example.COM/En/a?x=/1#y", "www.example.com", "/En/a"),
        ("x://User@ÉCOLE.test:80#/a", "user@École.test:80", ""),
        ("go?to=ftp://a.test/b://c\nd", "a.test", "/b://c\nd"),
        ("http:///only/path", "", "/only/path"),
        *(
            (url, "", "")
            for url in (None, "", "example.com/en/", "http://", "http://?a/b")
        ),
    ]
    classified = classify_urls(
        frame("url string", [url for url, *_ in cases]), ALLOWS_ALL
    )
    assert_rows(classified.select("url", "host", "path"), cases)


@pytest.mark.parametrize(
    ("model", "otherwise"), [(ALLOWS_ALL, "allow"), (BLOCKS_ALL, "block")]
)
def test_applies_longest_matching_rule_or_falls_back_to_model(frame, model, otherwise):
    cases = [
        ("http://com/", "com/", "allow"),
        ("http://m.EXAMPLE.com/en/1", "example.com/en/", "block"),
        ("http://a.www.example.com/en/", "www.example.com/en/", "allow"),
        ("http://notexample.com/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "com/", "allow"),
        ("http://a.net/es/1", "net/es/", "block"),
        *(
            (url, None, otherwise)
            for url in ("http://a.net/es", "http://a.com", "http://telecom/")
        ),
        (None, None, otherwise),
    ]
    classified = classify_urls(
        frame("url string", [url for url, *_ in cases]), model, queries.URL_RULES
    )
    assert_rows(classified.select("url", "rule", "verdict"), cases)


def test_rule_length_ties_prefer_longer_host_then_block(frame):
    rules = [Rule("test", "/ab", "block"), Rule("A.test", "/", "allow")]
    rules += [Rule("b.test", "/", "allow"), Rule("b.test", "/", "block")]
    pages = frame("url string", ["http://a.test/ab", "http://b.test/"])
    classified = classify_urls(pages, ALLOWS_ALL, rules)
    assert [row.verdict for row in classified.collect()] == ["allow", "block"]
    with pytest.raises(ValueError, match="'deny'"):
        classify_urls(pages, ALLOWS_ALL, [Rule("test", "/", "deny")])


def reference_rule_match(host: str, path: str, rules: list[Rule]) -> tuple:
    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in (
            (r.host.encode().lower().decode(), *r[1:]) for r in rules
        )
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return rule, verdict


@pytest.mark.parametrize("form", ["list", "small table", "large table"])
def test_list_and_table_rules_match_brute_force(frame, configured, form):
    rng = random.Random(3)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        host = rng.choices(
            ["a", "A", "ba", "É", "é", "🙂", ""], k=rng.randint(1, max_labels)
        )
        path = ["/", *rng.choices("/aB🙂\n", k=9)][: rng.randint(0, max_path_length)]
        return ".".join(host), "".join(path)

    rules = [
        Rule(*generate_host_and_path(3, 4), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    rules += [rule._replace(verdict="block") for rule in rules[:20]]
    urls = ["http://{}{}".format(*generate_host_and_path(4, 6)) for _ in range(3000)]
    urls += [None, "", *[urls[0]] * 6000, f"http://{'a.' * 100_000}ba/{'a' * 100_000}"]
    pages = frame("url string, rule int, lengths int", [(url, 1, 2) for url in urls])
    with configured(NO_BROADCAST_CONF if form == "large table" else {}):
        input_rules = rules if form == "list" else frame(RULES_SCHEMA, rules)
        classified = classify_urls(pages, ALLOWS_ALL, input_rules).collect()
    assert_rows(
        [(row.url, row.lengths) for row in classified], [(url, 2) for url in urls]
    )
    for host, path, *actual in {
        (row.host, row.path, row.rule, row.verdict) for row in classified
    }:
        assert tuple(actual) == reference_rule_match(host, path, rules)
    assert len({row.rule for row in classified}) > 50


def test_host_with_many_pages_and_rules_avoids_join_explosion(spark, configured):
    pages = spark.range(200_000).select(
        F.format_string("http://big.test/%d/a", "id").alias("url")
    )
    rules = spark.range(0, 200_000, 2).select(
        F.lit("big.test"), F.format_string("/%d/", "id"), F.lit("block")
    )
    with configured(NO_BROADCAST_CONF):
        allowed = drop_blocked(pages, ALLOWS_ALL, rules.toDF(*Rule._fields))
        is_odd = F.col("url").rlike("[13579]/a$")
        assert_rows(allowed.groupBy(is_odd).count(), [(True, 100_000)])


def test_handles_empty_rules_table_and_null_fields(frame):
    pages = frame("url string", ["http://a.test", "http://b.test/", None])
    rules = frame(RULES_SCHEMA, [("a.test", None, "block"), (None, "/", "block")])
    assert_rows(drop_blocked(pages, ALLOWS_ALL, rules), [("http://b.test/",), (None,)])
    assert_rows(drop_blocked(pages, ALLOWS_ALL, rules.limit(0)), pages.collect())
    assert classify_urls(pages.limit(0), ALLOWS_ALL, rules).collect() == []
    with pytest.raises(ValueError, match="not None"):
        classify_urls(pages, ALLOWS_ALL, frame(RULES_SCHEMA, [("a.test", "/", None)]))


def test_ngram_hashes_match_python_reference(frame):
    parts = [("www.a-b.test", "/Café/12/x.html"), ("", ""), ("𐐷𐐷.test", "/\n🙂/漢字")]
    result = frame("host string, path string", parts).select(
        hash_url_ngrams(F.col("host"), F.col("path"))
    )
    for (hashes,), pair in zip(result.collect(), parts):
        texts = [re.sub(r"[\W\d_]+", " ", f" {part.lower()} ") for part in pair]
        ngrams = {
            t[i : i + n]
            for t in texts
            for n in (3, 4, 5)
            for i in range(len(t) - n + 1)
        }
        assert sorted(h % 2**64 for h in hashes) == sorted(
            xxhash.xxh64_intdigest(ngram.encode(), 42) for ngram in ngrams
        )


def test_probabilities_match_converged_logistic_regression(frame, model):
    classified = classify_urls(
        frame(LABELLED_URLS_SCHEMA, generate_labelled_rows(1, 600)), model
    )
    classified = classified.withColumn(
        "grams", hash_url_ngrams(F.col("host"), F.col("path"))
    )
    hashing_tf = HashingTF(
        numFeatures=len(model.weights), inputCol="grams", outputCol="features"
    )
    weights = np.array(model.weights)
    gradient = 0.001 * weights
    for row in hashing_tf.transform(classified).collect():
        margin = row.features.dot(weights) + model.intercept
        assert row.block_chance == pytest.approx(1 / (1 + math.exp(-margin)))
        gradient[row.features.indices] += (
            row.features.values * (row.block_chance - row.blocked) / 600
        )
    assert np.abs(gradient).max() < 1e-4


def test_model_generalizes_to_unseen_urls(frame, model):
    classified = classify_urls(
        frame(LABELLED_URLS_SCHEMA, generate_labelled_rows(2, 600)), model
    ).collect()
    assert (
        np.mean([(row.verdict == "block") == row.blocked for row in classified]) > 0.98
    )


def test_classifies_edge_case_rows_without_shuffle_join_or_udf(frame, model):
    long_url = f"http://a.test/{'page/' * 400_000}"
    rows = [
        (None, 1, 2),
        (long_url, 1, 2),
        (long_url, 1, 2),
        (f"{long_url}grack/zonk", 1, 2),
    ]
    pages = frame("url string, row int, verdict int", rows)
    classified = classify_urls(pages, model)
    assert [(r.row, r.verdict) for r in classified.collect()] == [
        *[(1, "allow")] * 3,
        (1, "block"),
    ]
    assert list(map(tuple, drop_blocked(pages, model).collect())) == rows[:3]
    assert not re.search("Exchange|Join|Python|Arrow", get_physical_plan(classified))


def test_falls_back_to_class_prior_when_a_class_is_missing(frame):
    pages = frame("url string", ["http://grack.test"])
    untrained_model = fit_url_model(frame(LABELLED_URLS_SCHEMA, []))
    assert classify_urls(pages, untrained_model).first().block_chance == pytest.approx(
        0.25
    )
    allowed = frame(LABELLED_URLS_SCHEMA, generate_labelled_rows(1, 60)).filter(
        "blocked = 0"
    )
    single_class_model = fit_url_model(allowed, max_examples=9)
    assert classify_urls(
        pages, single_class_model
    ).first().block_chance == pytest.approx(0.025)


def test_empty_input_returns_no_rows(frame, model):
    assert (
        classify_urls(frame("url string", []), model, queries.URL_RULES).collect() == []
    )
