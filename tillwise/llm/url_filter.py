"""URL-based page filtering with native Spark expressions.

Allow and block rules define policy and always override the model. URLs that match no rule are
classified by a logistic regression on hashed character n-grams of the host and path, trained with
Spark ML on a small table of labelled URLs. Classification is a single projection with no join,
shuffle or Python UDF, so skewed hosts add no cost. A join is needed only when the rules are passed
as a DataFrame, such as a blocklist of millions of sites.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import evaluate_once, double_array_literal, text_or_empty
from tillwise.llm.rule_tables import with_longest_rule
from tillwise.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_NGRAM_LENGTHS = (3, 4, 5)
_RULES_SCHEMA = "array<struct<host: string, path: string, verdict: string>>"
_MAX_ITERATIONS = 50
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


class Rule(NamedTuple):
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    host: str
    path: str
    verdict: str


def extract_host(url: Column) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), lower-casing A-Z. Empty if absent."""
    return F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path up to `?` or `#`, unmodified. Empty if the URL has no `://`."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def hash_url_ngrams(host: Column, path: Column) -> Column:
    """Return a 64-bit hash of each distinct 3- to 5-character n-gram in the host or path.

    Both parts are lower-cased and padded with spaces, and runs of non-letters collapse to one
    space. A word therefore yields the same features whether it is delimited by dots, hyphens or
    slashes, and page numbers yield none.
    """
    normalized_parts = (
        F.regexp_replace(
            F.concat(F.lit(" "), F.lower(part), F.lit(" ")), r"\P{L}++", " "
        )
        for part in (host, path)
    )

    def hash_ngrams(text: Column) -> Column:
        # The lookahead extracts overlapping n-grams in one pass; `.` cannot span host and path.
        ngrams = (
            F.regexp_extract_all(text, F.lit(f"(?=(.{{{n}}}))."))
            for n in _NGRAM_LENGTHS
        )
        return F.array_distinct(
            F.transform(F.concat(*ngrams), lambda ngram: F.xxhash64(ngram))
        )

    return evaluate_once(F.concat_ws("\n", *normalized_parts), hash_ngrams)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression with one weight per hash bucket, regardless of training set size."""

    weights: Sequence[float]
    intercept: float

    def block_chance(self, host: Column, path: Column) -> Column:
        weights = double_array_literal(self.weights)

        def add_weight(margin: Column, ngram_hash: Column) -> Column:
            # Match the bucket index that `HashingTF` assigns to a long.
            return (
                margin + weights[F.pmod(F.hash(ngram_hash), F.lit(len(self.weights)))]
            )

        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    hash_url_ngrams(host, path), F.lit(self.intercept), add_weight
                )
            )
        )


def fit_url_model(
    labelled_urls: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    max_examples: int = 100_000,
    num_buckets: int = 1 << 16,
    ridge: float = 0.001,
) -> UrlModel:
    """Train on up to `max_examples` distinct (host, path) pairs, sampled by hash.

    Labels are 1 or true to block, and 0 or false to allow. Rows with any other label or without a
    host are ignored, and a URL with conflicting labels is treated as blocked. Unless both classes
    are present, the model predicts the smoothed fraction of blocked examples for every URL, which
    is 0.25 for an empty training set.
    """
    url = text_or_empty(url_col)
    label = F.col(label_col).cast("double")
    examples = materialize(
        labelled_urls.select(extract_host(url), extract_path(url), label)
        .toDF("host", "path", "label")
        .filter((F.col("host") != "") & F.col("label").isin(0, 1))
        .groupBy("host", "path")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("host", "path"), "host", "path")
        .limit(max_examples)
        .select(hash_url_ngrams(F.col("host"), F.col("path")).alias("grams"), "label"),
        "labelled-urls",
    )
    num_examples, num_blocked = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_blocked in (0, num_examples):
        return UrlModel(
            [0.0], math.log((num_blocked + 0.25) / (num_examples - num_blocked + 0.75))
        )
    hashing_tf = HashingTF(
        numFeatures=num_buckets, inputCol="grams", outputCol="features"
    )
    estimator = LogisticRegression(
        regParam=ridge, standardization=False, maxIter=_MAX_ITERATIONS
    )
    model = estimator.fit(hashing_tf.transform(examples))
    return UrlModel(model.coefficients.toArray().tolist(), model.intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] | DataFrame = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matched `rule`, `verdict` and the model's `block_chance` to each row.

    The longest matching rule applies and is reported as its host plus path. Ties go to the longer
    host, then to a block rule. If `rule` is null, the URL is blocked when its predicted probability
    is at least `threshold`. A null URL, or one without `://`, has an empty host and path and falls
    back to the model. URLs are never truncated. All rows are preserved, including duplicates.
    Existing columns with the output names are replaced, and empty input gives empty output.

    A list of `rules` is scanned linearly, which suits a few dozen. Pass larger sets as a DataFrame
    with the fields of `Rule`; rows with a null host are ignored and a null path is treated as empty.
    """
    url = text_or_empty(url_col)
    host = F.col("host")
    path = F.col("path")
    rule = F.col("rule")
    model_verdict = F.when(F.col("chance") >= threshold, BLOCK).otherwise(ALLOW)
    output_row = (
        F.col("row")
        .withField("host", host)
        .withField("path", path)
        .withField("rule", F.concat(rule["host"], rule["path"]))
        .withField("verdict", F.coalesce(rule["verdict"], model_verdict))
        .withField("block_chance", F.col("chance"))
    )
    parsed = pages.select(F.struct("*"), extract_host(url), extract_path(url)).toDF(
        "row", "host", "path"
    )
    if isinstance(rules, DataFrame):
        with_rule = with_longest_rule(parsed, _deduplicate_rules(rules))
    else:
        with_rule = parsed.withColumn("rule", _first_matching_rule(host, path, rules))
    scored = with_rule.withColumn("chance", model.block_chance(host, path))
    return scored.select(output_row.alias("row")).select("row.*")


def drop_blocked(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] | DataFrame = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Return the rows that `classify_urls` allows, unchanged."""
    wrapped = pages.select(F.struct("*").alias("page"), F.col(url_col).alias("url"))
    classified = classify_urls(wrapped, model, rules, threshold)
    return classified.filter(F.col("verdict") == ALLOW).select("page.*")


def _validate_verdicts(verdicts: set[str | None]) -> None:
    if unknown := verdicts - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule can {ALLOW} or {BLOCK}, not {', '.join(map(repr, unknown))}"
        )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    invalid_rules = rules.filter(verdict.isNull() | ~verdict.isin(ALLOW, BLOCK))
    _validate_verdicts({rule.verdict for rule in invalid_rules.take(1)})
    host = F.translate("host", ascii_uppercase, ascii_lowercase).alias("host")
    grouped = rules.dropna(subset="host").groupBy(
        host, text_or_empty("path").alias("path")
    )
    strictest_verdict = F.when(F.bool_or(verdict == BLOCK), BLOCK).otherwise(ALLOW)
    return materialize(grouped.agg(strictest_verdict.alias("verdict")), "rules")


def _first_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def matches_url(rule: Column) -> Column:
        host_matches = (host == rule["host"]) | host.endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    _validate_verdicts({rule.verdict for rule in rules})
    normalized_rules = (
        rule._replace(host=rule.host.translate(_LOWER_CASE)) for rule in rules
    )
    sorted_rules = sorted(normalized_rules, key=precedence, reverse=True)
    rules_array = F.from_json(
        F.lit(json.dumps([rule._asdict() for rule in sorted_rules])), _RULES_SCHEMA
    )
    return F.get(F.filter(rules_array, matches_url), 0)
