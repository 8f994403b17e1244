"""Longest-match lookup of URLs in a rule table of any size.

Instead of comparing URLs with rules pairwise, each URL is expanded into candidate join keys: its
host and parent domains, each with the path truncated to the lengths used by that domain's rules.
These keys are equi-joined to the rules, so a site with a million pages and a million rules produces
a few rows per page rather than a million.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.skew import salted_join
from tillwise.sources.scratch import materialize, scratch_scope

_ADDRESS = ["host", "path"]
_RULE = ["rule_host", "rule_path"]


def with_longest_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a `rule` struct with the longest rule matching each row's `host` and `path`, or null.

    `rules` is scanned several times. It must have non-null `host`, `path` and `verdict` columns and
    be unique on (`host`, `path`). Ties in total length go to the rule with the longer host.
    """
    rules = rules.select(*_ADDRESS, "verdict").toDF(*_RULE, "verdict")
    precedence = F.struct(F.length(F.concat(*_RULE)), F.length("rule_host"))
    rule = F.struct(
        F.col("rule_host").alias("host"), F.col("rule_path").alias("path"), "verdict"
    )
    with scratch_scope() as keep:
        urls = materialize(df.select(*_ADDRESS).distinct(), "addresses")
        matches = salted_join(
            materialize(_explode_candidate_keys(urls, rules), "pieces"), rules, _RULE
        )
        longest_matches = matches.groupBy(*_ADDRESS).agg(
            F.max_by(rule, precedence).alias("rule")
        )
        longest_matches = materialize(longest_matches, "longest-rules")
        keep(longest_matches)
    return salted_join(df, longest_matches, _ADDRESS, "left")


def _explode_candidate_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into its candidate (`rule_host`, `rule_path`) join keys."""
    # Limit the host suffix to the longest rule host to bound the fan-out of hosts with many dots.
    (max_host_length,) = rules.agg(F.max(F.length("rule_host"))).first()
    host_suffix = F.right(
        F.concat(F.lit("."), "host"), F.lit((max_host_length or 0) + 1)
    )
    domains = F.regexp_extract_all(host_suffix, F.lit(r"(?s)\.(?=(.*))"))
    by_host = rules.groupBy("rule_host").agg(
        F.collect_set(F.length("rule_path")).alias("lengths")
    )
    lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    return (
        salted_join(
            urls.withColumn("rule_host", F.explode(domains)), by_host, "rule_host"
        )
        .withColumn(
            "rule_path", F.explode(F.transform(lengths, lambda n: F.left("path", n)))
        )
        .drop("lengths")
    )
