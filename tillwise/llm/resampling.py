"""Importance resampling to select the documents most similar to a target corpus.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Both corpora
are represented as counts of hashed word n-grams. A bucket's log ratio compares its probability in
the target with that in the source, and a document's weight is the mean log ratio of its n-grams.
Adding Gumbel noise and taking the top scores gives a weighted sample without replacement. Log
ratios, weights and noise are fixed-point integers (thousandths), so results do not depend on
summation order.

Each text is scanned once. Its bucket counts are materialized and reused for totals and weights.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.batches import limit_arrow_batch_size, lengths_to_offsets
from tillwise.llm.columns import double_array_literal
from tillwise.operators.ranking import with_global_row_number
from tillwise.operators.skew import lookup
from tillwise.sources.scratch import materialize, drop_materialized

# Lowercases ASCII letters and maps non-alphanumeric ASCII to spaces. Other bytes are unchanged.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)
_FIXED_POINT_SCALE = 1000
_DIGITS = 8


@dataclass(frozen=True)
class HashedNgrams:
    """Feature extractor that hashes n-grams of `shortest` to `longest` words into CRC-32 buckets.

    A-Z are lowercased, and non-alphanumeric ASCII characters separate words. Each n-gram is hashed
    as the UTF-8 encoding of its words joined by single spaces. Every occurrence is counted.
    """

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if not 0 < self.shortest <= self.longest or not 0 < self.buckets < 1 << 31:
            raise ValueError(f"Not a usable set of features: {self}")

    def scan(self, text: Column) -> Column:
        """Return a struct of `n_words` and per-bucket `counts`. Null text is treated as empty."""

        @F.arrow_udf("n_words long, counts array<struct<bucket: int, times: int>>")
        def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            patterns = [
                _compile_ngram_pattern(n)
                for n in range(self.shortest, self.longest + 1)
            ]
            for batch in batches:
                n_words, *counts = zip(
                    *(self._count(doc, patterns) for doc in batch.to_pylist())
                )
                columns = [np.concatenate(arrays).astype(np.int32) for arrays in counts]
                bucket_counts = pa.ListArray.from_arrays(
                    lengths_to_offsets(list(map(len, counts[0]))).astype(np.int32),
                    pa.StructArray.from_arrays(columns, ["bucket", "times"]),
                )
                yield pa.StructArray.from_arrays(
                    [n_words, bucket_counts], ["n_words", "counts"]
                )

        limit_arrow_batch_size(SparkSession.active())
        return extract_features(F.coalesce(text, F.lit("")).cast("binary"))

    def _count(self, text: bytes, patterns: list) -> tuple:
        normalized = _collapse_separators(text)
        checksums = (
            zlib.crc32(match[0])
            for pattern in patterns
            for match in pattern.finditer(normalized, overlapped=True)
        )
        buckets = np.fromiter(checksums, np.uint32) % self.buckets
        return normalized.count(b" ") + bool(normalized), *np.unique(
            buckets, return_counts=True
        )


def _collapse_separators(text: bytes) -> bytes:
    """Normalize text to lowercase words separated by single spaces."""
    folded = np.frombuffer(text.translate(_CASE_FOLD_TABLE), np.uint8)
    keep_mask = folded != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    return folded[keep_mask].tobytes().removesuffix(b" ")


def _compile_ngram_pattern(n: int) -> "regex.Pattern":
    """Compile a pattern for `n` whole words. Its overlapping matches are the n-grams to hash."""
    return regex.compile(rb"(?<![^ ])%b(?![^ ])" % b" ".join([rb"[^ ]++"] * n))


def compute_bucket_log_ratios(
    corpus: DataFrame, target: DataFrame, num_buckets: int
) -> list[int]:
    """Return each bucket's target-to-corpus log probability ratio in thousandths, rounded down.

    Probabilities use add-one smoothing. Both inputs need the `counts` from `HashedNgrams.scan`.
    Counts are partially aggregated before the shuffle, and only one value per bucket is collected.
    """

    def explode_counts(df: DataFrame, count_col: str) -> DataFrame:
        return df.select(F.inline("counts")).withColumnRenamed("times", count_col)

    totals = materialize(
        corpus.sparkSession.range(num_buckets)
        .toDF("bucket")
        .unionByName(explode_counts(corpus, "in_corpus"), allowMissingColumns=True)
        .unionByName(explode_counts(target, "in_target"), allowMissingColumns=True)
        .fillna(0)
        .groupBy("bucket")
        .agg(*((F.sum(name) + 1).alias(name) for name in ("in_corpus", "in_target"))),
        "bucket-totals",
    )
    corpus_total, target_total = map(
        float, totals.groupBy().sum("in_corpus", "in_target").first()
    )
    ratio = F.col("in_target") * corpus_total / (F.col("in_corpus") * target_total)
    log_ratios = totals.select("bucket", F.floor(_FIXED_POINT_SCALE * F.log(ratio)))
    return [log_ratio for _, log_ratio in sorted(log_ratios.collect())]


def importance_weights(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_words`, `n_features` and `weight` (0 if it has no features).

    Texts in both inputs are counted in full. Duplicate rows are each counted and returned. An empty
    `target` gives a uniform distribution over buckets. Other columns are ignored. The result is
    materialized, so sampling from it repeatedly is cheap.
    """

    def featurize(df: DataFrame, *ids: Column) -> DataFrame:
        return df.select(*ids, features.scan(F.col(text_col)).alias("scan")).select(
            "*", "scan.*"
        )

    counts = materialize(
        featurize(docs, F.col(id_col).alias("id")).drop("scan"), "bucket-counts"
    )
    log_ratios = double_array_literal(
        compute_bucket_log_ratios(counts, featurize(target), features.buckets)
    )

    def add_log_ratio(acc: Column, entry: Column) -> Column:
        return acc + entry["times"] * log_ratios[entry["bucket"]].cast("long")

    zero = F.lit(0).cast("long")
    n_features = F.aggregate("counts.times", zero, lambda acc, count: acc + count)
    log_ratio_sum = F.aggregate("counts", zero, add_log_ratio)
    divisor = F.greatest("n_features", F.lit(1))
    weight = F.call_function("div", F.col("gain") - F.pmod("gain", divisor), divisor)
    weights = materialize(
        counts.withColumns({"n_features": n_features, "gain": log_ratio_sum}).select(
            F.col("id").alias(id_col), "n_words", "n_features", weight.alias("weight")
        ),
        "weights",
    )
    drop_materialized(counts)
    return weights


def draw(
    weights: DataFrame,
    share: float,
    min_words: int = 0,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add `score` and `rank` (null if not sampled) to the output of `importance_weights`.

    Among rows with at least `min_words` words, the top-scoring fraction `share` is sampled, with
    the row count rounded down. Ties are broken by ascending id, nulls last. The noise comes from a
    hash of `seed` and the id, so sampling is deterministic and a larger `share` gives a superset.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"A share lies between 0 and 1, not at {share}")
    scored = weights.drop("rank").withColumn(
        "score", F.col("weight") + _gumbel_noise(seed, id_col)
    )
    is_eligible = F.col("n_words") >= min_words
    sample_size, cutoff = _compute_sample_cutoff(
        scored.filter(is_eligible), Fraction(str(share))
    )
    is_candidate = is_eligible & (F.col("score") >= cutoff)
    order = [F.desc("score"), F.asc_nulls_last(id_col), "n_features"]
    rank = F.when(F.col("rank") <= sample_size, F.col("rank"))
    ranked = with_global_row_number(
        scored.filter(is_candidate), order, "rank"
    ).withColumn("rank", rank)
    return ranked.unionByName(scored.filter(~is_candidate), allowMissingColumns=True)


def filter_sampled(
    docs: DataFrame, ranked: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Filter `docs` to the ids that have a non-null rank in the output of `draw`."""
    return lookup(
        docs, ranked.dropna(subset="rank").select(id_col), id_col, "left_semi"
    )


def _gumbel_noise(seed: int, id_col: str) -> Column:
    """Return a standard Gumbel variate for each id in thousandths, rounded down."""
    digest = F.sha2(F.concat_ws(":", F.lit(seed), id_col), 256)
    uniform = (
        F.conv(F.left(digest, F.lit(_DIGITS)), 16, 10).cast("double") + 0.5
    ) / 16**_DIGITS
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def _compute_sample_cutoff(eligible: DataFrame, share: Fraction) -> tuple[int, int]:
    """Return the sample size and lowest sampled score, so rows below it need not be sorted.

    Scores are logarithms in thousandths, so the collected histogram has at most about 100,000 rows.
    """
    histogram = sorted(eligible.groupBy("score").count().collect(), reverse=True) or [
        (0, 0)
    ]
    scores, counts = zip(*histogram)
    sample_size = int(sum(counts) * share)
    return sample_size, scores[np.searchsorted(np.cumsum(counts), sample_size)]
