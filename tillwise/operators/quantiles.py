"""Quantiles of very large columns, and the scores and outlier flags built on them.

Spark's exact `percentile` collects every distinct value in one task. This module finds each order
statistic by iterative histogram refinement instead: a pass counts the values in a fixed number of
buckets, and the next pass searches only the bucket containing the target rank. Every pass is a
scan with map-side aggregation, and ten billion rows take about four passes. The input is scanned
once per pass, so materialize it first if it is expensive to compute.
"""

import math
from collections.abc import Sequence
from decimal import ROUND_CEILING, ROUND_FLOOR, Context, Decimal, localcontext
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

Number = int | float | Decimal
Quantiles = dict[str, list[Number | None]]

# The range is unknown on the first pass, so it uses log-scale buckets: this many per factor of e.
_LOG_BUCKETS = 64
_LINEAR_BUCKETS = 1024
# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000
# Python rounds to 28 digits by default, and a Spark decimal has up to 38.
_EXACT_CONTEXT = Context(prec=80)


class _ValueRange(NamedTuple):
    """An inclusive range of a column's values, unbounded if `low` and `high` are None."""

    col: str
    low: Number | None = None
    high: Number | None = None


def quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Sequence[float | Fraction],
    approximate: bool = False,
) -> Quantiles:
    """Compute linearly interpolated quantiles of each column's finite values.

    The quantiles are None for a column with no finite values. With `approximate`, they are
    estimated in a single pass using a mergeable sketch.
    """
    if approximate:
        return _approximate_quantiles(df, cols, probabilities)
    fractions = [Fraction(str(probability)) for probability in probabilities]
    histograms = _histograms(df, [_ValueRange(col) for col in cols])
    sizes = {
        span.col: sum(count for _, count in buckets)
        for span, buckets in histograms.items()
    }
    positions = {
        col: [p * (size - 1) for p in fractions] for col, size in sizes.items() if size
    }
    ranks = {
        (col, round_fn(position))
        for col in positions
        for position in positions[col]
        for round_fn in (math.floor, math.ceil)
    }
    values = _order_statistics(df, ranks, histograms)
    return {col: [None] * len(fractions) for col in cols} | {
        col: [
            _interpolate(
                values[col, math.floor(pos)], values[col, math.ceil(pos)], pos % 1
            )
            for pos in positions[col]
        ]
        for col in positions
    }


def _order_statistics(
    df: DataFrame,
    ranks: set[tuple[str, int]],
    histograms: dict[_ValueRange, list[tuple[_ValueRange, int]]],
) -> dict[tuple[str, int], Number]:
    """Find the value at each (column, zero-based rank), starting from whole-column histograms."""
    values = {}
    searches = {(col, rank): (_ValueRange(col), rank) for col, rank in ranks}
    while searches:
        next_searches = {}
        for target, (span, offset) in searches.items():
            for bucket, count in histograms[span]:
                if offset < count:
                    break
                offset -= count
            if offset == 0 or bucket.low == bucket.high:
                values[target] = bucket.low
            elif offset == count - 1:
                values[target] = bucket.high
            else:
                next_searches[target] = (bucket, offset)
        searches = next_searches
        if searches:
            histograms = _histograms(
                df, sorted({span for span, _ in searches.values()})
            )
    return values


def _histograms(
    df: DataFrame, spans: Sequence[_ValueRange]
) -> dict[_ValueRange, list[tuple[_ValueRange, int]]]:
    """Compute each span's non-empty buckets and their counts, in ascending order, in one scan."""
    cols = sorted({span.col for span in spans})
    buckets = F.posexplode(F.array(*map(_bucket_number, spans))).alias(
        "_span", "_bucket"
    )
    bucket_stats = (
        df.select(*cols, buckets)
        .filter(F.col("_bucket").isNotNull())
        .groupBy("_span", "_bucket")
        .agg(
            F.count("*").alias("_count"),
            *(F.min(col).alias(f"low_{col}") for col in cols),
            *(F.max(col).alias(f"high_{col}") for col in cols),
        )
    )
    histograms = {span: [] for span in spans}
    for row in sorted(bucket_stats.collect(), key=lambda row: row["_bucket"]):
        span = spans[row["_span"]]
        bucket = _ValueRange(span.col, row[f"low_{span.col}"], row[f"high_{span.col}"])
        histograms[span].append((bucket, row["_count"]))
    return histograms


def _bucket_number(span: _ValueRange) -> Column:
    """Return a bounded bucket index, non-decreasing in the value, or null outside `span`."""
    value = F.col(span.col)
    if span.low is None:
        value = _finite_or_null(span.col)
        return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _LOG_BUCKETS)
    normalized = (value - F.lit(span.low)).cast("double") / float(span.high - span.low)
    in_range = value.between(F.lit(span.low), F.lit(span.high))
    return F.when(in_range, F.floor(normalized * _LINEAR_BUCKETS))


def _finite_or_null(col: str) -> Column:
    value = F.col(col).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _interpolate(low: Number, high: Number, fraction: Fraction) -> Number:
    if isinstance(low, float):
        return low + (high - low) * float(fraction)
    with localcontext(_EXACT_CONTEXT):
        return low + Decimal(high - low) * fraction.numerator / fraction.denominator


def _approximate_quantiles(
    df: DataFrame, cols: Sequence[str], probabilities: Sequence[float | Fraction]
) -> Quantiles:
    probs = [float(probability) for probability in probabilities]
    sketches = [
        F.percentile_approx(_finite_or_null(col), probs, SKETCH_ACCURACY)
        for col in cols
    ]
    estimates = df.agg(*sketches).first()
    return {col: values or [None] * len(probs) for col, values in zip(cols, estimates)}


def bucket_probabilities(num_buckets: int) -> list[Fraction]:
    """Return the probabilities that split a column into `num_buckets` equal-frequency buckets."""
    return [Fraction(step, num_buckets) for step in range(1, num_buckets)]


def _round_to_column_scale(
    df: DataFrame, col: str, value: Number | None, rounding: str
) -> Column:
    """Round `value` to the column's scale, in a direction chosen to preserve comparisons.

    By default Spark rounds to the nearest value, which can move a bucket edge onto the next value.
    """
    if not isinstance(value, Decimal):
        return F.lit(value)
    dtype = df.schema[col].dataType
    step = Decimal(1).scaleb(-dtype.scale if isinstance(dtype, DecimalType) else 0)
    return F.lit(value.quantize(step, rounding, _EXACT_CONTEXT))


def count_edges_below(
    df: DataFrame, col: str, edges: Sequence[Number | None]
) -> Column:
    """Count the `edges` strictly below the value. Null and NaN values yield null."""
    exceeds_edge = (
        (F.col(col) > _round_to_column_scale(df, col, edge, ROUND_FLOOR)).cast("int")
        for edge in edges
    )
    return F.when(~F.isnan(col), sum(exceeds_edge, F.lit(0)))


def score_by_edges(
    df: DataFrame,
    col: str,
    edges: Sequence[Number | None],
    higher_is_better: bool = True,
) -> Column:
    """Return a 1-based bucket score. Ties share a score; edge values fall in the lower bucket."""
    edges_below = count_edges_below(df, col, edges)
    return edges_below + 1 if higher_is_better else len(edges) + 1 - edges_below


def quantile_score(
    df: DataFrame,
    col: str,
    num_buckets: int = 5,
    higher_is_better: bool = True,
    approximate: bool = False,
    into: str = "score",
) -> DataFrame:
    """Add a score from 1 to `num_buckets` based on the quantile bucket that `col` falls in."""
    edges = quantiles(df, [col], bucket_probabilities(num_buckets), approximate)[col]
    return df.withColumn(into, score_by_edges(df, col, edges, higher_is_better))


def quantile_bucket_counts(df: DataFrame, col: str, num_buckets: int = 5) -> DataFrame:
    """Count rows per bucket under two methods, which differ when ties produce duplicate edges.

    `score` matches `quantile_score`. `merged` deduplicates the edges and numbers the remaining
    buckets from 0.
    """
    edges = quantiles(df, [col], [0, *bucket_probabilities(num_buckets), 1])[col]
    merged = F.greatest(
        count_edges_below(df, col, list(dict.fromkeys(edges))) - 1, F.lit(0)
    )
    return (
        df.filter(F.col(col).isNotNull())
        .select(
            score_by_edges(df, col, edges[1:-1]).alias("score"), merged.alias("merged")
        )
        .unpivot([], ["score", "merged"], "method", "bucket")
        .groupBy("method", "bucket")
        .count()
    )


class Fences(NamedTuple):
    """The quartiles of a column and Tukey's fences around them."""

    q1: Number | None = None
    q3: Number | None = None
    lower_fence: Number | None = None
    upper_fence: Number | None = None

    def exclude(self, df: DataFrame, col: str) -> Column:
        """Return a predicate that is true for values that are missing or outside the fences."""
        lower_bound = _round_to_column_scale(df, col, self.lower_fence, ROUND_CEILING)
        upper_bound = _round_to_column_scale(df, col, self.upper_fence, ROUND_FLOOR)
        return ~F.coalesce(F.col(col).between(lower_bound, upper_bound), F.lit(False))


def iqr_fences(
    df: DataFrame, col: str, k: float = 1.5, approximate: bool = False
) -> Fences:
    q1, q3 = quantiles(df, [col], [0.25, 0.75], approximate)[col]
    if q1 is None:
        return Fences()
    margin = (q3 - q1) * (k if isinstance(q1, float) else Decimal(str(k)))
    return Fences(q1, q3, q1 - margin, q3 + margin)


def flag_iqr_outliers(
    df: DataFrame,
    col: str,
    k: float = 1.5,
    approximate: bool = False,
    into: str = "outlier",
) -> DataFrame:
    """Flag values more than `k` interquartile ranges outside the quartiles; keep every row."""
    return df.withColumn(into, iqr_fences(df, col, k, approximate).exclude(df, col))
