"""Test generic operators against brute-force references on data with ties, nulls and hot keys."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tillwise.operators import asof, quantiles, ranking, trend
from tillwise.operators.arrival import split_by_id
from tillwise.operators.components import label_components
from tillwise.operators.keys import reconcile_keys
from tillwise.operators.skew import hot_keys, lookup, salted_join

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
PROBABILITIES = [0, 0.2, 0.5, 0.75, 1]


class TestQuantiles:
    @settings(max_examples=10, deadline=None, derandomize=True, database=None)
    @given(st.lists(st.floats(-1e12, 1e12), min_size=1, max_size=40))
    def test_matches_numpy(self, frame, numbers):
        actual = quantiles.quantiles(frame("x double", numbers), ["x"], PROBABILITIES)[
            "x"
        ]
        assert actual == pytest.approx(
            list(np.quantile(numbers, PROBABILITIES)), abs=1e-3
        )

    def test_integers_beyond_double_precision_are_exact(self, spark):
        df = spark.range(50_001).select(
            (F.col("id") + 2**62).alias("x"), (F.col("id") % 2).alias("y")
        )
        actual = quantiles.quantiles(df, ["x", "y"], [0.2, 0.75])
        assert actual == {"x": [2**62 + 10_000, 2**62 + 37_500], "y": [0, 1]}

    @pytest.mark.parametrize("approximate", [False, True])
    def test_ignores_null_and_non_finite_values(self, frame, approximate):
        df = frame(
            "x double, y int",
            [(None, None), (math.nan, None), (math.inf, None), (2.0, None)],
        )
        assert quantiles.quantiles(df, ["x", "y"], [0.9], approximate) == {
            "x": [2.0],
            "y": [None],
        }

    def test_ties_share_score_and_boundary_values_fall_in_lower_bucket(self, frame):
        df = frame("x int", [0, 0, 1, 1, 1, 2, 5, 9])
        scores = [1, 1, 2, 2, 2, 4, 5, 5]
        assert [
            row.score for row in quantiles.quantile_score(df, "x").collect()
        ] == scores
        inverted_df = quantiles.quantile_score(df, "x", higher_is_better=False)
        assert [row.score for row in inverted_df.collect()] == [
            6 - score for score in scores
        ]

    @settings(max_examples=12, deadline=None, derandomize=True, database=None)
    @given(
        st.sampled_from([-5, 9_995, 10**33]), st.lists(st.integers(0, 9), min_size=2)
    )
    def test_scores_of_closely_spaced_decimals_match_exact_arithmetic(
        self, frame, base, offsets
    ):
        unscaled = sorted(base + offset for offset in offsets)
        positions = [Fraction(n, 5) * (len(unscaled) - 1) for n in range(1, 5)]
        edges = [
            unscaled[int(pos)]
            + (unscaled[int(pos) + 1] - unscaled[int(pos)]) * (pos % 1)
            for pos in positions
        ]
        df = frame("x decimal(38,4)", [Decimal(f"{value}e-4") for value in unscaled])
        scores = [row.score for row in quantiles.quantile_score(df, "x").collect()]
        assert scores == [1 + sum(edge < value for edge in edges) for value in unscaled]

    def test_nan_and_null_get_null_score(self, frame):
        scored_df = quantiles.quantile_score(
            frame("x double", [1.0, 2.0, math.nan, None]), "x"
        )
        assert [row.score for row in scored_df.collect()] == [1, 5, None, None]

    def test_both_bucket_methods_agree_when_edges_are_distinct(self, spark):
        expected = [("score", n + 1, 20) for n in range(5)] + [
            ("merged", n, 20) for n in range(5)
        ]
        assert_rows(quantiles.quantile_bucket_counts(spark.range(100), "id"), expected)

    def test_outliers_and_missing_values_are_flagged(self, frame):
        df = frame("x decimal(12,2)", [*map(Decimal, (10, 20, 30, 40, 1_000)), None])
        assert quantiles.iqr_fences(df, "x") == (20, 40, -10, 70)
        flags = [row.outlier for row in quantiles.flag_iqr_outliers(df, "x").collect()]
        assert flags == [False] * 4 + [True] * 2

    def test_value_on_iqr_fence_is_not_an_outlier(self, frame):
        df = frame(
            "x decimal(12,2)",
            list(map(Decimal, ("0.10", "0.20", "0.30", "0.40", "0.70"))),
        )
        assert quantiles.flag_iqr_outliers(df, "x").filter("outlier").isEmpty()


def test_distributed_ranks_match_window_functions(frame, configured):
    rng = random.Random(1)
    rows = [
        (n, rng.choice([*"aaab", None]), rng.choice([*range(9), None]))
        for n in range(600)
    ]
    df = frame("id int, kind string, x int", rows)
    order_by = ["kind", F.desc("x"), "id"]
    with configured(NO_COALESCE_CONF):
        numbered_df = ranking.with_global_row_number(df, order_by, "position")
        actual = ranking.with_group_rank(
            numbered_df, ["kind"], "position", "rank", ties=["x"]
        ).collect()
    expected_df = df.select(
        "*",
        F.row_number().over(Window.orderBy(*order_by)),
        F.rank().over(Window.partitionBy("kind").orderBy(F.desc("x"))),
    )
    assert_rows(actual, expected_df.collect())


def test_reconcile_keys_ignores_duplicates_and_nulls(frame):
    counts_df = reconcile_keys(
        frame("k int", [1, 2, 2, None]), frame("k int", [2, 3, 4, 4, None]), "k"
    )
    assert_rows(counts_df, [(2, 3, 1, 1, 2)])


def test_split_by_id_assigns_each_row_to_one_batch(frame):
    ids = [None, -5, 0, 1, 7, 7, 2**62]
    batches = split_by_id(frame("id bigint", ids), "id", 3)
    assert_rows(
        [row for batch in batches for row in batch.collect()], [(n,) for n in ids]
    )


@pytest.mark.parametrize(("hot", "slice_minutes"), [([], 60), ([1, 3], 20), ([1], 600)])
def test_asof_join_matches_brute_force(frame, monkeypatch, hot, slice_minutes):
    monkeypatch.setattr(asof, "hot_keys", lambda df, key: hot)
    slice_length = timedelta(minutes=slice_minutes)
    rng = random.Random(2)
    tolerance = timedelta(hours=2)

    def make_event(event_id: int) -> tuple:
        ts = datetime(1969, 12, 31) + timedelta(minutes=30 * rng.randrange(100))
        return rng.choice([1, 1, 2, 3, None]), rng.choice([ts] * 9 + [None]), event_id

    def find_latest_match(key, ts) -> tuple:
        candidates = [(t, n) for k, t, n in right_rows if key and ts and t and k == key]
        return max(
            (c for c in candidates if ts - tolerance <= c[0] <= ts),
            default=(None, None),
        )

    left_rows = list(map(make_event, range(150)))
    right_rows = list(map(make_event, range(120)))
    left_df = frame("key int, asked timestamp_ntz, probe int", left_rows)
    right_df = frame(
        "key int, made timestamp_ntz, offer int", right_rows + right_rows[:9]
    )
    joined_df = asof.asof_join(
        left_df, right_df, "key", "asked", "made", tolerance, slice_length
    )
    assert_rows(joined_df, [(*row, *find_latest_match(*row[:2])) for row in left_rows])


def test_connected_components_handle_long_chains_hubs_and_cycles(frame):
    chain = random.Random(3).sample(range(100, 300), 200)
    components = [chain, list(range(1_000, 1_400)), [7, 8, 9], [5]]
    edges = [*zip(chain, chain[1:]), *((1_399, leaf) for leaf in components[1])]
    edges += [(7, 8), (8, 7), (8, 9), (9, 7), (5, 5)]
    nodes_df = frame("id bigint", [node for nodes in components for node in nodes])
    labelled_df = label_components(
        nodes_df, frame("a bigint, b bigint", edges), "label", "size"
    )
    assert_rows(
        labelled_df,
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


class TestTrend:
    @pytest.fixture
    def series(self, frame):
        def make_series(amounts):
            rows = [
                (date(2020 + n // 12, n % 12 + 1, 1), float(y))
                for n, y in enumerate(amounts)
            ]
            return frame("month date, y double", rows[::-1]), "month", "y"

        return make_series

    def test_fit_and_forecast_match_worked_example(self, series):
        trend_args = series([10, 20, 20, 40])
        assert_rows(
            trend.linear_trend(*trend_args), [(4, 9, 9, 405 / 475, math.sqrt(35))]
        )
        half_width = 1.96 * math.sqrt(35)
        forecast_rows = [
            (4, date(2020, 5, 1), None, 45.0),
            (5, date(2020, 6, 1), None, 54.0),
        ]
        expected = [
            (*row, row[-1] - half_width, row[-1] + half_width) for row in forecast_rows
        ]
        assert_rows(
            trend.trend_forecast(*trend_args).filter("month_index > 3"), expected
        )

    def test_undefined_statistics_are_null(self, series):
        assert_rows(trend.linear_trend(*series([0.1] * 7)), [(7, 0.1, 0, None, 0)])
        assert_rows(trend.linear_trend(*series([3])), [(1, None, None, None, None)])
        assert {row.fitted for row in trend.trend_forecast(*series([3])).collect()} == {
            None
        }

    def test_perfect_fit_on_large_values_has_negligible_residual(self, series):
        fit = trend.linear_trend(
            *series([1e8 + 1_234_567.89 * n for n in range(30)])
        ).first()
        assert fit.resid_std < 1e-6

    def test_one_step_forecasts_match_expanding_window_refit(self, series):
        amounts = np.random.default_rng(4).normal(100, 20, 15)
        for row in (
            trend.one_step_forecasts(*series(amounts)).filter("index >= 3").collect()
        ):
            n = row["index"]
            coefficients, (sse,), *_ = np.polyfit(range(n), amounts[:n], 1, full=True)
            assert row.forecast == pytest.approx(np.polyval(coefficients, n))
            assert row.band == pytest.approx(1.96 * math.sqrt(sse / (n - 2)))


class TestSkew:
    @pytest.fixture
    def skewed(self, spark):
        return spark.range(120_000).selectExpr(
            "id", "if(id % 3 = 0, -1, id div 4) AS key"
        )

    def test_detects_hot_keys_including_null(self, skewed):
        assert hot_keys(skewed, "key") == [-1]
        assert hot_keys(skewed.replace(-1, None), "key") == [None]
        assert not hot_keys(skewed, "id")
        assert not hot_keys(skewed.limit(0), "key")

    def test_lookup_against_aggregate_uses_aqe_skew_join(self, skewed, configured):
        skew_join_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
        joined_df = lookup(skewed, skewed.groupBy("key").count(), "key")
        totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        with configured(skew_join_conf):
            assert len(totals_df.collect()) == 30_001
        assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


class TestSaltedJoin:
    @pytest.fixture(autouse=True)
    def without_help_from_spark(self, configured):
        conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
        with configured(conf):
            yield

    @pytest.fixture
    def rows(self, spark):
        """Return a skewed DataFrame where a third of the keys are 7 and a third are null."""
        key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key")
        return spark.range(60_000, numPartitions=24).select(key, "id")

    @pytest.mark.parametrize("how", ["inner", "left"])
    def test_matches_unsalted_join(self, frame, rows, how):
        lookup_df = frame(
            "key long, value string", [(7, "a"), (7, "b"), (8, None), (None, "c")]
        )
        expected_df = rows.join(lookup_df, "key", how)
        assert salted_join(rows, lookup_df, "key", how).columns == expected_df.columns
        for sample_df in (None, rows.limit(0), rows.withColumn("key", F.lit(8))):
            assert_rows(
                salted_join(rows, lookup_df, "key", how, sample_df),
                expected_df.collect(),
            )

    def test_spreads_hot_and_null_keys_across_partitions(self, spark, rows):
        def get_max_partition_size(df) -> int:
            return max(
                n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
            )

        lookup_df = spark.range(1000).select(
            F.col("id").alias("key"), F.lit("a").alias("value")
        )
        assert get_max_partition_size(rows.join(lookup_df, "key", "left")) > 20_000
        assert (
            get_max_partition_size(salted_join(rows, lookup_df, "key", "left")) < 10_000
        )

    def test_skips_salting_for_broadcastable_table(self, spark, configured, rows):
        with configured({"spark.sql.autoBroadcastJoinThreshold": "1m"}):
            joined_df = salted_join(rows, spark.range(1000).toDF("key"), "key")
            assert (
                "_salt" not in joined_df._jdf.queryExecution().executedPlan().toString()
            )

    def test_rejects_full_outer_join(self, rows):
        with pytest.raises(ValueError, match="not full"):
            salted_join(rows, rows, "key", "full")
