import math
import re
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, run_sql
from tillwise.cleaning.shop import CleanedShop
from tillwise.functions.dates import start_of_day
from tillwise.inventory import demand, demand_model, queries, risk
from tillwise.inventory.demand_model import product_demand_model

STATS_SCHEMA = "product_id bigint, mean_daily_demand double, std_daily_demand double, stock_units bigint"


def lead_time_distribution(
    mean: float, stddev: float, days: int
) -> tuple[np.ndarray, ...]:
    """Return lead-time demand levels and their CDF, computed by numerical convolution."""
    num_bins = 4_000
    bin_width = (mean + 8 * stddev) / num_bins
    upper_edges = (np.arange(num_bins) + 0.5) * bin_width
    daily_cdf = [
        math.erfc((mean - edge) / stddev / math.sqrt(2)) / 2 for edge in upper_edges
    ]
    spectrum = np.fft.rfft(np.diff(daily_cdf, prepend=0), num_bins * days)
    return (np.arange(num_bins * days) + 0.5) * bin_width, np.fft.irfft(
        spectrum**days
    ).cumsum()


def make_stockout_cases(days: int) -> list[tuple]:
    """Build low- to high-variance demand statistics with reference stockout probabilities."""
    rows = []
    for mean, stddev in [(5_000, 40), (20, 2), (20, 10), (20, 20), (20, 60), (2, 900)]:
        levels, cdf = lead_time_distribution(mean, stddev, days)
        for stock in [
            0,
            *np.interp([0.001, 0.05, 0.3, 0.5, 0.8, 0.99], cdf, levels),
            1e15,
        ]:
            probability = 1 - np.interp(int(stock), levels, cdf)
            rows.append(
                (len(rows), float(mean), float(stddev), int(stock), probability)
            )
    return rows


def collect_stockout_probabilities(risk_df) -> list[float]:
    return [row.p_stockout for row in sorted(risk_df.collect())]


def test_reorder_point_matches_worked_example(frame):
    stats_df = frame(STATS_SCHEMA, [(1, 2.0, 1.0, 0)])
    assert demand.reorder_point(stats_df).first().recommended_reorder_point == 36


def test_stockout_probability_is_exact_when_certain_and_null_when_unknown(frame):
    rows = [(1, 2.0, 0.0, 27), (2, 2.0, 0.0, 28), (3, 1.0, 50.0, -1), (4, 2.0, None, 5)]
    assert collect_stockout_probabilities(
        risk.stockout_risk(frame(STATS_SCHEMA, rows))
    ) == [1, 0, 1, None]


@pytest.mark.parametrize(
    ("days", "tolerance"), [(90, 0.001), (14, 0.001), (7, 0.005), (2, 0.02), (1, 0.001)]
)
def test_stockout_probabilities_match_convolved_distribution(frame, days, tolerance):
    rows = make_stockout_cases(days)
    risk_df = risk.stockout_risk(frame(STATS_SCHEMA, [row[:4] for row in rows]), days)
    assert collect_stockout_probabilities(risk_df) == pytest.approx(
        [row[4] for row in rows], abs=tolerance
    )


def test_risk_intervals_use_no_python_udfs(spark, tiny_dir):
    plan = (
        queries.stockout_risk_interval(spark, tiny_dir)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.findall("Python|Pandas|Arrow", plan.toString())


def test_risk_intervals_are_accurate_and_independent_of_other_rows(frame):
    rows = make_stockout_cases(14)
    stats_df = frame(STATS_SCHEMA, [row[:4] for row in rows])
    actual = sorted(risk.stockout_risk_interval(stats_df).collect())
    for row, (_, mean, stddev, _, probability) in zip(actual, rows, strict=True):
        levels, cdf = lead_time_distribution(mean, stddev, 14)
        margin_of_error = 1.96 * math.sqrt(
            row.p_stockout * (1 - row.p_stockout) / 10_000
        )
        assert row.p_stockout == pytest.approx(probability, abs=0.02)
        assert row.ci_95_low == pytest.approx(
            max(row.p_stockout - margin_of_error, 0), abs=5.1e-5
        )
        assert row.ci_95_high == pytest.approx(
            min(row.p_stockout + margin_of_error, 1), abs=5.1e-5
        )
        assert row.recommended_reorder_point == pytest.approx(
            np.interp(0.95, cdf, levels), rel=0.02
        )
    subset_df = stats_df.filter("product_id >= 9").repartition(3)
    assert sorted(risk.stockout_risk_interval(subset_df).collect()) == actual[9:]


def test_risk_table_matches_sql_statistics_and_top_five_query(spark, sample_dir):
    risk_df = queries.stockout_risk(spark, sample_dir)
    statement = (
        "-- uses: reorder_points\nSELECT * EXCLUDE (sale_days) FROM reorder_points"
    )
    assert_rows(risk_df.drop("p_stockout"), run_sql(sample_dir, statement))
    expected_top = sorted(
        risk_df.collect(), key=lambda row: (-row.p_stockout, row.product_id)
    )[:5]
    actual_top = sorted(queries.top_stockout_risks(spark, sample_dir).collect())
    assert [row[:3] for row in actual_top] == [
        (rank, row.product_id, row.p_stockout)
        for rank, row in enumerate(expected_top, 1)
    ]


def test_backtest_windows_span_full_sales_history(frame):
    sales_rows = [(1, 3, 4), (1, 4, 6), (2, 5, 1), (2, 6, 1), (None, 1, 1), (3, 8, 1)]
    sales_df = frame(
        "product_id bigint, order_date timestamp_ntz, quantity int",
        [
            (product, datetime(2024, 1, day), units)
            for product, day, units in sales_rows
        ],
    )
    stock_df = frame("product_id bigint, stock_units bigint", [(1, 4), (2, -1)])
    # Demand for product 1 in the six windows is 4, 10, 10, 6, 0 and 0 units.
    expected = [(1, 4, 20, 6, 10, 3, 0), (2, -1, 3, 6, 2, 6, 0)]
    assert_rows(
        demand.reorder_point_backtest(sales_df, stock_df, lead_days=3, min_days=2),
        expected,
    )


class TestDemandModel:
    @pytest.fixture(scope="class")
    @staticmethod
    def predicted(spark, sample_dir):
        return queries.product_demand_model(spark, sample_dir)

    def test_outperforms_naive_forecast(self, predicted, sample_dir):
        statement = """-- uses: daily_demand
            SELECT product_id, sum(if(day BETWEEN '2024-12-04' AND '2024-12-17', units, 0)),
                   sum(if(day BETWEEN '2024-12-18' AND '2024-12-31', units, 0))
            FROM daily_demand SEMI JOIN products USING (product_id)
            GROUP BY 1 HAVING min(day) < '2024-12-18'"""
        rows = predicted.collect()
        assert_rows([row[:3] for row in rows], run_sql(sample_dir, statement))
        assert all(row.predicted_units >= 0 for row in rows)
        model_error = sum(abs(row.predicted_units - row.actual_units) for row in rows)
        assert model_error < 0.9 * sum(
            abs(row.previous_units - row.actual_units) for row in rows
        )

    def test_training_data_includes_oldest_sales(self, spark, sample_dir, monkeypatch):
        original_fit = demand_model.fit_blend
        targets = set()

        def spy_fit(training_df, *args, **kwargs):
            targets.update(
                row.target for row in training_df.select("target").distinct().collect()
            )
            return original_fit(training_df, *args, **kwargs)

        monkeypatch.setattr(demand_model, "fit_blend", spy_fit)
        queries.product_demand_model(spark, sample_dir)
        assert min(targets) == 1 and max(targets) == 77

    def test_holdout_sales_do_not_leak_into_predictions(
        self, predicted, spark, sample_dir
    ):
        shop = CleanedShop(spark, sample_dir)
        history_df = shop.sales.filter(
            F.col("order_date") < start_of_day(date(2024, 12, 18))
        )
        forecast_df = product_demand_model(history_df, shop.products)
        assert_rows(
            forecast_df.drop("actual_units"), predicted.drop("actual_units").collect()
        )
