from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows, run_sql
from tillwise import plain_sql
from tillwise.cleaning.shop import CleanedShop
from tillwise.customers import queries, rfm
from tillwise.customers.activity import weekly_active_customers
from tillwise.customers.clusters import customer_clusters
from tillwise.customers.loyalty import rating_repeat_correlation
from tillwise.customers.repeat_purchase import repeat_purchase_model
from tillwise.customers.repurchase import repurchase_curve, repurchase_intervals
from tillwise.customers.visits import conversion_matrix
from tillwise.functions.dates import start_of_day

ORDER_SALES_SCHEMA = (
    "customer_id bigint, order_date timestamp_ntz, line_amount decimal(38,4)"
)
FEATURES_SCHEMA = (
    "customer_id bigint, recency_days bigint, frequency bigint, monetary double"
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_weeks_end_on_sunday_and_gaps_are_zero_filled(frame):
    timestamps = [
        datetime(2022, 1, 1),
        datetime(2022, 1, 2, 23),
        datetime(2022, 1, 3),
        datetime(2022, 1, 17),
    ]
    orders = frame(
        "shop_orders", [(n, n, ts, None, None) for n, ts in enumerate(timestamps)]
    )
    expected = [
        (date(2022, 1, day), count) for day, count in [(2, 2), (9, 1), (16, 0), (23, 1)]
    ]
    assert_rows(weekly_active_customers(orders), expected)


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
def test_approx_active_customers_are_close_to_exact_counts(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    exact = run_sql(
        data_dir,
        """SELECT grain, date_trunc(grain, order_date)::DATE, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM shop_orders)
           WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    estimated = sorted(queries.approx_active_customers(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def test_monetary_score_preserves_sub_cent_precision(frame):
    day = datetime(2024, 1, 1)
    sales = frame(
        ORDER_SALES_SCHEMA, [(1, day, Decimal("0.9999")), (2, day, Decimal("1.0000"))]
    )
    segments = rfm.rfm_segments(
        rfm.rfm_features(sales.select("customer_id"), sales, sales)
    )
    result = segments.select("customer_id", "m_score", "segment")
    assert_rows(result, [(1, 1, "Churned"), (2, 5, "Loyal")])


def test_recency_counts_whole_days_and_ranks_non_buyers_last(frame):
    sales = [
        (1, datetime(2024, 1, 1, 23), Decimal(5)),
        (2, datetime(2024, 1, 2, 1), None),
    ]
    sales += [(4, None, Decimal(7)), (99, datetime(2020, 1, 1), Decimal(1))]
    order_sales = frame(ORDER_SALES_SCHEMA, sales)
    features = rfm.rfm_features(
        frame("customer_id bigint", [1, 2, 3, 4]), order_sales, order_sales
    )
    assert [tuple(row) for row in features.orderBy("customer_id").collect()] == [
        (1, 0, 1, 5),
        (2, 0, 1, 0),
        (3, 1, 0, 0),
        (4, 1, 1, 7),
    ]


def test_assigns_segments_at_lower_score_thresholds(frame):
    rows = [
        (1, 0, 1, 1.0),
        (2, 40, 2, 2.0),
        (3, 30, 3, 3.0),
        (4, 20, 4, 4.0),
        (5, 10, 5, 5.0),
    ]
    segments = (
        rfm.rfm_segments(frame(FEATURES_SCHEMA, rows)).orderBy("customer_id").collect()
    )
    assert [
        (row.r_score, row.f_score, row.m_score, row.segment) for row in segments
    ] == [
        (5, 1, 1, "Churned"),
        (1, 2, 2, "At Risk"),
        (2, 3, 3, "Potential"),
        (3, 4, 4, "Loyal"),
        (4, 5, 5, "Champions"),
    ]


def test_approx_rfm_boundaries_are_within_one_percent_of_quintiles(spark, sample_dir):
    scored = queries.approx_rfm_scores(spark, sample_dir)
    features = scored.select("customer_id", *rfm.FEATURES)
    assert_matches_sql(features, sample_dir, plain_sql.statement("rfm_features"))
    customers = to_pandas(scored)
    buckets = (6 - customers.r_score, customers.f_score, customers.m_score)
    for feature, bucket in zip(rfm.FEATURES, buckets):
        for quintile in range(1, 5):
            boundary = customers[feature][bucket <= quintile].max()
            assert (customers[feature][bucket > quintile] > boundary).all()
            assert (customers[feature] < boundary).mean() <= quintile / 5 + 0.01
            assert (customers[feature] <= boundary).mean() >= quintile / 5 - 0.01


def test_constant_rating_returns_null_correlation(frame):
    sales = frame(
        ORDER_SALES_SCHEMA,
        [(n, None, None) for n in range(30) for _ in range(1 + n % 3)],
    )
    reviews = frame(
        "customer_id bigint, rating int", [(n, r) for n in range(30) for r in (4, 4, 5)]
    )
    assert_rows(
        rating_repeat_correlation(sales, reviews), [(30, None, None, None, None)]
    )


def test_conversion_matrix_infers_device_columns(frame):
    rates = frame(
        "country string, device string, conversion_rate double",
        [("A", "tv", 0.0), ("B", "pc", 1.0)],
    )
    assert_rows(conversion_matrix(rates), [("A", None, 0.0), ("B", 1.0, None)])


class TestClusters:
    def test_converges_with_lower_inertia_than_rfm_segments(self, spark, sample_dir):
        clusters = queries.customer_clusters(spark, sample_dir)
        customers = to_pandas(rfm.rfm_segments(clusters))
        features = pd.concat(
            [customers.recency_days, np.log1p(customers[["frequency", "monetary"]])],
            axis=1,
        )
        points = (features - features.mean()) / features.std(ddof=0)

        def compute_inertia(labels: pd.Series) -> float:
            return (
                ((points - points.groupby(labels).transform("mean")) ** 2)
                .to_numpy()
                .sum()
            )

        centroids = points.groupby(customers.cluster_id).mean()
        distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert (distances.argmin(axis=1) == customers.cluster_id).mean() >= 0.97
        assert compute_inertia(customers.cluster_id) < compute_inertia(
            customers.segment
        )

    @pytest.mark.parametrize("kinds", [1, 2])
    def test_fewer_distinct_points_than_clusters(self, frame, kinds):
        features = frame(FEATURES_SCHEMA, [(n, 3, n % kinds, -1.0) for n in range(8)])
        assignments = customer_clusters(features).select("frequency", "cluster_id")
        assert assignments.distinct().count() == kinds


class TestRepeatPurchases:
    @pytest.fixture(scope="class")
    @staticmethod
    def predicted(spark, sample_dir):
        return queries.repeat_purchase_model(spark, sample_dir)

    def test_prior_order_counts_and_labels_match_sql(self, predicted, sample_dir):
        expected = run_sql(
            sample_dir,
            """-- uses: dated_sales
            SELECT customer_id,
                   count(DISTINCT order_id) FILTER (order_date < '2024-10-01') AS prior,
                   bool_or(year(order_date) = 2024 AND quarter(order_date) = 4)
            FROM dated_sales SEMI JOIN customers USING (customer_id) GROUP BY 1 HAVING prior > 0""",
        )
        assert_rows(predicted.drop("p_repeat"), expected)

    def test_outperforms_constant_and_recency_baselines(self, predicted, sample_dir):
        customers = to_pandas(predicted)
        labels = customers.bought_again
        last_sale = run_sql(
            sample_dir,
            """-- uses: sales
            SELECT customer_id, max(order_date) FROM sales
            WHERE order_date < '2024-10-01' GROUP BY 1""",
        )

        def compute_auc(score: pd.Series) -> float:
            return (score.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
                ~labels
            ).sum()

        assert customers.p_repeat.between(0, 1).all()
        assert ((customers.p_repeat - labels) ** 2).mean() < labels.var(ddof=0)
        recency = customers.customer_id.map(dict(last_sale))
        assert compute_auc(customers.p_repeat) > compute_auc(recency)

    def test_no_leakage_from_future_or_undated_events(
        self, predicted, spark, sample_dir
    ):
        shop = CleanedShop(spark, sample_dir)
        cutoff = start_of_day(date(2024, 10, 1))
        pre_cutoff_result = repeat_purchase_model(
            shop.order_sales.filter(F.col("order_date") < cutoff),
            shop.customers,
            shop.reviews.filter(F.col("review_date") < cutoff),
            shop.sessions.filter(F.col("session_date") < cutoff),
        )
        assert_rows(
            pre_cutoff_result.drop("bought_again"),
            predicted.drop("bought_again").collect(),
        )


def test_right_censored_customers_do_not_lower_repurchase_curve(frame):
    purchases = [
        (1, 1),
        (1, 1),
        (1, 3),
        (1, 9),
        (2, 1),
        (2, 9),
        (3, 1),
        (4, 5),
        (5, 10),
        (None, 1),
    ]
    rows = [(customer_id, 1, datetime(2024, 1, day)) for customer_id, day in purchases]
    sales = frame(
        "customer_id bigint, product_id bigint, order_date timestamp_ntz", rows
    )
    intervals = repurchase_intervals(
        sales, sales, frame("product_id bigint, category string", [(1, "a")])
    )
    assert_rows(
        repurchase_curve(intervals).drop("category"),
        [(0, 5, 0, 1, 0.0), (2, 4, 1, 0, 0.25), (5, 3, 0, 1, 0.25)]
        + [(8, 2, 1, 0, 0.625), (9, 1, 0, 1, 0.625)],
    )
