"""Tests for reports and revenue metrics, using examples small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.compare import assert_rows
from tillwise.cleaning.audit import return_rate_crosscheck
from tillwise.cleaning.tables import distinct_lines
from tillwise.reports import standard
from tillwise.revenue import margins, series
from tillwise.revenue.discounts import discount_effect
from tillwise.revenue.sales import sales_lines

NO_DISCOUNT = Decimal(0)


@pytest.fixture
def products(frame):
    return frame(
        "products",
        [(n, f"P{n}", "Toys", None, Decimal(10), Decimal(4)) for n in range(4)],
    )


@pytest.fixture
def trade(frame):
    """Return a factory that builds order items and orders from (order_date, amount) pairs.

    Each pair becomes one order with a single line item for a distinct product.
    """

    def build_items_and_orders(*sales):
        items = [
            (n, n, n, 1, Decimal(amount), NO_DISCOUNT)
            for n, (_, amount) in enumerate(sales)
        ]
        orders = [
            (n, 1, order_date, "card", None) for n, (order_date, _) in enumerate(sales)
        ]
        return frame("order_items", items), frame("shop_orders", orders)

    return build_items_and_orders


def test_revenue_metrics_for_order_with_duplicate_line_and_return(frame, products):
    lines = [
        (n, 1, 1, units, Decimal(10), Decimal("0.1"))
        for n, units in enumerate([2, 2, -1, 0])
    ]
    raw = frame("order_items", lines)
    orders = frame("shop_orders", [(1, 1, None, None, None)])
    deduped = distinct_lines(raw)
    assert_rows(standard.category_revenue(raw, products, orders), [("Toys", 1, 36, 36)])
    assert_rows(margins.gross_vs_net(deduped, orders), [(18, 9, 0.5)])
    assert_rows(
        margins.category_margin(deduped, orders, products), [("Toys", 9, 4, 5 / 9)]
    )
    assert_rows(
        margins.revenue_bridge(raw, orders, products),
        [("Toys", 36, 0, 36, 18, 18, -9, 9)],
    )
    assert_rows(
        return_rate_crosscheck(raw, deduped, products), [(4, 1, 1 / 4, 3, 1, 1 / 3)]
    )


def test_revenue_trend_computes_window_metrics_before_limit(trade):
    items, orders = trade(
        *((datetime(2024, month, 9), 10 * month) for month in (1, 2, 4))
    )
    expected = [("2024-04", 40, 20, 20, 70), ("2024-02", 20, 10, 10, 30)]
    assert_rows(
        standard.monthly_revenue_trend(items, orders, last_n=2), expected, ordered=True
    )


def test_tied_products_share_rank_and_skip_next_rank(trade, products):
    items, _ = trade((None, 30), (None, 10), (None, 30))
    ranks = standard.rank_products(items, products, limit=1)
    expected = [(0, 1, True), (2, 1, False), (1, 3, False)]
    assert_rows(
        ranks.select("product_id", "revenue_rank", "in_report"), expected, ordered=True
    )


def test_active_every_quarter_handles_year_boundary(trade):
    _, orders = trade((datetime(2023, 10, 1), 1), (datetime(2024, 3, 31, 23, 59), 1))
    assert_rows(
        standard.active_every_quarter(orders, date(2023, 11, 20), n=2), [(1, 2)]
    )
    assert_rows(standard.active_every_quarter(orders, date(2023, 10, 1), n=3), [])


def test_rolling_mean_window_counts_only_days_with_sales(trade):
    sales = sales_lines(
        *trade(
            *(
                (datetime(2024, 1, day), amount)
                for day, amount in [(1, 10), (2, 20), (9, 60)]
            )
        )
    )
    actual = series.rolling_revenue(sales, n=3).orderBy("sale_date").collect()
    assert [row.rolling_mean for row in actual] == [None, None, 30]


def test_empty_month_is_zero_filled_only_for_seasonality_and_explicit_pivot(
    trade, products
):
    items, orders = trade((datetime(2024, 1, 31), 5), (datetime(2024, 3, 1), 5))
    sales = sales_lines(items, orders)
    assert series.monthly_revenue(sales).count() == 2
    expected_profile = [(1, 1, 5.0, True), (2, 1, 0.0, False), (3, 1, 5.0, False)]
    assert_rows(series.seasonality_profile(sales), expected_profile)
    default_pivot = series.category_month_pivot(items, orders, products)
    assert default_pivot.columns == ["category", "2024-01", "2024-03"]
    explicit_pivot = series.category_month_pivot(
        items, orders, products, months=["2024-02", "2024-03"]
    )
    assert_rows(explicit_pivot, [("Toys", 0, 5)])


def test_discount_slope_is_estimated_within_product_month_groups(frame):
    may = datetime(2024, 5, 1)
    june = datetime(2024, 6, 1)
    lines = [
        (1, may, 10**9, "0"),
        (1, may, 10**9 + 300, "0.1"),
        (1, may, 10**9 + 900, "0.3"),
    ]
    lines += [
        (1, june, 1, "0.5"),
        (1, june, 211, "0.57"),
        (2, may, 1, "0.1"),
        (2, june, 9, "0.3"),
    ]
    lines += [(3, may, 1, "0"), (3, may, 2, "0.5")]
    schema = "product_id bigint, order_date timestamp_ntz, quantity int, discount decimal(4,2)"
    sales = frame(schema, [(*line[:3], Decimal(line[3])) for line in lines])
    products = frame(
        "product_id bigint, category string", [(1, "exact"), (2, "flat"), (3, "two")]
    )
    actual = discount_effect(sales.selectExpr("*", "1.00 AS unit_price"), products)
    assert_rows(
        actual.select("category", "group_count", "slope", "slope_error"),
        [("exact", 2, 3000.0, 0.0), ("flat", 2, None, None), ("two", 1, 2.0, None)],
    )
