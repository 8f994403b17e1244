import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwise.functions import dates, money, normal, text
from tillwise.functions.lists import is_in_list


def values(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]


def test_rounded_ratio_rounds_once_and_away_from_zero(frame):
    cases = [
        (Decimal("2.01"), 2, 1.01),
        (Decimal("-2.01"), 2, -1.01),
        # 1.0049999 would become 1.01 if first rounded to six decimal places.
        (Decimal("10049999"), 10_000_000, 1.0),
        (Decimal("1"), 0, None),
        (None, 3, None),
    ]
    df = frame("amount decimal(38,4), n bigint, expected double", cases)
    assert values(df, money.rounded_ratio("amount", "n", 2)) == values(df, "expected")


def test_line_amount_is_exact_at_type_limits(frame):
    price = Decimal("9999999999.99")
    quantity = -(2**31)
    df = frame("order_items", [(1, 1, 1, quantity, price, Decimal("0.33"))])
    assert values(df, money.line_amount()) == [quantity * price * Decimal("0.67")]


def test_strip_removes_leading_and_trailing_unicode_whitespace(frame):
    inner = "a" + " " * 200_000 + "b"
    df = frame("s string", ["\t\xa0 a b 　\n\x85", " \t", None, inner + "\n"])
    assert values(df, text.strip("s")) == ["a b", "", None, inner]


def test_title_case_matches_python(frame):
    names = ["o'NEIL-smith", "ÉVA  ли", "x2y_z", "", "d’ARC", "ØYSTEIN straße"]
    assert values(frame("s string", names), text.title_case("s")) == [
        n.title() for n in names
    ]


def test_parse_date_supports_custom_patterns(frame):
    df = frame("s string", ["2021-03-04T10:30", "junk"])
    parsed = dates.parse_date(F.col("s"), "yyyy-MM-dd'T'HH:mm")
    assert values(df, parsed) == [date(2021, 3, 4), None]


def test_elapsed_days_ignores_date_boundaries_and_dst(frame):
    intervals = [
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1)),
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11, 2, 30)),
        (datetime(2024, 11, 2, 12), datetime(2024, 11, 3, 11, 59, 59, 999_999)),
    ]
    df = frame("a timestamp_ntz, b timestamp_ntz", intervals)
    assert values(df, dates.elapsed_days(F.col("a"), F.col("b"))) == [0, 1, 0]


def test_shift_months_crosses_years():
    assert dates.shift_months(date(2024, 10, 15), 3) == date(2025, 1, 1)
    assert dates.shift_months(date(2024, 1, 31), -1) == date(2023, 12, 1)


def test_normal_survival_function_is_accurate(frame):
    z_scores = [-40.0, -3.0, -0.5, 0.0, 0.1, 1.96, 6.0, 1e12]
    expected = [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores]
    actual = values(frame("z double", z_scores), F.expr(normal.survival_function("z")))
    assert actual == pytest.approx(expected, abs=1e-7)


def test_is_in_list_handles_large_ids_and_empty_list(frame):
    df = frame("id bigint", [-1, 2**62, 2**62 + 1])
    assert values(df, is_in_list("id", [2**62 + 1, -1])) == [True, False, True]
    assert values(df, is_in_list("id", [])) == [False] * 3
