"""Example-based tests for the cleaning rules. All names and addresses are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_rows, run_sql
from tillwise.cleaning import legacy, queries, tables
from tillwise.cleaning.date_rescue import rescue_dates
from tillwise.cleaning.deliveries import FIELDS, ingest_deliveries, parse_deliveries
from tillwise.cleaning.identity import identity_clusters
from tillwise.operators import dedup, tidy
from tillwise.revenue.sales import can_cluster_by_order
from tillwise.sources.schemas import SchemaError
from tillwise.sources.shop import Shop
from tillwise.sources.store import OutputFolder

MARCH_4 = date(2021, 3, 4)


def test_line_dedup_strategies_match_and_are_idempotent(spark, tiny_dir):
    items = Shop(spark, tiny_dir).items.selectExpr(
        "*", "concat('note ', order_item_id) AS note"
    )
    aggregated = dedup.dedup_keep_first(
        items, tables.LINE_DEDUP_KEYS, "order_item_id"
    ).collect()
    assert len(aggregated) < items.count()
    assert can_cluster_by_order(items)
    assert_rows(
        tables.deduplicate_order_lines(
            tables.deduplicate_order_lines(items.repartition(5))
        ),
        aggregated,
    )
    assert_rows(tables.distinct_lines(items), [row[1:-1] for row in aggregated])


def test_out_of_range_ratings_are_dropped_not_clamped(frame):
    ratings = frame("rating int", [-1, 0, 1, 5, 6, None])
    assert_rows(tidy.filter_valid_range(ratings, "rating"), [(1,), (5,)])


def test_parses_only_supported_date_formats(frame):
    valid = ["2021-3-4", "4-MAR-2021", "March 04, 2021", "\t03/04/2021"]
    invalid = [
        "02/30/2021",
        "13/04/2021",
        "Mar 4, 2021",
        "0000-01-01",
        "+12021-03-04",
        "junk",
        None,
    ]
    parsed = tidy.standardize_dates(
        frame("d string", valid + invalid), "d", legacy.DATE_FORMATS
    )
    assert [row.d for row in parsed.collect()] == [MARCH_4] * len(valid) + [None] * len(
        invalid
    )


def test_rescues_free_form_dates_and_leaves_unparseable_ones_null(frame):
    parseable = [
        "Mar 4, 2021",
        "4 MARCH 2021",
        "2021/3/04",
        "20210304",
        "2021-03-04T10:00:00Z",
    ]
    parseable += [
        "Thursday, the 4th of March 2021",
        "04Mar2021",
        "\xa0Mar. 4 2021 at 9:15 pm",
    ]
    cases = {text: (MARCH_4, False) for text in parseable} | {
        "13/04/2021": (date(2021, 4, 13), False),
        "21st August 2021": (date(2021, 8, 21), False),
        "Sept 1 2021": (date(2021, 9, 1), False),
        "03.04.2021": (MARCH_4, True),
    }
    cases |= dict.fromkeys(
        ["02/30/2021", "31-Apr-2020", "3/4/21", "see notes", " "], (None, False)
    )
    texts = [*cases, "2021-03-04", "n/a", None]
    export = frame(
        "legacy_customers",
        [(n, "Ana", None, t, None, None) for n, t in enumerate(texts)],
    )
    rescued = rescue_dates(export).collect()
    assert {
        row.signup_text: (row.signup_date, row.ambiguous) for row in rescued
    } == cases


def test_rescued_dates_are_used_in_deduplication(frame):
    records = [
        (1, "Ana", "ana@shop.example", "Mar 4, 2021", None),
        (2, "Ana", "ana@shop.example", "2022-01-01", None),
        (3, "Bo", None, "2021-03-04", None),
        (4, "Bo", None, "4 March 2021", None),
        (5, "Cy", None, "see notes", "Rome"),
        (6, "Cy", None, "Mar 4, 2021", "Rome"),
    ]
    export = frame("legacy_customers", [(*record, None) for record in records])
    assert_rows(
        legacy.clean_legacy_customers(export).select("row_id"), [(1,), (3,), (4,), (6,)]
    )
    rescued = legacy.clean_legacy_customers(export, rescue_dates=True)
    expected = [(2, date(2022, 1, 1), False), (4, MARCH_4, True), (5, None, False)]
    assert rescued.columns == ["row_id", *legacy.VALUE_COLUMNS, "date_rescued"]
    assert_rows(rescued.select("row_id", "signup_date", "date_rescued"), expected)


class TestLegacyDuplicates:
    SCHEMA = "id int, key string, city string, day date"
    OLD, NEW = date(2020, 1, 1), date(2021, 1, 1)

    @staticmethod
    def ids(df) -> list[int]:
        return sorted(row.id for row in df.collect())

    def test_null_date_counts_as_latest_and_keys_are_case_sensitive(self, frame):
        rows = [
            ("x", None),
            ("x", self.OLD),
            ("x", self.NEW),
            ("A", self.OLD),
            ("a", self.OLD),
        ]
        rows += [("a", self.OLD), (None, self.OLD), (None, self.OLD)]
        df = frame(
            self.SCHEMA, [(n, key, None, day) for n, (key, day) in enumerate(rows)]
        )
        assert self.ids(dedup.dedup_keep_latest(df, "key", "day", "id")) == [
            0,
            3,
            5,
            6,
            7,
        ]

    @pytest.mark.parametrize(
        ("match_null_keys", "kept"), [(False, [1, 3, 5]), (True, [1, 3])]
    )
    def test_null_city_rows_match_only_their_duplicates(
        self, frame, match_null_keys, kept
    ):
        rows = [
            (1, "ANA ", "rome", self.NEW),
            (2, "Ana", "Rome", self.OLD),
            (3, "Bo", None, self.NEW),
        ]
        df = frame(
            self.SCHEMA, [*rows, (4, "Cy", None, self.OLD), (5, "Cy", None, self.OLD)]
        )
        result = dedup.dedup_normalized_key(
            df, ["key", "city"], "day", "id", match_null_keys
        )
        assert self.ids(result) == kept

    def test_matches_are_transitive_in_clustering_but_not_cleaning(self, frame):
        export = frame(
            "legacy_customers",
            [
                (1, "Ana", "one@shop.example", "2020-01-01", "Rome", None),
                (2, "ana", "two@shop.example", "2020-01-02", "ROME", None),
                (3, "Anna", "two@shop.example", "2020-01-03", "Oslo", None),
                (4, "Anna", None, "2020-01-04", "Oslo", None),
                (5, " TEST ", "one@shop.example", None, None, None),
                (6, "n/a", "", "NULL", None, "nan"),
            ],
        )
        outcomes = [
            (1, "kept", None),
            (2, "email_duplicate", 3),
            (3, "name_city_duplicate", 4),
        ]
        outcomes += [(4, "kept", None), (5, "junk", None), (6, "blank", None)]
        assert_rows(legacy.get_row_outcomes(export), outcomes)
        assert_rows(
            identity_clusters(export), [(row_id, 1, 4) for row_id in (1, 2, 3, 4)]
        )


def test_reads_csv_export_with_padded_headers(spark, tmp_path):
    export = tmp_path / "export.csv"
    export.write_text(
        " Customer Name ,Signup_Dt ,EMAIL_ADDR, Home City,Marketing Segment\n"
        '\to\'NEIL-smith,"March 4, 2021", A@shop.example , nan ,  \n'
        "n/a,soon,,Rome,NULL\n"
    )
    expected = [
        (1, "O'Neil-Smith", "A@shop.example", MARCH_4, None, "", False),
        (2, None, None, None, "Rome", None, True),
    ]
    assert_rows(legacy.standardize(legacy.read_export(spark, export)), expected)
    export.write_text("row_id,Customer Name\n1,Ana\n")
    with pytest.raises(SchemaError, match="email_addr"):
        legacy.read_export(spark, export)


class TestDeliveries:
    @pytest.fixture
    def drops(self, frame):
        def build(lines):
            rows = [
                (n, "a.csv", MARCH_4, n, text) for n, text in enumerate(lines, start=1)
            ]
            return frame("catalog_drops", rows)

        return build

    def test_parses_valid_lines_into_typed_columns(self, drops):
        long_name = 'x""' * 30_000
        lines = [
            "header",
            ' 7 ,"Pot, 12""", toys ,+1.50,1.005,270.0',
            '8,Pot 12",n/a,NaN,,-3',
            " ",
        ]
        expected = [
            (7, 'Pot, 12"', " toys ", 1.5, Decimal("1.01"), 270),
            (8, 'Pot 12"', None, None, None, -3),
            (9, 'x"' * 30_000, None, None, None, None),
        ]
        parsed = parse_deliveries(drops([*lines, f'9,"{long_name}",,,,']))
        assert_rows(parsed.select(*FIELDS), expected)

    def test_quarantines_invalid_lines_with_first_failure_reason(
        self, spark, drops, tmp_path
    ):
        # Each line is intentionally malformed.
        reasons = {
            "1,a,b,1,1": "bad_shape",
            "x,a,b,1,1,1,1": "bad_shape",
            '1,a,b,1,1,"1': "bad_shape",
            '1,a,b,"12,50",1,1': "bad_number",
            ",a,b,1,1,7.5": "bad_number",
            f"{2**63},a,b,1,1,1": "bad_number",
            "1,a,b,1,10000000000,1": "bad_number",
            "None,a,b,1,1,1": "no_sku",
        }
        out = OutputFolder(spark, tmp_path)
        ingest_deliveries(drops(["header", *reasons]), out)
        quarantine = out.read("catalog_quarantine").collect()
        assert {row.line_text: row.reason for row in quarantine} == reasons
        assert out.read("catalog_rows").isEmpty()


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
def test_approx_price_quartiles_have_rank_error_within_one_percent(
    request, spark, shop
):
    data_dir = request.getfixturevalue(shop)
    prices_by_category = dict(
        run_sql(
            data_dir,
            """SELECT category, list(i.unit_price::DOUBLE)
               FROM order_items i JOIN products USING (product_id)
               WHERE i.unit_price IS NOT NULL GROUP BY category""",
        )
    )
    fences = queries.approx_price_fences(spark, data_dir).collect()
    assert {row.category: row.line_count for row in fences} == {
        c: len(p) for c, p in prices_by_category.items()
    }
    for row in fences:
        prices = prices_by_category[row.category]
        for quantile, estimate in ((0.25, row.q1), (0.75, row.q3)):
            assert sum(price < estimate for price in prices) <= (quantile + 0.01) * len(
                prices
            )
            assert sum(price <= estimate for price in prices) >= (
                quantile - 0.01
            ) * len(prices)
        assert row.upper_fence - row.q3 == pytest.approx(1.5 * (row.q3 - row.q1))
        assert row.outlier_lines == sum(
            not row.lower_fence <= p <= row.upper_fence for p in prices
        )
