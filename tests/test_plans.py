"""Test physical plan properties that matter when tables are too large to broadcast."""

import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_rows
from tests.shops import write_shop
from tillwise.cleaning.tables import flag_duplicate_lines
from tillwise.plans.refresh import run_pipeline
from tillwise.plans.stage import DUPLICATE_LINES_TABLE
from tillwise.registry import QUERIES
from tillwise.sources.shop import Shop
from tillwise.sources.store import OutputFolder

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}
SALTED_QUERIES = [
    "category_revenue",
    "cost_change_impact",
    "customer_profile",
    "margin_rollup",
]


def get_physical_plan(df) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture
def plan(spark, configured, sample_dir):
    def explain(name: str, data_dir: str = sample_dir) -> str:
        with configured(NO_BROADCAST_CONF):
            return get_physical_plan(QUERIES[name](spark, data_dir))

    return explain


@pytest.fixture
def skewed_dir(tmp_path):
    """Return a factory for datasets where a third of the order lines have the given order ID."""

    def write_dataset(hot_key: int | None) -> str:
        lines = [
            (n, n if n % 3 else hot_key, 1, 1, Decimal(1), Decimal(0))
            for n in range(30_000)
        ]
        return write_shop(tmp_path, {"order_items": lines})

    return write_dataset


def extract_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)


@pytest.mark.parametrize(
    "name",
    ["gross_vs_net", "monthly_revenue_series", "reorder_points", "margin_rollup"],
)
def test_line_deduplication_and_orders_join_share_one_shuffle(plan, name):
    order_id_shuffles = [
        keys for keys in extract_shuffle_keys(plan(name)) if "order_id" in keys
    ]
    assert order_id_shuffles == ["order_id", "order_id"]


def test_scans_prune_columns_and_push_down_filters(plan):
    plan_text = plan("monthly_revenue_series")
    assert re.findall(r"FileScan parquet \[(.*?)\]", plan_text) == [
        "order_id,product_id,quantity,unit_price,discount",
        "order_id,order_date",
    ]
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(quantity,0\)", plan_text)


def test_date_range_filter_is_pushed_down(plan):
    assert "GreaterThanOrEqual(order_date,2024-04-01" in plan("active_every_quarter")


def test_lines_are_aggregated_by_product_before_products_join(plan):
    join_subtree = plan("category_return_rate").partition("SortMergeJoin")[2]
    assert "HashAggregate(keys=[product_id]" in join_subtree


@pytest.mark.parametrize("name", SALTED_QUERIES)
def test_line_level_products_join_is_salted(plan, name):
    plan_text = plan(name)
    assert extract_shuffle_keys(plan_text).count("product_id, _salt") == 2
    assert not re.search(r"FileScan parquet \[[^]]*\bname\b", plan_text)


def test_hot_order_is_partially_aggregated_before_shuffle(plan, skewed_dir):
    plan_text = plan("clean_order_items", skewed_dir(0))
    assert extract_shuffle_keys(plan_text) == [
        "order_id, product_id, quantity, unit_price, discount"
    ]
    assert "partial_min(order_item_id)" in plan_text


@pytest.mark.parametrize(
    "name", ["gross_vs_net", "reorder_points", "margin_rollup", "revenue_bridge"]
)
def test_hot_null_order_id_adds_no_extra_shuffle(plan, configured, skewed_dir, name):
    with configured({"spark.sql.shuffle.partitions": "20000"}):
        plan_text = plan(name, skewed_dir(None))
    assert [keys for keys in extract_shuffle_keys(plan_text) if "order_id" in keys] == [
        "order_id",
        "order_id",
    ]


def test_only_hot_order_lines_bypass_shared_shuffle(plan, skewed_dir):
    scans = re.findall(
        r"PushedFilters: \[(.*?)\]", plan("reorder_points", skewed_dir(0))
    )
    assert sum("Not(EqualTo(order_id,0))" in scan for scan in scans) == 2
    assert (
        sum(bool(re.search(r"(?<!Not\()EqualTo\(order_id,0\)", scan)) for scan in scans)
        == 2
    )


def test_lines_are_aggregated_by_product_and_month_before_products_join(plan):
    assert "product_id" in extract_shuffle_keys(plan("forecast_backtest"))
    assert "HashAggregate(keys=[product_id, " in plan("forecast_backtest")


def test_clean_and_duplicate_lines_share_one_shuffle(
    spark, configured, sample_dir, tmp_path, monkeypatch
):
    plans = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer: DataFrameWriter, df) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    with configured(NO_BROADCAST_CONF):
        run_pipeline(spark, sample_dir, tmp_path, stop_after="clean_order_items")
    (write_plan,) = plans
    assert (
        extract_shuffle_keys(write_plan) == ["order_id"]
        and write_plan.count("FileScan") == 1
    )
    clean_df, duplicates_df = map(
        OutputFolder(spark, tmp_path).read, ["clean_order_items", DUPLICATE_LINES_TABLE]
    )
    raw_df = Shop(spark, sample_dir).items
    assert_rows(clean_df.union(duplicates_df).select(*raw_df.columns), raw_df.collect())
    assert_rows(clean_df, QUERIES["clean_order_items"](spark, sample_dir).collect())


@pytest.mark.parametrize("hot", [0, None])
def test_hot_order_duplicates_are_flagged_by_aggregation(spark, skewed_dir, hot):
    flagged_df = flag_duplicate_lines(Shop(spark, skewed_dir(hot)).items, "again")
    assert "partial_min(order_item_id)" in get_physical_plan(flagged_df)
    expected = [(n, n > 0 and n % 3 == 0) for n in range(30_000)]
    assert_rows(flagged_df.select("order_item_id", "again"), expected)


def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, configured, tmp_path
):
    def save_and_get_codecs(name: str) -> set[str]:
        OutputFolder(spark, tmp_path).save(name, spark.range(10, numPartitions=1))
        footers = map(pq.read_metadata, (tmp_path / name).glob("*.parquet"))
        return {footer.row_group(0).column(0).compression for footer in footers}

    assert save_and_get_codecs("usual") == {"ZSTD"}
    with configured({"spark.sql.parquet.compression.codec": "snappy"}):
        assert save_and_get_codecs("named") == {"SNAPPY"}
