"""Tests that task count, not task size, scales with input and that shuffle volume is minimal."""

import re
import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows, read_parquet_rows
from tests.test_plans import NO_BROADCAST_CONF, get_physical_plan, extract_shuffle_keys
from tillwise import plain_sql
from tillwise.operators import sizing
from tillwise.operators.skew import salted_join
from tillwise.plans import sums
from tillwise.plans.comparison import diff_rows
from tillwise.plans.refresh import run_pipeline
from tillwise.plans.stage import RunContext
from tillwise.registry import QUERIES
from tillwise.revenue import margins
from tillwise.reviews import complaints
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Shop
from tillwise.sources.store import OutputFolder

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def outgrow(monkeypatch):
    """Lower the bytes per task so a table needs 20 tasks, far above the shuffle partition count."""

    def patch_task_size(df) -> None:
        monkeypatch.setattr(
            sizing, "_HELD_BYTES_PER_TASK", sizing.input_bytes(df) // 20
        )

    return patch_task_size


def test_small_tasks_preserves_session_config_and_resets_overrides(
    spark, configured, outgrow
):
    outgrow(df := spark.range(1_000))
    with configured({ADVISORY_PARTITION_SIZE_KEY: "1g"}):
        with sizing.small_tasks(df):
            assert [
                *map(
                    spark.conf.get,
                    [ADVISORY_PARTITION_SIZE_KEY, INITIAL_PARTITION_NUM_KEY],
                )
            ] == ["1g", "20"]
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "1g"
    assert spark.conf.get(INITIAL_PARTITION_NUM_KEY, None) is None


def test_diff_rows_shuffles_only_changed_ranges(
    spark, frame, configured, shuffled_rows
):
    unchanged = spark.range(10, 200_000).withColumns(
        {"a": F.col("id"), "b": F.col("id")}
    )
    schema = "id bigint, a bigint, b bigint"
    before = frame(schema, [(-900, 1, None), (-600, 0, 0), (-600, 0, 0), (None, 1, 1)])
    after = frame(schema, [(-900, None, 1), (-300, 0, 0), (None, 1, 2)])
    expected = [
        (-900, "changed"),
        (-600, "removed"),
        (-300, "added"),
        (None, "changed"),
    ]

    def check_diff() -> None:
        diff = diff_rows(unchanged.union(before), unchanged.union(after), ["id"])
        assert_rows(diff.select("id", "change"), expected)

    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert shuffled_rows(check_diff) < 20_000


@pytest.mark.parametrize("name", ["by_category", "by_customer"])
def test_flagged_lines_give_same_aggregates_without_order_id_shuffle(
    spark, awkward_dir, name
):
    shop = Shop(spark, awkward_dir)
    aggregate = sums.LINE_AGGREGATES[name]
    items = shop.items.withColumn("is_new", F.expr("order_item_id % 3 > 0"))
    splits = (items.filter(f"order_item_id % 5 {op} 0") for op in ("<>", "="))
    lines = sums.enrich_order_lines(
        *splits, sums.with_is_new_flag(shop.orders, False), shop.products
    )
    aggregated = aggregate(materialize(sums.with_new_order_flags(lines), "lines"))
    assert "order_id" not in str(extract_shuffle_keys(get_physical_plan(aggregated)))
    assert_rows(aggregated, aggregate(lines).collect())


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("table_rows", [500, 20_000])
def test_salted_join_derives_partition_count_from_larger_side(
    spark, configured, outgrow, how, table_rows
):
    skewed_key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key")
    left = spark.range(12_000, numPartitions=4).select(skewed_key, "id")
    right = spark.range(table_rows).selectExpr("id div 2 AS key", "id AS value")
    outgrow(max(left, right, key=sizing.input_bytes))
    with configured(NO_BROADCAST_CONF):
        joined = salted_join(left, right, "key", how)
        assert re.findall(
            r"hashpartitioning\(key, _salt, (\d+)\)", get_physical_plan(joined)
        ) == ["20", "20"]
        assert_rows(joined, left.join(right, "key", how).collect())


def test_rollup_scales_partition_count_of_every_join_with_input_size(
    spark, configured, awkward_dir, outgrow
):
    shop = Shop(spark, awkward_dir)
    outgrow(min(shop.items, shop.orders, key=sizing.input_bytes))
    with configured(NO_BROADCAST_CONF):
        result = QUERIES["margin_rollup"](spark, awkward_dir)
        shuffle_pattern = r"hashpartitioning\((?:order|product|customer)_id,.*? (\d+)\)"
        partition_counts = re.findall(shuffle_pattern, get_physical_plan(result))
        assert min(map(int, partition_counts)) >= 20 and len(partition_counts) == 6
        assert_matches_sql(result, awkward_dir, plain_sql.statement("margin_rollup"))


def test_rollup_sorts_lines_once_without_aggregating_by_order_or_customer(
    spark, configured, awkward_dir
):
    with configured(NO_BROADCAST_CONF):
        plan = get_physical_plan(QUERIES["margin_rollup"](spark, awkward_dir))
    assert not re.search(r"Aggregate\(keys?=\[[^]]*(order|customer)_id", plan)
    line_sort_keys, order_sort_keys = re.findall(r"Sort \[(order_id.*?)\]", plan)
    assert (
        "discount" in line_sort_keys and order_sort_keys == "order_id ASC NULLS FIRST"
    )


def test_rollup_preaggregates_skewed_orders_before_window(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(margins, "can_cluster_by_order", lambda items: False)
    result = QUERIES["margin_rollup"](spark, awkward_dir)
    assert "order_id, category" in extract_shuffle_keys(
        get_physical_plan(result).partition("Window")[2]
    )
    assert_matches_sql(result, awkward_dir, plain_sql.statement("margin_rollup"))


def test_full_and_incremental_refresh_use_small_partitions(
    spark, awkward_dir, monkeypatch
):
    advisory_sizes = set()
    original_save = OutputFolder.save

    def spy_save(*args):
        advisory_sizes.add(spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None))
        return original_save(*args)

    monkeypatch.setattr(OutputFolder, "save", spy_save)
    QUERIES["incremental_refresh"](spark, awkward_dir)
    assert advisory_sizes == {str(16 * 1024**2)}


def test_resume_reuses_saved_aggregates(spark, awkward_run, tmp_path, monkeypatch):
    folder = shutil.copytree(awkward_run, tmp_path / "run")
    OutputFolder(spark, folder).save_text("_stages/modeling", "unfinished\n")
    monkeypatch.delattr(RunContext, "lines")
    run_pipeline(spark, None, folder, resume=True)
    for name in (
        "rfm_segments",
        "recommend_items",
        "category_margin",
        "session_conversion",
    ):
        assert_rows(
            read_parquet_rows(folder / name), read_parquet_rows(awkward_run / name)
        )


def test_pipeline_output_is_unchanged_with_auto_broadcast_disabled(
    spark, configured, awkward_dir, awkward_run, tmp_path
):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        QUERIES["resume_after_stop"](spark, awkward_dir, tmp_path)
    for name in (
        "category_revenue",
        "top_customers",
        "rfm_segments",
        "category_margin",
    ):
        assert_rows(
            read_parquet_rows(tmp_path / name), read_parquet_rows(awkward_run / name)
        )


def test_rare_phrases_are_never_shuffled(frame, shuffled_rows, monkeypatch):
    def generate_unique_text(review_id: int) -> str:
        # Generate 30 synthetic words that appear in no other review.
        digit_map = str.maketrans("0123456789", "abcdefghij")
        return " ".join(
            str(100 * review_id + n).translate(digit_map) for n in range(30)
        )

    monkeypatch.setattr(complaints, "_REVIEWS_PER_LANE", 10)
    rows = [
        (max(n // 10, 2), 1, f"{generate_unique_text(n)}. Too small")
        for n in range(500)
    ]
    reviews = frame("product_id bigint, rating int, review_text string", rows)
    expected = [(p, 1, "too small", 30 if p == 2 else 10, 0, 1.0) for p in range(2, 50)]
    num_shuffled = shuffled_rows(
        lambda: assert_rows(complaints.complaint_phrases(reviews), expected)
    )
    assert num_shuffled < 10 * len(rows)
