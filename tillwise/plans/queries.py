"""End-to-end jobs that read a directory of raw tables and write to `out_dir` or a scratch folder.

The last three backfill a stored table. Rerunning one into the same folder completes any missing
loads without duplicating data. Use `tillwise.plans.loads` for data that arrives later.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.legacy import clean_legacy_customers
from tillwise.cleaning.tables import LINE_DEDUP_KEYS
from tillwise.functions.dates import start_of_day
from tillwise.operators.arrival import split_at, split_at_share
from tillwise.plans import loads
from tillwise.plans.comparison import compare_saved_runs
from tillwise.plans.erasure import erase_dormant
from tillwise.plans.export import build_export_manifest
from tillwise.plans.insights import INSIGHTS
from tillwise.plans.manifest import build_manifest
from tillwise.plans.modeling import CONTROL_COLUMNS, MODELING
from tillwise.plans.refresh import STAGES, run_pipeline, run_stage, save_missing_inputs
from tillwise.plans.release import ReleaseManager
from tillwise.plans.report_pack import save_report_pack
from tillwise.plans.stage import RunContext, Stage
from tillwise.plans.update import INCREMENTAL_SOURCE_TABLES, update_run
from tillwise.sources.partitions import read_partitioned_table
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Shop
from tillwise.sources.store import OutputFolder

LOAD_DATES = (date(2024, 1, 1), date(2024, 7, 1), date(2024, 12, 1))
DORMANT_SINCE = date(2023, 1, 1)


def full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run cleaning, modeling and insights, and list every saved table with its row count."""
    return run_pipeline(spark, data_dir, out_dir).drop("action")


def cleaning_stage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the cleaned tables, four raw reports and the audit, and list their row counts."""
    return run_pipeline(spark, data_dir, out_dir, ["cleaning"]).select(
        "output", "row_count"
    )


def _run_single_stage(
    spark: SparkSession, data_dir: str, out_dir: str | None, stage: Stage
) -> RunContext:
    run = RunContext(OutputFolder(spark, out_dir), Shop(spark, data_dir))
    save_missing_inputs(run, stage)
    run_stage(run, stage)
    return run


def modeling_stage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build any missing inputs, save the four model tables and return their manifest."""
    run = _run_single_stage(spark, data_dir, out_dir, MODELING)
    return build_manifest(
        {name: run.saved(name) for name in MODELING.outputs}, CONTROL_COLUMNS
    )


def insights_stage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build any missing inputs, save the insight tables and return the findings."""
    return _run_single_stage(spark, data_dir, out_dir, INSIGHTS).saved("findings")


def resume_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate recovery: stop a refresh after `rfm_segments`, then resume it without raw tables.

    Returns each stage's action on resume (`kept` or `ran`), table count and row count.
    """
    run_dir = OutputFolder(spark, out_dir).root
    run_pipeline(spark, data_dir, run_dir, stop_after="rfm_segments")
    return (
        run_pipeline(spark, None, run_dir, resume=True)
        .groupBy("stage", "action")
        .agg(F.count("*").alias("table_count"), F.sum("row_count").alias("row_count"))
    )


def incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full refresh on 90% of each incremental source, then apply the rest as an update."""
    history, increments = Shop(spark, data_dir), {}
    for name, df in history.tables(INCREMENTAL_SOURCE_TABLES).items():
        initial_df, increments[name] = split_at_share(df, df.columns[0], 0.9)
        history.substitute(name, initial_df)
    return update_run(spark, _run_full_refresh(history, out_dir).root, increments)


def compare_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = LOAD_DATES[-1],
) -> DataFrame:
    """Refresh with and without orders recorded on or after `since`, and summarize the diff."""
    out = OutputFolder(spark, out_dir)
    baseline = Shop(spark, data_dir)
    is_recent = (F.col("recorded_at") >= start_of_day(since)).eqNullSafe(True)
    recent_orders = baseline.orders.filter(is_recent)
    baseline.substitute(
        "order_items", baseline.items.join(recent_orders, "order_id", "left_anti")
    )
    baseline.substitute("shop_orders", baseline.orders.filter(~is_recent))
    old_run = _run_full_refresh(baseline, out.path("earlier"))
    new_run = _run_full_refresh(Shop(spark, data_dir), out.path("later"))
    return compare_saved_runs(
        old_run, new_run, OutputFolder(spark, out.path("comparison"))
    )


def erase_dormant_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DORMANT_SINCE,
) -> DataFrame:
    """Run a full refresh, erase dormant customers' personal data and return the erasure log."""
    return erase_dormant(_run_full_refresh(Shop(spark, data_dir), out_dir), cutoff)


def _run_full_refresh(shop: Shop, out_dir: str | None) -> OutputFolder:
    run = RunContext(OutputFolder(shop.spark, out_dir), shop)
    for stage in STAGES:
        run_stage(run, stage)
    return run.out


def export_processed_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, export 16 tables to CSV and return a manifest of the exports."""
    out = OutputFolder(spark, out_dir)
    run_pipeline(spark, data_dir, out.root, export_csv=True)
    return build_export_manifest(out)


def publish_checked_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an unpublished pipeline run, reconcile it, and publish it if every check passes."""
    releases = ReleaseManager(spark, out_dir)
    run = releases.new_run()
    run_pipeline(spark, data_dir, run.root)
    return releases.publish(Shop(spark, data_dir), run)


def sql_report_pack(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the ten standard reports as CSV, and list their row counts and control totals."""
    return save_report_pack(Shop(spark, data_dir), OutputFolder(spark, out_dir))


def catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the supplier catalog table, then upsert all delivery files in two batches."""
    shop = Shop(spark, data_dir)
    path = OutputFolder(spark, out_dir).path("catalog")
    loads.init_catalog_table(shop.catalog, path)
    # Load order does not matter, so assign whole files to batches by hashing the file name.
    for batch in split_at(shop.drops, F.xxhash64("file_name"), [F.lit(0)]):
        loads.merge_deliveries(batch, path)
    return read_partitioned_table(spark, path)


def legacy_customer_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the customer table from the shop's customers, then upsert legacy customers."""
    shop = Shop(spark, data_dir)
    path = OutputFolder(spark, out_dir).path("people")
    loads.init_customer_table(shop.customers, path)
    loads.merge_legacy_customers(
        materialize(clean_legacy_customers(shop.legacy), "legacy"), path
    )
    return read_partitioned_table(spark, path)


def incremental_category_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_dates: Sequence[date] = LOAD_DATES,
) -> DataFrame:
    """Load monthly category revenue in batches: orders recorded by each date, then the rest."""
    shop = Shop(spark, data_dir)
    path = OutputFolder(spark, out_dir).path("monthly_category_revenue")
    arrival_times = shop.orders.select("order_id", "recorded_at")
    raw_items = shop.items.select(*LINE_DEDUP_KEYS)
    lines = materialize(raw_items.join(arrival_times, "order_id"), "arrivals")
    bounds = [start_of_day(day) for day in load_dates]
    batches = (
        split_at(df, F.col("recorded_at"), bounds) for df in (shop.orders, lines)
    )
    for load_name, orders, items in zip([*map(str, load_dates), "rest"], *batches):
        loads.merge_orders(orders, items, shop.products, path, load_name)
    return read_partitioned_table(spark, path)
