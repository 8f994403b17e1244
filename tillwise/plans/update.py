"""Incrementally update a saved run from new rows, without reading the raw history.

An update first stages its changes: new rows for the cleaned tables, their partial aggregates, and
the small reports with updated counts. It reads only the saved rows for the affected IDs, orders
and weeks. It then writes a pending marker, appends the staged files to the saved tables without
rewriting existing files, and rebuilds the models and findings from the aggregates. Every step is
idempotent, so after an interruption the next update completes the pending one first.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning import audit, tables
from tillwise.customers.activity import update_weekly_counts
from tillwise.operators.keys import build_key_filter, filter_by_keys, with_membership
from tillwise.operators.reshape import union_all
from tillwise.operators.sizing import small_tasks
from tillwise.operators.skew import lookup
from tillwise.plans import cleaning
from tillwise.plans.cleaning import CLEANING, CUSTOMERS_WITHOUT_CITY, REJECTED_REVIEWS
from tillwise.plans.export import EXPORT_FOLDER, export_tables
from tillwise.plans.manifest import build_manifest
from tillwise.plans.refresh import STAGES, is_finished, mark_unfinished, run_stage
from tillwise.plans.stage import (
    PENDING_ERASURE_MARKER,
    PENDING_UPDATE_MARKER,
    DUPLICATE_LINES_TABLE,
    STATE_PREFIX,
    RunContext,
    Stage,
    sums_table,
)
from tillwise.plans.sums import (
    DEMAND_AGGREGATE,
    LINE_AGGREGATES,
    COUNT_AGGREGATES,
    compute_demand_deltas,
    with_is_new_flag,
    enrich_order_lines,
    tally,
)
from tillwise.reports.standard import (
    payment_mix,
    payment_mix_from_counts,
    return_rate,
    return_rate_from_counts,
)
from tillwise.revenue.sales import drop_null_order_ids
from tillwise.sources import files
from tillwise.sources.schemas import SCHEMAS, conform_to_schema
from tillwise.sources.shop import Shop
from tillwise.sources.store import MissingTableError, OutputFolder, SplitOutput

# Maps each source to its cleaned table and, if any, the table recording rows dropped by cleaning.
_TARGET_TABLES_BY_SOURCE = {
    "shop_orders": ("clean_orders",),
    "order_items": ("clean_order_items", DUPLICATE_LINES_TABLE),
    "reviews": ("clean_reviews", REJECTED_REVIEWS),
    "web_sessions": ("clean_web_sessions",),
}
INCREMENTAL_SOURCE_TABLES = tuple(_TARGET_TABLES_BY_SOURCE)
STAGING_DIR = f"{STATE_PREFIX}update"

# The column summed as each table's control total, used to verify an update.
CONTROL_COLUMNS = {
    "category_revenue": "total_revenue",
    "clean_order_items": "line_amount",
    "clean_reviews": "rating",
    "weekly_active_customers": "active_customers",
    "rfm_segments": "rfm_score",
    "session_conversion": "buyer_sessions",
    "gross_vs_net": "net",
}

_APPEND_TABLES = (
    *chain(*_TARGET_TABLES_BY_SOURCE.values()),
    *map(sums_table, [*LINE_AGGREGATES, DEMAND_AGGREGATE, *COUNT_AGGREGATES]),
)
_AFFECTED_LINES_TABLE = "touched_lines"
_COUNT_BASED_REPORTS = (
    "category_return_rate",
    "payment_mix_by_country",
    "weekly_active_customers",
)
_SUM_BASED_REPORTS = ("category_revenue", "top_customers", "category_month_pivot")
_COUNT_BASED_AUDIT_STEPS = ("load", "order_items", "reviews")
_DERIVED_AUDIT_STEPS = ("crosscheck", "pivot", "weekly")


def update_run(
    spark: SparkSession, out: str, batch: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply a `batch` of raw rows from any `INCREMENTAL_SOURCE_TABLES` to the run saved in `out`.

    Rows already loaded are matched by ID and skipped, so batches may overlap. Duplicate sessions
    are kept up to the highest count seen in a single batch. Returns the `stage`, `output`,
    `row_count` and `control_total` of all tables.
    """
    if unsupported := batch.keys() - set(INCREMENTAL_SOURCE_TABLES):
        raise ValueError(
            f"Only a full run can take in {', '.join(sorted(unsupported))}"
        )
    saved = finish_pending_update(OutputFolder(spark, out))
    if saved.read_text(PENDING_ERASURE_MARKER):
        raise ValueError(
            f"An erasure in {out} has stopped; run it again before any update"
        )
    if not (is_finished(saved, CLEANING) and all(map(saved.has, _APPEND_TABLES))):
        raise MissingTableError(f"There is no finished run to update in {out}")
    with small_tasks(saved.read("clean_order_items")):
        new_rows = OutputFolder(spark).save_all(
            {
                name: partial(_filter_new_rows, saved, name, batch.get(name))
                for name in INCREMENTAL_SOURCE_TABLES
            }
        )
        is_complete = all(is_finished(saved, stage) for stage in STAGES)
        if not (is_complete and all(df.isEmpty() for df in new_rows.values())):
            _stage_update(new_rows, saved)
            saved.save_text(PENDING_UPDATE_MARKER, "pending\n")
            saved = finish_pending_update(saved)
    return _build_run_manifest(saved)


def finish_pending_update(out: OutputFolder) -> OutputFolder:
    """Apply the pending staged update, if any, and return the resulting run."""
    if not out.read_text(PENDING_UPDATE_MARKER):
        return out
    staging = OutputFolder(out.spark, out.path(STAGING_DIR))
    updated = OutputFolder(out.spark, out.root)
    mark_unfinished(out, CLEANING)
    for name in _APPEND_TABLES:
        files.hand_over_parts(out.spark, staging.path(name), out.path(name))
    ctx = RunContext(updated, Shop(out.spark, out.root))
    ctx.raw.substitute("customers", _restore_null_cities(updated))
    ctx.fresh.update(_APPEND_TABLES)
    for stage in (_build_derived_cleaning_stage(staging), *STAGES[1:]):
        run_stage(ctx, stage)
    export_tables(updated, files.list_children(out.spark, out.path(EXPORT_FOLDER)))
    out.save_text(PENDING_UPDATE_MARKER, "")
    return updated


def _filter_new_rows(
    saved: OutputFolder, name: str, arrived: DataFrame | None
) -> DataFrame:
    target_dfs = [saved.read(table) for table in _TARGET_TABLES_BY_SOURCE[name]]
    if arrived is None:
        return target_dfs[0].limit(0)
    arrived = conform_to_schema(arrived, SCHEMAS[name], f"Table {name}")
    ids = arrived.select(arrived.columns[0])
    if name == "web_sessions":
        # A session may be reported twice with the same ID, and both copies are kept.
        return arrived.to(target_dfs[0].schema).exceptAll(
            filter_by_keys(target_dfs[0], ids)
        )
    existing_ids = filter_by_keys(
        union_all(df.select(*ids.columns) for df in target_dfs), ids
    )
    return arrived.join(existing_ids, ids.columns, "left_anti")


def _stage_update(new_rows: Mapping[str, DataFrame], saved: OutputFolder) -> None:
    staging = OutputFolder(saved.spark, saved.path(STAGING_DIR))
    orders = new_rows["shop_orders"]
    items = new_rows["order_items"]
    reviews = new_rows["reviews"]
    affected_order_ids = (
        drop_null_order_ids(items).select("order_id").union(orders.select("order_id"))
    )
    filter_affected = build_key_filter(affected_order_ids)
    customers = saved.read("clean_customers")
    products = saved.read("clean_products")

    def read_affected_rows(name: str) -> DataFrame:
        existing = with_is_new_flag(filter_affected(saved.read(name)), False)
        staged = with_is_new_flag(staging.read(name))
        return staged.unionByName(existing, allowMissingColumns=True)

    def union_with_saved(name: str, counts: DataFrame) -> DataFrame:
        return saved.read(name).unionByName(counts)

    def merge_audit_counts() -> DataFrame:
        cleaned = {"clean_order_items": staging.read("clean_order_items")}
        return (
            union_with_saved(
                "cleaning_audit",
                audit.cleaning_audit(new_rows, cleaned, _COUNT_BASED_AUDIT_STEPS),
            )
            .filter(~F.col("step").isin(*_DERIVED_AUDIT_STEPS))
            .groupBy("step", "metric")
            .agg(F.sum("value").alias("value"))
        )

    def enrich_affected_lines() -> DataFrame:
        inputs = map(
            read_affected_rows,
            ("clean_order_items", DUPLICATE_LINES_TABLE, "clean_orders"),
        )
        return enrich_order_lines(*inputs, products)

    def aggregate_lines(name: str) -> DataFrame:
        return LINE_AGGREGATES[name](staging.read(_AFFECTED_LINES_TABLE))

    daily_table = sums_table("by_product_and_day")
    staging.save_all(
        {
            "clean_order_items": lambda: _flag_duplicate_lines(
                items, saved, filter_affected
            ),
            "clean_orders": lambda: orders,
            "clean_reviews": lambda: tables.clean_reviews(reviews),
            "clean_web_sessions": lambda: new_rows["web_sessions"],
            REJECTED_REVIEWS: lambda: cleaning.rejected_reviews(reviews),
            "category_return_rate": lambda: return_rate_from_counts(
                union_with_saved("category_return_rate", return_rate(items, products))
            ),
            "payment_mix_by_country": lambda: payment_mix_from_counts(
                union_with_saved(
                    "payment_mix_by_country", payment_mix(orders, customers)
                )
            ),
            "weekly_active_customers": lambda: update_weekly_counts(
                saved.read("weekly_active_customers"),
                saved.read("clean_orders"),
                orders,
            ),
            "cleaning_audit": merge_audit_counts,
            **{
                sums_table(name): partial(tally, name, staging.read)
                for name in COUNT_AGGREGATES
            },
            _AFFECTED_LINES_TABLE: enrich_affected_lines,
            **{
                sums_table(name): partial(aggregate_lines, name)
                for name in LINE_AGGREGATES
            },
            sums_table(DEMAND_AGGREGATE): lambda: compute_demand_deltas(
                staging.read(daily_table), saved.read(daily_table)
            ),
        }
    )


def _flag_duplicate_lines(
    items: DataFrame,
    saved: OutputFolder,
    filter_affected: Callable[[DataFrame], DataFrame],
) -> SplitOutput:
    """Flag new lines that duplicate an earlier line in the batch or an already saved line."""
    existing = saved.read("clean_order_items")
    dedup_result = cleaning.clean_and_deduplicate_lines(items)
    candidates = filter_affected(existing).unionByName(
        existing.filter(F.isnull("order_id"))
    )
    candidates = candidates.select(*tables.LINE_DEDUP_KEYS, F.lit(True).alias("_saved"))
    joined = lookup(dedup_result.rows, candidates, tables.LINE_DEDUP_KEYS, "left")
    is_duplicate = F.col(dedup_result.flag) | F.isnotnull("_saved")
    return dedup_result._replace(
        rows=joined.withColumn(dedup_result.flag, is_duplicate).drop("_saved")
    )


def _restore_null_cities(saved: OutputFolder) -> DataFrame:
    """Return customers with placeholder cities reset to null, as the standard reports expect."""
    customers = saved.read("clean_customers")
    missing_city = saved.read(CUSTOMERS_WITHOUT_CITY)
    flagged = with_membership(customers, missing_city, "customer_id", "_labelled")
    return flagged.withColumn("city", F.when(~F.col("_labelled"), F.col("city")))


def _build_derived_cleaning_stage(staging: OutputFolder) -> Stage:
    def build_updated_audit(ctx: RunContext) -> DataFrame:
        cleaned = {name: ctx.saved(name) for name in audit.AUDITED_TABLES}
        derived = audit.cleaning_audit({}, cleaned, _DERIVED_AUDIT_STEPS)
        return derived.unionByName(staging.read("cleaning_audit"))

    builders = {
        **{
            name: lambda _, name=name: staging.read(name)
            for name in _COUNT_BASED_REPORTS
        },
        **{name: CLEANING.recipes[name] for name in _SUM_BASED_REPORTS},
        "cleaning_audit": build_updated_audit,
    }
    return replace(CLEANING, raw_inputs=(), recipes=builders)


def _build_run_manifest(out: OutputFolder) -> DataFrame:
    stage_by_table = {name: stage.name for stage in STAGES for name in stage.outputs}
    output = F.col("output")
    return build_manifest(
        {name: out.read(name) for name in stage_by_table}, CONTROL_COLUMNS
    ).select(
        F.map_from_arrays(
            F.lit(list(stage_by_table)), F.lit(list(stage_by_table.values()))
        )[output].alias("stage"),
        "output",
        "row_count",
        F.when(output.isin(*CONTROL_COLUMNS), F.col("control_total")).alias(
            "control_total"
        ),
    )
