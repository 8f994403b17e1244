"""Row-level diff between two saved runs.

Shows which figures were restated and lets downstream consumers load only the rows that differ.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.lists import is_in_list
from tillwise.operators.reshape import union_all
from tillwise.operators.sizing import is_broadcastable, small_tasks
from tillwise.plans.manifest import build_manifest
from tillwise.plans.refresh import check_all_stages_finished
from tillwise.sources.schemas import quoted
from tillwise.sources.store import OutputFolder

DIFFERENCES = "differences/"
SUMMARY = "summary"
UNMATCHED_COLUMNS = "unmatched_columns"

# Primary key columns of each saved table. A table with no key columns has a single row.
KEYS = {
    "category_revenue": ["category"],
    "top_customers": ["customer_id"],
    "category_return_rate": ["category"],
    "payment_mix_by_country": ["country", "payment_method"],
    "clean_customers": ["customer_id"],
    "clean_products": ["product_id"],
    "clean_orders": ["order_id"],
    "clean_order_items": ["order_item_id"],
    "clean_reviews": ["review_id"],
    "clean_web_sessions": ["session_id"],
    "clean_legacy_customers": ["row_id"],
    "supplier_only_skus": ["row_id"],
    "category_month_pivot": ["category"],
    "weekly_active_customers": ["week_end"],
    "cleaning_audit": ["step", "metric"],
    "rfm_segments": ["customer_id"],
    "recommend_items": ["customer_id", "pick"],
    "revenue_trend_fit": [],
    "stockout_risk": ["product_id"],
    "segment_summary": ["segment"],
    "rolling_daily_revenue": ["sale_date"],
    "seasonality_profile": ["calendar_month"],
    "category_margin": ["category"],
    "rating_repeat_correlation": [],
    "session_conversion": ["country", "device"],
    "revenue_forecast": ["month_index"],
    "top_stockout_risks": ["risk_rank"],
    "gross_vs_net": [],
    "findings": ["insight", "subject", "metric"],
}
# Changes to estimates, or to tables ranked by them, do not count as restatements.
_ESTIMATED_COLUMNS = ("p_stockout",)
_ESTIMATE_DEPENDENT_TABLES = ("top_stockout_risks", "findings")
_ABSOLUTE_TOLERANCE = 1e-6
_RELATIVE_TOLERANCE = 1e-9
_RANGE_BITS = 12


def diff_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    ignored_cols: Collection[str] = (),
) -> DataFrame:
    """Return `keys`, `change`, `changed_columns` and `old`/`new` structs for each differing row.

    `change` is `added`, `removed` or `changed`. Keys and values are compared null-safely, and a
    column missing from one side is treated as null there. Doubles are compared with a tolerance.
    Duplicate rows count once and are collapsed before the shuffle.
    """
    dtypes = {"old": dict(old_df.dtypes), "new": dict(new_df.dtypes)}
    can_prune = (
        bool(keys)
        and dtypes["old"] == dtypes["new"]
        and dtypes["new"].get(keys[0]) == "bigint"
    )
    is_flat = not any("<" in dtype for dtype in dtypes["new"].values())
    if can_prune and is_flat and not is_broadcastable(new_df):
        old_df, new_df = _prune_identical_ranges(old_df, new_df, keys[0])

    def column_differs(name: str) -> Column:
        old, new = (
            F.col(side)[name] if name in dtypes[side] else F.lit(None)
            for side in dtypes
        )
        if any(side_dtypes.get(name) != "double" for side_dtypes in dtypes.values()):
            return ~old.eqNullSafe(new)
        tolerance = _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * F.greatest(
            F.abs(old), F.abs(new)
        )
        is_close = (F.abs(old - new) <= tolerance) & (tolerance < float("inf"))
        return ~(old.eqNullSafe(new) | is_close.eqNullSafe(True))

    compared_cols = [
        name for name in dtypes["old"] | dtypes["new"] if name not in ignored_cols
    ]
    changed_cols = F.array_compact(
        F.array(*(F.when(column_differs(name), name) for name in compared_cols))
    )
    has_old = F.isnotnull("old")
    has_new = F.isnotnull("new")
    change_type = (
        F.when(has_new & ~has_old, "added")
        .when(has_old & ~has_new, "removed")
        .when(F.size("changed_columns") > 0, "changed")
    )
    return (
        old_df.select(*keys, F.struct("*").alias("old"))
        .unionByName(
            new_df.select(*keys, F.struct("*").alias("new")), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(*(F.first(side, ignorenulls=True).alias(side) for side in dtypes))
        .withColumn("changed_columns", F.when(has_old & has_new, changed_cols))
        .select(*keys, change_type.alias("change"), "changed_columns", "old", "new")
        .dropna(subset="change")
    )


def _prune_identical_ranges(
    old_df: DataFrame, new_df: DataFrame, key: str
) -> list[DataFrame]:
    """Drop the ranges of the integer `key` in which both DataFrames have identical rows.

    Most historical data is unchanged between runs and does not need to be shuffled. Up to about
    4,096 ranges are compared by row count and a 128-bit checksum of all their values.
    """
    signed_df = union_all(
        [old_df.withColumn("_sign", F.lit(-1)), new_df.withColumn("_sign", F.lit(1))]
    )
    min_key, max_key = (
        bound or 0 for bound in signed_df.agg(F.min(key), F.max(key)).first()
    )
    shift = max(0, (max_key - min_key).bit_length() - _RANGE_BITS)
    range_id = F.shiftright(F.coalesce(key, F.lit(min_key)), shift).alias("_range")
    # xxhash64 skips nulls, so hash null flags too. Sum the 32-bit halves to avoid overflow.
    hash_inputs = [
        func(quoted(name)) for name in new_df.columns for func in (F.isnull, F.col)
    ]
    hashes = [F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)]
    hash_halves = [
        F.shiftright(h, bits).bitwiseAND(2**32 - 1) for h in hashes for bits in (0, 32)
    ]
    mismatches = [F.sum(F.col("_sign") * term) != 0 for term in (1, *hash_halves)]
    ranges_df = signed_df.groupBy(range_id).agg(
        F.greatest(*mismatches).alias("differs")
    )
    range_differs = is_in_list(
        "_range", [row[0] for row in ranges_df.filter("differs").collect()]
    )
    return [
        df.select("*", range_id).filter(range_differs).drop("_range")
        for df in (old_df, new_df)
    ]


def compare_saved_runs(
    old_run: OutputFolder, new_run: OutputFolder, out: OutputFolder
) -> DataFrame:
    """Compare all tables of two finished runs without modifying either run.

    Overwrites any previous comparison in `out` with each table's `diff_rows` result under
    `differences/`, the `unmatched_columns` present in only one run, and a `summary` of added,
    removed, changed and unchanged row counts. Returns that summary, excluding estimate-dependent
    tables.
    """
    check_all_stages_finished(old_run)
    check_all_stages_finished(new_run)

    def diff_table(name: str) -> DataFrame:
        return diff_rows(
            old_run.read(name), new_run.read(name), KEYS[name], _ESTIMATED_COLUMNS
        )

    with small_tasks(new_run.read("clean_order_items")):
        out.save_all({DIFFERENCES + name: partial(diff_table, name) for name in KEYS})
    unmatched_cols = [
        (name, column, "later" if column in new_run.read(name).columns else "earlier")
        for name in KEYS
        for column in sorted(
            set(old_run.read(name).columns) ^ set(new_run.read(name).columns)
        )
    ]
    schema = "output string, column string, only_in string"
    out.save(UNMATCHED_COLUMNS, out.spark.createDataFrame(unmatched_cols, schema))
    summary = out.save(SUMMARY, _summarise_differences(new_run, out))
    return summary.filter(~F.col("output").isin(*_ESTIMATE_DEPENDENT_TABLES))


def _summarise_differences(new_run: OutputFolder, out: OutputFolder) -> DataFrame:
    tables = {name: new_run.read(name) for name in KEYS}
    tables["clean_web_sessions"] = (
        tables["clean_web_sessions"].select("session_id").distinct()
    )
    changes = union_all(
        out.read(DIFFERENCES + name).select(F.lit(name).alias("output"), "change")
        for name in KEYS
    )
    counts = {
        kind: F.count_if(F.col("change") == kind)
        for kind in ("added", "removed", "changed")
    }
    counts["same"] = F.sum("row_count") - counts["added"] - counts["changed"]
    return (
        changes.unionByName(build_manifest(tables), allowMissingColumns=True)
        .groupBy("output")
        .agg(*(count.alias(f"{kind}_rows") for kind, count in counts.items()))
    )
