"""Data quality checks and audit metrics for the cleaning steps."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.cleaning.catalog import catalog_reconciliation
from tillwise.cleaning.legacy import flag_invalid_records
from tillwise.functions.money import (
    as_double,
    is_return,
    is_sale,
    line_amount,
    safe_divide,
    rounded_ratio,
    total,
)
from tillwise.functions.ratings import has_valid_rating
from tillwise.operators.keys import count_orphans
from tillwise.operators.quantiles import iqr_fences
from tillwise.operators.reshape import unpivot_metrics, union_all
from tillwise.reports.standard import return_rate
from tillwise.sources.schemas import OPERATIONAL_TABLES, quoted
from tillwise.sources.store import OutputFolder, write_table

Tables = Mapping[str, DataFrame]

# Foreign keys as (child table, column, parent table).
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("reviews", "product_id", "products"),
    ("reviews", "customer_id", "customers"),
    ("web_sessions", "customer_id", "customers"),
)

AUDITED_TABLES = (
    "clean_order_items",
    "clean_legacy_customers",
    "category_return_rate",
    "category_month_pivot",
    "weekly_active_customers",
)

# Audit steps in execution order, mapped to the policy text written to the log.
STEP_POLICIES = {
    "load": "Rows read from each operational table.",
    "order_items": "A line posted again is removed. Returns are flagged and stay.",
    "crosscheck": "The return rate before and after removing repeats should hardly differ.",
    "reviews": "A rating outside 1 to 5 is dropped, not clamped. Missing text is flagged.",
    "products": "List prices outside the interquartile fences are flagged and stay.",
    "customers": "A missing city or gender gets a label. A missing age is flagged, not guessed.",
    "legacy": "Blank and test rows go. The latest entry per email, then per name and city, stays.",
    "catalog": "SKUs without a product are listed apart and not added to the range.",
    "pivot": "Size of the grid of revenue by category and month.",
    "weekly": "Length and range of the series of active customers.",
}


def profile_columns(tables: Tables) -> DataFrame:
    """Return each column's position, row count and null count, scanning each table once."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(column.lower()).alias("column_name"),
                F.lit(position).alias("column_no"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(quoted(column))).alias("null_count"),
            )
            for position, column in enumerate(table.columns, start=1)
        ]
        return table.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(profile_table(name, table) for name, table in tables.items())


def orphan_key_check(tables: Tables) -> DataFrame:
    """For each foreign key, count the orphan rows that an inner join would silently drop."""
    return union_all(
        count_orphans(tables[child], tables[parent], key).select(
            F.lit(child).alias("child_table"), F.lit(key).alias("child_column"), "*"
        )
        for child, key, parent in FOREIGN_KEYS
    )


def return_rate_crosscheck(
    raw_items: DataFrame, clean_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row comparing the overall return rates of the raw report and cleaned lines."""
    return _compare_return_rates(return_rate(raw_items, products), clean_items)


def _compare_return_rates(report: DataFrame, clean_items: DataFrame) -> DataFrame:
    raw = report.select(
        F.col("total_line_items").alias("raw_lines"),
        F.col("return_line_items").alias("raw_returns"),
    )
    clean = clean_items.agg(
        F.count("*").alias("clean_lines"),
        F.count_if(is_return()).alias("clean_returns"),
    )

    def build_aggs(prefix: str) -> list[Column]:
        lines_col = f"{prefix}_lines"
        returns_col = f"{prefix}_returns"
        rate = safe_divide(total(returns_col), total(lines_col)).alias(
            f"{prefix}_return_rate"
        )
        return [
            total(lines_col).alias(lines_col),
            total(returns_col).alias(returns_col),
            rate,
        ]

    return raw.unionByName(clean, allowMissingColumns=True).agg(
        *build_aggs("raw"), *build_aggs("clean")
    )


def unmatched_returns(clean_items: DataFrame) -> DataFrame:
    """Find order-product pairs with more units returned than sold, which understate net revenue."""
    units = F.col("quantity").cast("bigint")
    return (
        clean_items.dropna(subset=["order_id", "product_id"])
        .groupBy("order_id", "product_id")
        .agg(
            total(units, is_sale()).alias("units_sold"),
            total(-units, is_return()).alias("units_returned"),
            as_double(total(-line_amount(), is_return())).alias("refunded"),
        )
        .filter(F.col("units_returned") > F.col("units_sold"))
    )


def cleaning_audit(
    raw: Tables, cleaned: Tables, steps: Iterable[str] = STEP_POLICIES
) -> DataFrame:
    """Return the audit metrics for each cleaning step as (step, metric, value) rows.

    `raw` holds the source tables by name, and `cleaned` holds the `AUDITED_TABLES`. Only the tables
    used by the selected `steps` are required.
    """
    clean_items = cleaned.get("clean_order_items")
    builders = {
        "load": lambda: union_all(
            _aggregate_metrics(raw[n], **{n: F.count("*")})
            for n in OPERATIONAL_TABLES
            if n in raw
        ),
        "order_items": lambda: _line_metrics(raw["order_items"], clean_items),
        "crosscheck": lambda: _crosscheck_metrics(
            cleaned["category_return_rate"], clean_items
        ),
        "reviews": lambda: _review_metrics(raw["reviews"]),
        "products": lambda: _price_metrics(raw["products"]),
        "customers": lambda: _aggregate_metrics(
            raw["customers"],
            **{
                f"{name}_missing": F.count_if(F.isnull(name))
                for name in ("city", "age", "gender")
            },
        ),
        "legacy": lambda: _legacy_metrics(
            raw["legacy_customers"], cleaned["clean_legacy_customers"]
        ),
        "catalog": lambda: unpivot_metrics(
            catalog_reconciliation(raw["products"], raw["supplier_catalog"])
        ),
        "pivot": lambda: _pivot_metrics(cleaned["category_month_pivot"]),
        "weekly": lambda: _aggregate_metrics(
            cleaned["weekly_active_customers"],
            weeks=F.count("*"),
            min_active=F.min("active_customers"),
            max_active=F.max("active_customers"),
        ),
    }
    return union_all(
        builders[step]().select(F.lit(step).alias("step"), "*") for step in steps
    )


def _crosscheck_metrics(report: DataFrame, clean_items: DataFrame) -> DataFrame:
    return unpivot_metrics(
        _compare_return_rates(report, clean_items).select(
            "raw_return_rate", "clean_return_rate"
        )
    )


def _price_metrics(products: DataFrame) -> DataFrame:
    fences = iqr_fences(products, "unit_price")
    bounds = {name: F.lit(bound) for name, bound in fences._asdict().items()}
    return _aggregate_metrics(
        products, **bounds, outliers=F.count_if(fences.exclude(products, "unit_price"))
    )


def _pivot_metrics(pivot_df: DataFrame) -> DataFrame:
    return _aggregate_metrics(
        pivot_df, categories=F.count("*"), months=F.lit(len(pivot_df.columns) - 1)
    )


def _aggregate_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
    return unpivot_metrics(
        df.agg(*(value.alias(name) for name, value in metrics.items()))
    )


def _line_metrics(raw_items: DataFrame, clean_items: DataFrame) -> DataFrame:
    counts = clean_items.agg(
        F.count("*").alias("kept"), F.count_if(is_return()).alias("returns")
    )
    duplicate_count = raw_items.agg(F.count("*")).scalar() - F.col("kept")
    return unpivot_metrics(
        counts.select(duplicate_count.alias("duplicates_removed"), "returns")
    )


def _review_metrics(reviews: DataFrame) -> DataFrame:
    is_valid = has_valid_rating()
    totals = _aggregate_metrics(
        reviews,
        dropped=F.count_if(~is_valid),
        missing_text=F.count_if(is_valid & F.isnull("review_text")),
    )
    invalid_rating_counts = (
        reviews.filter(F.col("rating").isNotNull() & ~is_valid)
        .groupBy(F.format_string("rating=%d", "rating").alias("metric"))
        .agg(F.count("*").cast("double").alias("value"))
    )
    return totals.unionByName(invalid_rating_counts)


def _legacy_metrics(legacy: DataFrame, clean_customers: DataFrame) -> DataFrame:
    is_valid = F.col("outcome").isNull()
    email = F.when(is_valid, F.col("email"))
    counts = flag_invalid_records(
        legacy, rescue_dates="date_rescued" in clean_customers.columns
    ).agg(
        *(
            F.count_if(F.col("outcome") == name).alias(name)
            for name in ("blank", "junk")
        ),
        F.count_if(is_valid).alias("real"),
        (F.count(email) - F.count_distinct(email)).alias("email_duplicate"),
        F.count_if(is_valid & F.isnull("email")).alias("email_missing"),
        F.count_if(is_valid & F.isnull("signup_date")).alias("date_missing"),
    )
    return unpivot_metrics(
        counts.withColumn("kept", clean_customers.agg(F.count("*")).scalar())
        .withColumn("name_city_duplicate", F.expr("real - email_duplicate - kept"))
        .drop("real")
    )


def compute_audit_shares(audit: DataFrame) -> DataFrame:
    """Express four audit counts as a `share` of their `base_rows` and as a formatted percentage."""

    def get_metric(step: str, metric: str) -> Column:
        return F.expr(
            f"bigint(max(if(step = '{step}' AND metric = '{metric}', value, NULL)))"
        )

    def build_share(
        step: str, metric: str, base_rows: Column, digits: int = 2
    ) -> Column:
        affected_rows = get_metric(step, metric)
        percent = rounded_ratio(100 * affected_rows, base_rows, digits).cast(
            f"decimal(5,{digits})"
        )
        return F.struct(
            F.lit(step).alias("step"),
            F.lit(metric).alias("metric"),
            affected_rows.alias("affected_rows"),
            base_rows.alias("base_rows"),
            safe_divide(affected_rows, base_rows).alias("share"),
            F.concat(percent, F.lit("%")).alias("share_text"),
        )

    item_count = get_metric("load", "order_items")
    review_count = get_metric("load", "reviews")
    shares = F.array(
        build_share("order_items", "duplicates_removed", item_count),
        build_share(
            "order_items",
            "returns",
            item_count - get_metric("order_items", "duplicates_removed"),
        ),
        build_share(
            "reviews",
            "missing_text",
            review_count - get_metric("reviews", "dropped"),
            digits=1,
        ),
        build_share("products", "outliers", get_metric("load", "products")),
    )
    return audit.agg(shares.alias("shares")).select(F.inline("shares"))


def format_cleaning_log(audit: DataFrame) -> DataFrame:
    """Format the audit as ordered log lines: each step's policy followed by its metrics."""
    step = F.col("step")
    step_position = F.array_position(F.lit(list(STEP_POLICIES)), step).cast("int")
    policy = F.element_at(F.lit(list(STEP_POLICIES.values())), step_position)
    value = F.coalesce(F.expr("format_number(value, '0.####')"), F.lit("undefined"))
    headings = audit.select("step").distinct().withColumn("text", policy)
    share_suffix = F.concat(
        F.lit(" ("), "share_text", F.lit(" of "), "base_rows", F.lit(")")
    )
    metric_lines = audit.join(
        compute_audit_shares(audit), ["step", "metric"], "left"
    ).select(
        "step",
        "metric",
        F.concat_ws("", "metric", F.lit(": "), value, share_suffix).alias("text"),
    )
    return (
        headings.unionByName(metric_lines, allowMissingColumns=True)
        .orderBy(step_position, "metric")
        .select(F.format_string("[%s] %s", step, "text").alias("value"))
    )


def write_log(audit: DataFrame, out: OutputFolder, name: str = "cleaning_log") -> None:
    # The audit has only a few dozen rows, so coalesce to one partition to avoid a shuffle.
    write_table(format_cleaning_log(audit.coalesce(1)), out.path(name), "text")
