"""Streaming jobs for orders and order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.cleaning.tables import LINE_DEDUP_KEYS, enrich_lines
from tillwise.functions.dates import as_date, week_end
from tillwise.functions.money import as_double, is_return, is_sale, line_amount, total
from tillwise.operators.keys import build_key_range_predicate
from tillwise.revenue.sales import drop_null_order_dates, drop_null_order_ids
from tillwise.sources.partitions import hash_partition, month_partition
from tillwise.streaming.runtime import (
    RESULT_TABLE,
    MicroBatch,
    StreamJob,
    union_with_is_new_flag,
    deduplicate_new_rows,
)

_DAILY_REVENUE_SCHEMA = "order_day date, line_count bigint, return_lines bigint, gross decimal(38,4), net decimal(38,4)"
_RFM_SCHEMA = (
    "customer_id bigint, last_sale timestamp_ntz, frequency bigint, gross decimal(38,4)"
)


def clean_lines_job(items: DataFrame, folder: str) -> StreamJob:
    """Build a job that deduplicates the `items` stream and adds each line's return flag and amount."""
    job = StreamJob(items.sparkSession, folder)
    raw_lines_df = items.select("order_item_id", *LINE_DEDUP_KEYS)

    def clean_new_lines(batch: MicroBatch) -> DataFrame:
        key_filter = build_key_range_predicate(
            batch.rows.select("order_id")
        ) | F.isnull("order_id")
        seen_df = batch.earlier(RESULT_TABLE, batch.rows).filter(key_filter)
        new_lines_df = deduplicate_new_rows(batch.rows, seen_df, LINE_DEDUP_KEYS, F.min)
        return enrich_lines(new_lines_df.sortWithinPartitions("order_id"))

    job.append_batches(
        RESULT_TABLE, raw_lines_df, clean_new_lines, enrich_lines(raw_lines_df).schema
    )
    return job


def daily_revenue_job(items: DataFrame, orders: DataFrame, folder: str) -> StreamJob:
    """Build a job that aggregates revenue by order day. Either input stream may lag the other."""
    job = StreamJob(items.sparkSession, folder)
    order_days_df = drop_null_order_dates(orders).select(
        "order_id", as_date("order_date").alias("order_day")
    )
    schema = StructType.fromDDL(_DAILY_REVENUE_SCHEMA)

    def aggregate_by_day(deltas_df: DataFrame) -> DataFrame:
        return deltas_df.groupBy("order_day").agg(
            *(F.sum(name).alias(name) for name in schema.names[1:])
        )

    def compute_daily_deltas(batch: MicroBatch) -> DataFrame:
        return aggregate_by_day(_compute_order_deltas(batch, order_days_df.columns))

    totals_df = (
        job.append_batches(
            "gains",
            _union_lines_and_orders(items, order_days_df),
            compute_daily_deltas,
            schema,
        )
        .transform(aggregate_by_day)
        .withColumns({name: as_double(name) for name in ("gross", "net")})
    )
    job.upsert(totals_df, ["order_day"], month_partition("order_day"))
    return job


def weekly_activity_job(orders: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains weekly order counts and exact distinct customer counts."""
    job = StreamJob(orders.sparkSession, folder)
    order_weeks_df = drop_null_order_dates(orders).select(
        week_end("order_date").alias("week_end"), "customer_id"
    )

    def count_newly_active(batch: MicroBatch) -> DataFrame:
        active_df = batch.rows.withColumn("day", F.unix_date("week_end"))
        seen_df = batch.earlier("active", active_df).filter(
            build_key_range_predicate(active_df.select("day"))
        )
        new_df = batch.append(
            "active", deduplicate_new_rows(active_df, seen_df, active_df.columns)
        )
        return new_df.groupBy("week_end").agg(F.count("*").alias("customers"))

    schema = StructType.fromDDL("week_end date, customers bigint")
    active_deltas_df = job.append_batches(
        "newcomers", order_weeks_df.dropna(), count_newly_active, schema
    )
    totals_df = (
        order_weeks_df.unionByName(active_deltas_df, allowMissingColumns=True)
        .groupBy("week_end")
        .agg(
            F.count_if(F.isnull("customers")).alias("order_count"),
            total("customers").alias("active_customers"),
        )
    )
    job.upsert(totals_df, ["week_end"], month_partition("week_end"))
    return job


def purchase_history_job(orders: DataFrame, items: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks last sale, frequency and spend per customer. Either stream may lag."""
    job = StreamJob(orders.sparkSession, folder)
    headers_df = orders.select("order_id", "customer_id", "order_date").dropna(
        subset="customer_id"
    )

    def aggregate_by_customer(sales_df: DataFrame) -> DataFrame:
        return sales_df.groupBy("customer_id").agg(
            F.max("last_sale").alias("last_sale"),
            *(total(name).alias(name) for name in ("frequency", "gross")),
        )

    def compute_customer_deltas(batch: MicroBatch) -> DataFrame:
        sales_df = _compute_order_deltas(batch, headers_df.columns).withColumnRenamed(
            "order_date", "last_sale"
        )
        return aggregate_by_customer(
            sales_df.withColumn("frequency", F.col("is_first").cast("int"))
        )

    combined_df = _union_lines_and_orders(items.filter(is_sale()), headers_df)
    totals_df = (
        job.append_batches(
            "gains",
            combined_df,
            compute_customer_deltas,
            StructType.fromDDL(_RFM_SCHEMA),
        )
        .transform(aggregate_by_customer)
        .select(
            "customer_id",
            "last_sale",
            "frequency",
            as_double("gross").alias("monetary"),
        )
    )
    job.upsert(totals_df, ["customer_id"], hash_partition("customer_id"))
    return job


def _union_lines_and_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    lines_df = drop_null_order_ids(items).select(
        *LINE_DEDUP_KEYS, F.lit(True).alias("is_line")
    )
    return lines_df.unionByName(
        orders.withColumn("is_line", F.lit(False)), allowMissingColumns=True
    )


def _compute_order_deltas(batch: MicroBatch, header_cols: list[str]) -> DataFrame:
    """Return `header_cols` and metric deltas per known order for a `_union_lines_and_orders` batch.

    A new order's delta covers all its lines so far; an existing order's covers only its new lines.
    `is_first` flags an order's first delta. Lines are aggregated before the join, so each order
    contributes one row regardless of size. Redelivered lines and orders are ignored.
    """
    key_filter = build_key_range_predicate(batch.rows.select("order_id"))
    is_new = F.col("is_new")

    def merge_into_history(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        seen_df = batch.earlier(name, df).filter(key_filter)
        # Sorting by order ID lets later batches skip Parquet pages for unrelated orders.
        new_df = batch.append(
            name,
            deduplicate_new_rows(df, seen_df, keys).sortWithinPartitions("order_id"),
        )
        return union_with_is_new_flag(seen_df, new_df)

    raw_lines_df = batch.rows.filter("is_line").select(*LINE_DEDUP_KEYS)
    lines_df = merge_into_history("lines", raw_lines_df, raw_lines_df.columns)
    orders_df = merge_into_history(
        "orders", batch.rows.filter("NOT is_line").select(*header_cols), ["order_id"]
    )
    all_line_aggs = _line_aggs(F.lit(True))
    new_line_aggs = _line_aggs(is_new)
    order_totals_df = lines_df.groupBy("order_id").agg(
        F.bool_and(is_new).alias("had_no_lines"),
        *(agg_expr.alias(f"all_{name}") for name, agg_expr in all_line_aggs.items()),
        *(agg_expr.alias(f"new_{name}") for name, agg_expr in new_line_aggs.items()),
    )
    delta_cols = (
        F.expr(f"if(is_new, all_{name}, new_{name}) AS {name}")
        for name in all_line_aggs
    )
    return (
        order_totals_df.join(orders_df.hint("merge"), "order_id")
        .select(
            *header_cols,
            (is_new | F.col("had_no_lines")).alias("is_first"),
            *delta_cols,
        )
        .filter("line_count > 0")
    )


def _line_aggs(condition: Column) -> dict[str, Column]:
    return {
        "line_count": F.count_if(condition),
        "return_lines": F.count_if(condition & is_return()),
        "gross": total(line_amount(), condition & is_sale()),
        "net": total(line_amount(), condition),
    }
