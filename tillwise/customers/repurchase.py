"""Time-to-repurchase analysis by product category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import as_date
from tillwise.revenue.sales import drop_null_categories, with_category


def repurchase_intervals(
    sales: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the days between the first two distinct purchase dates per customer and category.

    Without a second date, the interval is right-censored (`is_open`) at the last date in `orders`.
    """
    max_order_date = orders.agg(F.max(as_date("order_date"))).scalar()
    first_date = F.get("days", 0)
    second_date = F.get("days", 1)
    return (
        with_category(
            sales.dropna(subset=["customer_id", "order_date"]),
            drop_null_categories(products),
        )
        .groupBy("customer_id", "category")
        # The set size is bounded by the number of calendar days, regardless of order volume.
        .agg(F.sort_array(F.collect_set(as_date("order_date"))).alias("days"))
        .select(
            "customer_id",
            "category",
            F.datediff(F.coalesce(second_date, max_order_date), first_date).alias(
                "wait_days"
            ),
            second_date.isNull().alias("is_open"),
        )
    )


def repurchase_curve(intervals: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier cumulative repurchase rate (`share_back`) by category and duration.

    A customer with an open interval stays in the risk set (`waiting`) while observed and is then
    `censored`, so recent first-time buyers do not bias the curve downward.
    """
    category_window = Window.partitionBy("category")
    at_risk_count = F.sum(F.count("*")).over(
        category_window.orderBy(F.desc("wait_days"))
    )
    survival = F.product(1 - F.col("repurchased") / F.col("waiting"))
    return (
        intervals.groupBy("category", "wait_days")
        .agg(
            at_risk_count.alias("waiting"),
            F.count_if(~F.col("is_open")).alias("repurchased"),
            F.count_if("is_open").alias("censored"),
        )
        .withColumn(
            "share_back", 1 - survival.over(category_window.orderBy("wait_days"))
        )
    )
