"""Supplier cost history and the impact of cost changes on profit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import as_date, month_start
from tillwise.functions.money import as_double, total
from tillwise.operators.skew import salted_join
from tillwise.revenue.sales import drop_null_order_dates


def cost_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each SKU's cost from accepted deliveries.

    The last line of each day sets the cost. `valid_from` is inclusive and `valid_to` is exclusive.
    """
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    return (
        deliveries.dropna(subset="catalog_cost")
        .groupBy("product_id", F.col("file_date").alias("valid_from"))
        .agg(F.max_by("catalog_cost", "line_id").alias("catalog_cost"))
        .withColumn("previous_cost", F.lag("catalog_cost").over(product_window))
        .filter("catalog_cost IS DISTINCT FROM previous_cost")
        .select(
            "product_id",
            F.row_number().over(product_window).alias("version_no"),
            "valid_from",
            F.lead("valid_from").over(product_window).alias("valid_to"),
            "catalog_cost",
            "previous_cost",
        )
    )


def cost_change_impact(
    sales: DataFrame,
    products: DataFrame,
    history: DataFrame,
    raw_items: DataFrame | None = None,
) -> DataFrame:
    """Return revenue, book cost and point-in-time cost per product and month.

    Sales before the first version in `history` fall back to the product's `cost`. A product has at
    most one version per day, so versions are collected into an array to avoid join fan-out. Skewed
    product keys are salted, based on a sample of `raw_items` if given, or of `sales` otherwise.
    """
    versions = history.groupBy("product_id").agg(
        F.collect_list(F.struct("valid_from", "catalog_cost")).alias("versions")
    )
    costs = products.select("product_id", "cost").join(versions, "product_id", "left")
    versions_to_date = F.filter(
        "versions", lambda version: version["valid_from"] <= as_date("order_date")
    )
    as_of_cost = F.col("quantity") * F.coalesce("day_cost", "cost")
    return (
        salted_join(drop_null_order_dates(sales), costs, "product_id", like=raw_items)
        .withColumn("day_cost", F.array_max(versions_to_date)["catalog_cost"])
        .groupBy("product_id", month_start("order_date").alias("month_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.count("day_cost").alias("covered_lines"),
            as_double(total("line_amount")).alias("revenue"),
            as_double(total(F.col("quantity") * F.col("cost"))).alias("book_cost"),
            as_double(total(as_of_cost)).alias("dated_cost"),
            F.count_if(F.col("line_amount") < as_of_cost).alias("loss_lines"),
        )
    )
