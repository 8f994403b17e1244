"""Price checks per category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import as_double, safe_divide, total
from tillwise.operators.quantiles import SKETCH_ACCURACY
from tillwise.operators.skew import lookup
from tillwise.revenue.sales import with_category


def category_price_profile(cleaned_products: DataFrame) -> DataFrame:
    """Compute per-category mean prices with and without outliers, and the mean catalog gap."""

    def mean(value: Column) -> Column:
        # `avg` of a decimal would round to six places.
        return safe_divide(F.sum(value), F.count(value))

    inlier_price = F.when(~F.col("price_outlier"), F.col("unit_price"))
    return cleaned_products.groupBy("category").agg(
        F.count("*").alias("product_count"),
        F.count_if("price_outlier").alias("outlier_count"),
        mean(F.col("unit_price")).alias("raw_avg_price"),
        mean(inlier_price).alias("avg_price"),
        mean(F.col("catalog_price") - inlier_price).alias("avg_catalog_gap"),
    )


def charged_price_fences(
    items: DataFrame, products: DataFrame, k: float = 1.5
) -> DataFrame:
    """Compute approximate IQR fences for charged prices per category and count outlier lines.

    Each task builds a partial quantile sketch, so only sketches are shuffled on the
    low-cardinality category key.
    """
    priced_items = items.filter(F.col("unit_price").isNotNull())
    quartiles = F.percentile_approx(
        as_double("unit_price"), [0.25, 0.75], SKETCH_ACCURACY
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    fences = (
        with_category(priced_items, products)
        .groupBy("category")
        .agg(quartiles.alias("quartiles"))
        .select(
            "category",
            q1.alias("q1"),
            q3.alias("q3"),
            (q1 - k * (q3 - q1)).alias("lower_fence"),
            (q3 + k * (q3 - q1)).alias("upper_fence"),
        )
    )
    is_outlier = ~as_double("unit_price").between(
        F.col("lower_fence"), F.col("upper_fence")
    )
    fence_cols = ["q1", "q3", "lower_fence", "upper_fence"]
    return (
        with_category(
            priced_items.groupBy("product_id", "unit_price").count(), products
        )
        .transform(lookup, fences, "category")
        .groupBy("category", *fence_cols)
        .agg(
            F.sum("count").alias("line_count"),
            total("count", is_outlier).alias("outlier_lines"),
        )
        .select("category", "line_count", *fence_cols, "outlier_lines")
    )
