"""Inventory jobs that read a directory of raw tables and assume a 14-day lead time.

All jobs except `product_demand_model` and `inventory_classes` are limited to products with
non-null stock and at least 40 sale days.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.cleaning.shop import CleanedShop
from tillwise.inventory import classes, demand, demand_model, risk
from tillwise.sources.store import OutputFolder


def _demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = CleanedShop(spark, data_dir)
    return demand.demand_stats(shop.sales, shop.stocked_products)


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily demand statistics and reorder point."""
    return demand.reorder_point(_demand_stats(spark, data_dir))


def stockout_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each product's stock-out probability to `out_dir` or a scratch directory."""
    risk_scores = risk.stockout_risk(_demand_stats(spark, data_dir))
    return OutputFolder(spark, out_dir).save("stockout_risk", risk_scores)


def top_stockout_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products with the highest stock-out probability."""
    return risk.top_stockout_risks(risk.stockout_risk(_demand_stats(spark, data_dir)))


def tightest_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three products with the lowest ratio of stock to expected demand."""
    return demand.tightest_stock_cover(_demand_stats(spark, data_dir))


def stockout_risk_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock-out probability, its CI for 10,000 trials, and stock for a 95% service level."""
    return risk.stockout_risk_interval(_demand_stats(spark, data_dir))


def reorder_point_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often historical demand exceeded each product's stock and reorder point."""
    shop = CleanedShop(spark, data_dir)
    return demand.reorder_point_backtest(shop.sales, shop.stocked_products)


def product_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual units per product for the last two weeks of 2024."""
    shop = CleanedShop(spark, data_dir)
    return demand_model.product_demand_model(shop.sales, shop.products)


def inventory_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by revenue share (ABC) and demand variability (XYZ)."""
    shop = CleanedShop(spark, data_dir)
    return classes.inventory_classes(shop.sales, shop.products)
