"""Standard report queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.reports import standard
from tillwise.sources.shop import Shop


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, gross revenue and average order value by category."""
    shop = Shop(spark, data_dir)
    return standard.category_revenue(shop.items, shop.products, shop.orders)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty biggest spenders of all time."""
    shop = Shop(spark, data_dir)
    return standard.top_customers(shop.customers, shop.orders, shop.items)


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two years of monthly gross revenue with month-over-month change and running total."""
    shop = Shop(spark, data_dir)
    return standard.monthly_revenue_trend(shop.items, shop.orders)


def category_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's return rate as a share of its order lines."""
    shop = Shop(spark, data_dir)
    return standard.return_rate(shop.items, shop.products)


def active_every_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with an order in every quarter from April to December 2024."""
    return standard.active_every_quarter(Shop(spark, data_dir).orders)


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated products that meet the minimum valid review count."""
    shop = Shop(spark, data_dir)
    return standard.top_rated_products(shop.products, shop.reviews)


def buyer_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize session duration and page views by device for customers with orders."""
    shop = Shop(spark, data_dir)
    return standard.buyer_session_stats(shop.sessions, shop.orders)


def product_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sold products by gross revenue within each category."""
    shop = Shop(spark, data_dir)
    return standard.rank_products(shop.items, shop.products)


def payment_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment method breakdown by customer country."""
    shop = Shop(spark, data_dir)
    return standard.payment_mix(shop.orders, shop.customers)


def city_revenue_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per registered customer for cities with at least 20 customers."""
    shop = Shop(spark, data_dir)
    return standard.city_revenue_per_customer(shop.customers, shop.orders, shop.items)
