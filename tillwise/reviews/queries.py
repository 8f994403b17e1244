"""Review jobs that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.cleaning.shop import CleanedShop
from tillwise.cleaning.tables import clean_reviews
from tillwise.reviews.complaints import complaint_phrases
from tillwise.reviews.verification import verify_reviews
from tillwise.sources.shop import Shop


def verified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each valid review for a verified purchase and for duplicate submission."""
    shop = CleanedShop(spark, data_dir)
    return verify_reviews(clean_reviews(shop.reviews), shop.sales)


def product_complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five phrases that best distinguish each product's bad reviews from the rest."""
    return complaint_phrases(clean_reviews(Shop(spark, data_dir).reviews))
