"""Product rating validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 1
MAX_RATING = 5


def has_valid_rating() -> Column:
    """Return true if the rating is in the valid range and false otherwise, including for null."""
    rating = F.col("rating")
    return rating.isNotNull() & rating.between(MIN_RATING, MAX_RATING)
