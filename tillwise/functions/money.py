"""Money arithmetic.

Amounts are kept as decimals until output, so totals are independent of partitioning, equality
comparisons are exact, and values are rounded only once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def line_amount() -> Column:
    """Return the signed order line amount after discount, or null if any input is null."""
    return F.expr("quantity * unit_price * (1.00 - discount)")


def is_sale() -> Column:
    return F.col("quantity") > 0


def is_return() -> Column:
    """Return true if the quantity is negative and false otherwise, including for null."""
    return F.coalesce(F.col("quantity") < 0, F.lit(False))


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over rows matching `where`, returning 0 if there are no non-null values."""
    return zero_if_null(
        F.sum(value if where is None else F.when(where, _to_column(value)))
    )


def as_double(value: Column | str) -> Column:
    return _to_column(value).cast("double")


def as_decimal(value: Column | str) -> Column:
    """Cast an amount to decimal so that sums are independent of row order."""
    return _to_column(value).cast("decimal(28,4)")


def round_to_cents(value: Column | str) -> Column:
    """Round an exact amount to two decimal places (half away from zero) and cast to double."""
    return F.round(value, 2).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if the denominator is 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def rounded_ratio(numerator: Column | str, count: Column | str, scale: int) -> Column:
    """Divide an exact amount by a count and round to `scale` decimal places (half away from zero).

    Spark's decimal division already rounds to six places, and double rounding can be off by one
    in the last digit. Integer division avoids this.
    """
    scaled = as_decimal(numerator) * 10**scale
    divisor = F.nullif(_to_column(count), F.lit(0))
    abs_quotient = F.call_function("div", F.abs(scaled) * 2 + divisor, divisor * 2)
    return F.when(scaled < 0, -abs_quotient).otherwise(abs_quotient) / float(10**scale)


def margin(revenue: Column | str, cost: Column | str) -> Column:
    """Return profit as a fraction of revenue, or null if revenue is 0 or null."""
    return safe_divide(_to_column(revenue) - _to_column(cost), revenue)
