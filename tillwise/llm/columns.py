"""Column expressions shared by the corpus operators."""

import struct
from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def all_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def double_array_literal(values: Sequence[float]) -> Column:
    """Build an array<double> literal in bulk, avoiding the per-element Py4J calls of `lit`."""
    gateway = SparkSession.active().sparkContext._gateway
    java_array = gateway.new_array(gateway.jvm.double, len(values))
    packed = struct.pack(f">{len(values)}d", *values)
    gateway.jvm.java.nio.ByteBuffer.wrap(packed).asDoubleBuffer().get(java_array)
    return F.lit(java_array)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if used inside a higher-order function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as its running total.

    Doubling the stride on each pass is O(n log n), whereas appending to a growing array is O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(exponents, array, scan_step)

    return evaluate_once(values, scan)
