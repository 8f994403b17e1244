"""Lossless downcasting of numeric arrays to reduce shuffle size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_VALUE_BY_TYPE = {"tinyint": 2**7 - 1, "int": 2**31 - 1}


def repartition_narrowed(
    df: DataFrame, num_partitions: int, key: str, narrow_types: Mapping[str, str]
) -> DataFrame:
    """Repartition by `key`, downcasting array columns to `narrow_types` for the shuffle.

    An array is downcast only if the narrow type represents all of its elements exactly. The
    original types are restored after the shuffle.
    """
    dtypes, encoded, decoded = dict(df.dtypes), {}, {}
    for name, element_type in narrow_types.items():
        max_value = _MAX_VALUE_BY_TYPE[element_type]
        narrow_name = f"_narrow_{name}"
        downcast = F.col(name).cast(f"array<{element_type}>")
        in_range = (F.array_min(name) >= -max_value) & (F.array_max(name) <= max_value)
        is_lossless = F.when(
            in_range, downcast.cast(dtypes[name]) == F.col(name)
        ).otherwise(False)
        encoded |= {
            narrow_name: F.when(is_lossless, downcast),
            name: F.when(~is_lossless, F.col(name)),
        }
        decoded[name] = F.coalesce(F.col(narrow_name).cast(dtypes[name]), name)
    return (
        df.withColumns(encoded)
        .repartition(num_partitions, key)
        .withColumns(decoded)
        .select(*df.columns)
    )
