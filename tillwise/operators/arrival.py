"""Split a stored table into consecutive batches in arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_at(
    df: DataFrame, arrival: Column, bounds: Sequence[Column]
) -> list[DataFrame]:
    """Split at ascending, exclusive upper `bounds`. A final split holds the rest, including nulls."""
    splits = []
    for bound in bounds:
        splits.append(df.filter(arrival < bound))
        df = df.filter((arrival >= bound) | arrival.isNull())
    return [*splits, df]


def split_by_id(df: DataFrame, id_col: str, num_splits: int) -> list[DataFrame]:
    """Split all rows into `num_splits` equal-width ranges of an id that increases with arrival."""
    min_id, max_id = (
        value or 0 for value in df.agg(F.min(id_col), F.max(id_col)).first()
    )
    bounds = [
        min_id + (max_id + 1 - min_id) * i // num_splits for i in range(1, num_splits)
    ]
    return split_at(df, F.col(id_col), [F.lit(bound) for bound in bounds])


def split_at_share(df: DataFrame, id_col: str, fraction: float) -> list[DataFrame]:
    """Split in two at the approximate `fraction` quantile of `id_col`, lowest ids first."""
    (bound,) = df.agg(F.percentile_approx(id_col, fraction, 100)).first()
    return split_at(df, F.col(id_col), [F.lit(bound or 0)])
