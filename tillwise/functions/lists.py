"""Column expressions for large lists of literals."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_in_list(col: str, values: Collection[int | date]) -> Column:
    """Build an IN predicate for many IDs or dates, avoiding the per-value JVM calls of `isin`."""
    literals = (
        f"DATE '{v}'" if isinstance(v, date) else f"{v:d}L" for v in sorted(values)
    )
    return F.expr(f"{col} IN ({', '.join(literals)})") if values else F.lit(False)


def id_array(ids: Collection[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value:d}L' for value in ids)})").cast(
        "array<bigint>"
    )
