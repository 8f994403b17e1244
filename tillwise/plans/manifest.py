"""Manifests of a job's row counts and control totals, computed from the saved files."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.money import as_double, total
from tillwise.operators.reshape import union_all
from tillwise.sources.store import OutputFolder


def build_manifest(
    tables: Mapping[str, DataFrame],
    control_cols: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Return each table's `row_count`, plus its `control_total` if `control_cols` is given.

    Tables without a control column get a total of 0.
    """

    def select_metrics(name: str, df: DataFrame) -> DataFrame:
        base_cols = F.expr(f"'{name}' AS output"), F.expr("1 AS rows")
        if control_cols:
            return df.select(
                *base_cols, as_double(control_cols.get(name, F.lit(0))).alias("value")
            )
        return df.select(*base_cols)

    control_aggs = [total("value").alias("control_total")] if control_cols else []
    metrics_df = union_all(select_metrics(name, df) for name, df in tables.items())
    return _group_by_table(metrics_df, tables).agg(
        total("rows").alias("row_count"), *control_aggs
    )


def count_saved_rows(out: OutputFolder, names: Collection[str]) -> DataFrame:
    """Count saved Parquet tables' rows in one scan, like `build_manifest` without control totals."""
    scan_df = out.spark.read.schema(StructType()).parquet(*map(out.path, names))
    file_counts = scan_df.groupBy("_metadata.file_path").agg(F.count("*").alias("rows"))
    metrics_df = file_counts.withColumn(
        "output", F.split_part("file_path", F.lit("/"), F.lit(-2))
    )
    return _group_by_table(metrics_df, names).agg(total("rows").alias("row_count"))


def _group_by_table(metrics_df: DataFrame, names: Collection[str]) -> GroupedData:
    # Placeholder rows keep empty tables in the result without affecting the totals.
    table_name_col = F.explode(F.split(F.lit(",".join(names)), ",")).alias("output")
    placeholders = metrics_df.sparkSession.range(1, numPartitions=1).select(
        table_name_col
    )
    return metrics_df.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "output"
    )
