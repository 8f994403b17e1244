"""Publish a run to readers only after it passes reconciliation (write-audit-publish).

Each run is written to its own folder under `runs/`, which readers do not access directly. A release
is a numbered pointer under `releases/` that references one run and takes effect once fully written.
Readers follow the latest pointer, so they see all tables of one run, never a failed or partial run.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import as_double, is_sale, total
from tillwise.operators.keys import with_membership
from tillwise.operators.reshape import unpivot_metrics, union_all
from tillwise.plans.refresh import check_all_stages_finished
from tillwise.revenue.sales import join_orders
from tillwise.sources import files
from tillwise.sources.shop import Shop
from tillwise.sources.store import MissingTableError, OutputFolder

CHECKS_TABLE = "checks"
_TOLERANCE = 0.01
# Relative tolerance for floating-point error in sums of doubles.
_REVENUE_TOLERANCE = 1e-9


class ReconciliationError(ValueError):
    """Raised when a run fails reconciliation and is not released."""


def reconcile(raw: Shop, run: OutputFolder) -> DataFrame:
    """Compare `expected` and `actual` totals across a saved run's sources and output tables."""

    def compute_metrics(df: DataFrame, **aggs: Column) -> DataFrame:
        return unpivot_metrics(
            df.agg(*(expr.alias(name) for name, expr in aggs.items()))
        )

    def audit_total(step: str, metric: str) -> Column:
        return total("value", (F.col("step") == step) & (F.col("metric") == metric))

    row_count = F.count("*")
    customer_revenue = (
        join_orders(run.read("clean_order_items"), run.read("clean_orders"))
        .groupBy("customer_id")
        .agg(
            total("line_amount").alias("net"),
            total("line_amount", is_sale()).alias("gross"),
            total("line_amount", is_sale() & F.isnotnull("order_date")).alias("dated"),
        )
    )
    expected = [
        compute_metrics(raw.customers, customers=row_count),
        compute_metrics(raw.items, order_items=row_count),
        compute_metrics(raw.reviews, reviews=row_count),
        compute_metrics(
            with_membership(
                customer_revenue, run.read("clean_customers"), "customer_id", "known"
            ),
            net_revenue=total("net"),
            segment_revenue=total("gross", F.col("known")),
            daily_revenue=total("dated"),
        ),
    ]
    actual = [
        compute_metrics(run.read("rfm_segments"), customers=row_count),
        compute_metrics(run.read("clean_order_items"), order_items=row_count),
        compute_metrics(run.read("clean_reviews"), reviews=row_count),
        compute_metrics(
            run.read("cleaning_audit"),
            order_items=audit_total("order_items", "duplicates_removed"),
            reviews=audit_total("reviews", "dropped"),
        ),
        compute_metrics(run.read("gross_vs_net"), net_revenue=total("net")),
        compute_metrics(run.read("segment_summary"), segment_revenue=total("revenue")),
        compute_metrics(
            run.read("rolling_daily_revenue"), daily_revenue=total("revenue")
        ),
    ]
    rel_tolerance = F.when(
        F.col("check_name").endswith("revenue"), _REVENUE_TOLERANCE
    ).otherwise(0)
    tolerance = _TOLERANCE + rel_tolerance * F.abs("expected")
    return (
        union_all(expected)
        .toDF("check_name", "expected")
        .unionByName(
            union_all(actual).toDF("check_name", "actual"), allowMissingColumns=True
        )
        .groupBy("check_name")
        .agg(
            *(
                as_double(total(column)).alias(column)
                for column in ("expected", "actual")
            )
        )
        .withColumn("passed", F.abs(F.col("expected") - F.col("actual")) <= tolerance)
    )


class ReleaseManager:
    """Manage runs and releases under `path` or a scratch folder. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = OutputFolder(spark, path)

    def new_run(self) -> OutputFolder:
        return OutputFolder(self.spark, self.folder.path(f"runs/{uuid.uuid4().hex}"))

    def publish(self, raw: Shop, run: OutputFolder) -> DataFrame:
        """Save the checks for a run from `new_run`, then release it or raise with the failures."""
        check_all_stages_finished(run)
        checks = run.save(
            CHECKS_TABLE, reconcile(raw, OutputFolder(self.spark, run.root))
        )
        if failed := sorted(
            check.check_name for check in checks.filter("NOT passed").collect()
        ):
            raise ReconciliationError(
                f"The run in {run.root} failed: {', '.join(failed)}"
            )
        release_ids = self._notes()
        release_dir = f"releases/{int(release_ids[-1]) + 1 if release_ids else 0:09d}"
        self.folder.save_text(
            f"{release_dir}/run", run.root.removeprefix(self.folder.path(""))
        )
        self.folder.save_text(f"{release_dir}/{files.SUCCESS_FILE}", "")
        return checks

    def current(self) -> OutputFolder:
        """Return the latest released run. Reuse it across a report for a consistent snapshot."""
        release_ids = self._notes()
        if not release_ids:
            raise MissingTableError(f"Nothing has been released in {self.folder.root}")
        run_path = self.folder.read_text(f"releases/{release_ids[-1]}/run")
        return OutputFolder(self.spark, self.folder.path(run_path))

    def _notes(self) -> list[str]:
        return files.list_complete_children(self.spark, self.folder.path("releases"))
