"""Erase dormant customers' personal data (PII) from a saved run without changing any metrics.

The erasure log is written first and drives the erasure, because the emails used to match legacy
rows are themselves erased. Each table is overwritten only from a complete, redacted staging copy,
so an interrupted erasure loses no unrelated rows and is completed by the next one.
"""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import start_of_day
from tillwise.functions.text import normalize_key, null_if_empty
from tillwise.operators.keys import distinct_keys, with_membership
from tillwise.operators.reshape import union_all
from tillwise.operators.skew import lookup
from tillwise.plans.export import EXPORT_FOLDER, export_tables
from tillwise.plans.refresh import check_all_stages_finished
from tillwise.plans.stage import PENDING_ERASURE_MARKER, STATE_PREFIX
from tillwise.plans.update import STAGING_DIR, finish_pending_update
from tillwise.sources import files
from tillwise.sources.scratch import materialize, scratch_scope
from tillwise.sources.store import OutputFolder

ERASURE_LOG = "erasure_log"


class _ErasureTarget(NamedTuple):
    """A table's key column and PII replacement values. If `blanks` is empty, rows are deleted."""

    key: str
    blanks: Mapping[str, bool | None]

    def has_personal_data(self) -> Column:
        pii_flags = (
            ~F.col(name).eqNullSafe(value) for name, value in self.blanks.items()
        )
        return F.greatest(F.lit(False), F.lit(not self.blanks), *pii_flags)


_ERASURE_TARGETS = {
    "clean_customers": _ErasureTarget("customer_id", {"name": None, "email": None}),
    "top_customers": _ErasureTarget("customer_id", {"name": None}),
    "clean_reviews": _ErasureTarget(
        "review_id", {"review_text": None, "has_text": False}
    ),
    "clean_legacy_customers": _ErasureTarget("row_id", {}),
}


class IncompleteErasureError(OSError):
    """Raised when a rewritten table still contains data that the log lists as erased."""


def with_dormancy(run: OutputFolder, cutoff: date) -> DataFrame:
    """Return customers with an `is_dormant` flag: signed up and last active before `cutoff`.

    A customer with a null signup, order, review or session date is never considered dormant.
    """
    date_cols = {
        "clean_orders": "order_date",
        "clean_reviews": "review_date",
        "clean_web_sessions": "session_date",
    }
    recent_activity = union_all(
        run.read(name)
        .filter(F.isnull(date_col) | (F.col(date_col) >= start_of_day(cutoff)))
        .select("customer_id")
        for name, date_col in date_cols.items()
    )
    active_ids = distinct_keys(recent_activity, "customer_id")
    customers = with_membership(
        run.read("clean_customers"), active_ids, "customer_id", "_is_active"
    )
    is_dormant = (F.col("signup_date") < cutoff).eqNullSafe(True) & ~F.col("_is_active")
    return customers.withColumn("is_dormant", is_dormant).drop("_is_active")


def erase_dormant(run: OutputFolder, cutoff: date) -> DataFrame:
    """Redact the names, emails and review text of customers dormant since `cutoff`.

    Legacy rows are deleted if their email belongs only to dormant customers. Existing CSV exports
    of affected tables are refreshed, and tables with nothing to erase are not rewritten. Returns
    the `output`, `row_key` and `action` of every affected row, also saved as a new partition of
    `erasure_log`.
    """
    logs = [_apply_erasure_log(run)] if run.read_text(PENDING_ERASURE_MARKER) else []
    run = finish_pending_update(run)
    check_all_stages_finished(run)
    erasure_id = len(files.list_complete_children(run.spark, run.path(ERASURE_LOG)))
    run.save_text(PENDING_ERASURE_MARKER, f"{erasure_id} {cutoff}")
    return union_all([*logs, _apply_erasure_log(run)])


def _apply_erasure_log(run: OutputFolder) -> DataFrame:
    erasure_id, cutoff = run.read_text(PENDING_ERASURE_MARKER).split()
    log_partition = f"{ERASURE_LOG}/erasure={erasure_id}"
    if not run.has(log_partition):
        with scratch_scope():
            run.save(
                log_partition, _find_keys_to_erase(run, date.fromisoformat(cutoff))
            )
    log = run.read(log_partition)
    affected_tables = sorted(
        name for (name,) in log.select("output").distinct().collect()
    )
    for name in affected_tables:
        keys = (
            log.filter(F.col("output") == name)
            .select("row_key")
            .toDF(_ERASURE_TARGETS[name].key)
        )
        _erase_from_table(run, name, keys)
    export_tables(
        run,
        set(affected_tables)
        & set(files.list_children(run.spark, run.path(EXPORT_FOLDER))),
    )
    # An interrupted update may have left reviews in the staging directory.
    if files.exists(
        run.spark, run.path(staged_reviews := f"{STAGING_DIR}/clean_reviews")
    ):
        run.save(staged_reviews, run.read("clean_reviews").limit(0))
    run.save_text(PENDING_ERASURE_MARKER, "")
    return log


def _find_keys_to_erase(run: OutputFolder, cutoff: date) -> DataFrame:
    email_key = null_if_empty(normalize_key("email")).alias("address")
    customers = with_dormancy(run, cutoff).select(
        "customer_id", email_key, "is_dormant"
    )
    customers = materialize(customers, "dormancy")
    email_dormancy = (
        customers.dropna()
        .groupBy("address")
        .agg(F.bool_and("is_dormant").alias("is_dormant"))
    )

    def build_log_entries(name: str, target: _ErasureTarget) -> DataFrame:
        pii_df = run.read(name).filter(target.has_personal_data())
        dormancy_df = customers
        join_key = "customer_id"
        if not target.blanks:
            pii_df = pii_df.select(target.key, email_key)
            dormancy_df = email_dormancy
            join_key = "address"
        return lookup(
            pii_df,
            dormancy_df.filter("is_dormant").select(join_key),
            join_key,
            "left_semi",
        ).select(
            F.lit(name).alias("output"),
            F.col(target.key).alias("row_key"),
            F.lit("blanked" if target.blanks else "deleted").alias("action"),
        )

    return union_all(
        build_log_entries(name, target) for name, target in _ERASURE_TARGETS.items()
    )


def _erase_from_table(run: OutputFolder, name: str, keys: DataFrame) -> None:
    target = _ERASURE_TARGETS[name]
    staging_table = f"{STATE_PREFIX}erasure/{name}"
    marker = f"{PENDING_ERASURE_MARKER}-{name}"
    if not run.read_text(marker):
        run.save(staging_table, _redact_rows(run.read(name), target, keys))
        run.save_text(marker, "replacing\n")
    redacted_df = run.save(name, run.read(staging_table))
    run.save_text(marker, "")
    # Truncate the staging table: it holds other customers' PII, which a later erasure could miss.
    run.save(staging_table, redacted_df.limit(0))
    if (
        not redacted_df.filter(target.has_personal_data())
        .join(keys, target.key, "left_semi")
        .isEmpty()
    ):
        raise IncompleteErasureError(f"{run.path(name)} still holds erased data")


def _redact_rows(df: DataFrame, target: _ErasureTarget, keys: DataFrame) -> DataFrame:
    flagged_df = with_membership(df, keys, target.key, "_is_due")
    should_erase = F.col("_is_due")
    if not target.blanks:
        return flagged_df.filter(~should_erase).drop("_is_due")
    redacted_cols = {
        c: F.when(should_erase, value).otherwise(F.col(c))
        for c, value in target.blanks.items()
    }
    return flagged_df.withColumns(redacted_cols).drop("_is_due")
