"""Identity resolution for legacy customer records and shop accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.cleaning.legacy import get_valid_records
from tillwise.functions.text import normalize_key, null_if_empty
from tillwise.operators.components import label_components
from tillwise.operators.reshape import union_all
from tillwise.operators.skew import lookup
from tillwise.sources.scratch import materialize

# Records that match on all columns of any one of these keys belong to the same person.
_MATCH_KEYS = (["email"], ["name", "city"])


def identity_clusters(legacy: DataFrame) -> DataFrame:
    """Cluster records into connected components linked by email or by name and city.

    Records that share a key are linked to the lowest row ID rather than pairwise, so a
    placeholder email on millions of rows creates only one edge per row.
    """
    normalized_cols = [
        null_if_empty(F.lower(name)).alias(name) for name in ("email", "name", "city")
    ]
    records = materialize(
        get_valid_records(legacy).select("row_id", *normalized_cols), "entries"
    )
    edges = union_all(
        _find_rows_with_shared_key(records, key_cols, "row_id").select(
            "row_id", "first_id"
        )
        for key_cols in _MATCH_KEYS
    )
    return label_components(
        records.select("row_id"), edges, "cluster_id", "cluster_size"
    )


def duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Return accounts sharing an email, ignoring case and padding, with their group's lowest ID."""
    emails = customers.select(
        "customer_id", null_if_empty(normalize_key("email")).alias("email")
    )
    renames = {"first_id": "first_customer_id", "holders": "account_count"}
    return _find_rows_with_shared_key(
        emails, ["email"], "customer_id"
    ).withColumnsRenamed(renames)


def _find_rows_with_shared_key(
    df: DataFrame, key_cols: list[str], id_col: str
) -> DataFrame:
    """Return rows sharing a key, with the group's lowest ID (`first_id`) and size (`holders`)."""
    non_null_rows = df.select(id_col, *key_cols).dropna()
    duplicate_keys = (
        non_null_rows.groupBy(*key_cols)
        .agg(F.min(id_col).alias("first_id"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return lookup(non_null_rows, duplicate_keys, key_cols)
