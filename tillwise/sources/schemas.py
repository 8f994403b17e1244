"""Schema definitions for all input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Schema = Mapping[str, str]

MONEY_TYPE = "decimal(12,2)"

SCHEMAS: dict[str, Schema] = {
    "customers": {
        "customer_id": "bigint",
        "name": "string",
        "email": "string",
        "city": "string",
        "country": "string",
        "signup_date": "date",
        "age": "int",
        "gender": "string",
    },
    "products": {
        "product_id": "bigint",
        "name": "string",
        "category": "string",
        "subcategory": "string",
        "unit_price": MONEY_TYPE,
        "cost": MONEY_TYPE,
    },
    "shop_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "timestamp_ntz",
        "payment_method": "string",
        "recorded_at": "timestamp_ntz",
    },
    "order_items": {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": MONEY_TYPE,
        "discount": "decimal(4,2)",
    },
    "reviews": {
        "review_id": "bigint",
        "product_id": "bigint",
        "customer_id": "bigint",
        "rating": "int",
        "review_text": "string",
        "review_date": "timestamp_ntz",
    },
    "web_sessions": {
        "session_id": "bigint",
        "customer_id": "bigint",
        "session_date": "timestamp_ntz",
        "device": "string",
        "duration_minutes": "decimal(12,2)",
        "pages_viewed": "int",
    },
    "legacy_customers": {
        "row_id": "bigint",
        "customer_name": "string",
        "email_addr": "string",
        "signup_dt": "string",
        "home_city": "string",
        "marketing_segment": "string",
    },
    "supplier_catalog": {
        "row_id": "bigint",
        "sku": "bigint",
        "item_name": "string",
        "dept": "string",
        "list_price_usd": "double",
        "supplier_cost": MONEY_TYPE,
        "in_stock_units": "bigint",
    },
    "catalog_drops": {
        "line_id": "bigint",
        "file_name": "string",
        "file_date": "date",
        "line_no": "int",
        "line_text": "string",
    },
}

# Maps CSV headers from the legacy customer system's export to table column names.
LEGACY_HEADERS = {
    "Customer Name": "customer_name",
    "EMAIL_ADDR": "email_addr",
    "Signup_Dt": "signup_dt",
    "Home City": "home_city",
    "Marketing Segment": "marketing_segment",
}

OPERATIONAL_TABLES = (
    "customers",
    "products",
    "shop_orders",
    "order_items",
    "reviews",
    "web_sessions",
)
SOURCE_TABLES = (*OPERATIONAL_TABLES, "legacy_customers", "supplier_catalog")


class SchemaError(ValueError):
    """Raised when an input is missing a required column."""


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can safely contain any character."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema, source_name: str) -> DataFrame:
    """Select the `schema` columns cast to their declared types, followed by any extra columns."""
    if df.dtypes == list(schema.items()):
        return df
    input_cols = {name.lower() for name in df.columns}
    if missing_cols := [name for name in schema if name not in input_cols]:
        raise SchemaError(
            f"{source_name} lacks required column(s): {', '.join(missing_cols)}"
        )
    declared_cols = [
        F.col(name).cast(dtype).alias(name) for name, dtype in schema.items()
    ]
    extra_cols = [quoted(name) for name in df.columns if name.lower() not in schema]
    return df.select(*declared_cols, *extra_cols)
