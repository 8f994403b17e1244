"""Ingestion of the supplier's monthly CSV deliveries, received as one row per raw text line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.cleaning.catalog import CATALOG_COLUMN_MAPPING
from tillwise.functions.text import null_if_missing
from tillwise.sources.csv_files import QUOTE_OPTIONS
from tillwise.sources.schemas import MONEY_TYPE, to_ddl
from tillwise.sources.scratch import materialize
from tillwise.sources.store import OutputFolder

FIELDS = tuple(CATALOG_COLUMN_MAPPING.values())

_RAW_FIELDS_SCHEMA = to_ddl(dict.fromkeys(FIELDS, "string"))
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_CSV_LINE_PATTERN = (
    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(FIELDS) - 1}}}\z"
)
_DECIMAL_PATTERN = r"\A *+([+-]?(?:\d++(?:\.\d*+)?|\.\d++)) *+\z"
_INTEGER_PATTERN = r"\A *+([+-]?\d++)(?:\.0*+)? *+\z"
_NUMERIC_FIELDS = {
    "product_id": (_INTEGER_PATTERN, "bigint"),
    "catalog_price": (_DECIMAL_PATTERN, "double"),
    "catalog_cost": (_DECIMAL_PATTERN, MONEY_TYPE),
    "stock_units": (_INTEGER_PATTERN, "bigint"),
}


def parse_deliveries(raw_lines: DataFrame) -> DataFrame:
    """Parse each line into a `status` and six typed fields, skipping headers and blank lines.

    The status is `bad_shape`, `bad_number`, `no_sku` or `ok`; fields are null unless it is `ok`.
    Malformed lines never fail the job. Supports both batch and streaming DataFrames.
    """
    text = F.col("line_text")
    csv_struct = F.when(
        text.rlike(_CSV_LINE_PATTERN),
        F.from_csv(text, _RAW_FIELDS_SCHEMA, QUOTE_OPTIONS),
    )
    raw_fields = {name: null_if_missing(F.col("_cells")[name]) for name in FIELDS}
    typed_fields = raw_fields | {
        name: _parse_number(raw_fields[name], *spec)
        for name, spec in _NUMERIC_FIELDS.items()
    }
    parse_failures = [
        raw_fields[name].isNotNull() & F.col(name).isNull() for name in _NUMERIC_FIELDS
    ]
    status = (
        F.when(F.col("_cells").isNull(), "bad_shape")
        .when(F.greatest(*parse_failures), "bad_number")
        .when(F.col("product_id").isNull(), "no_sku")
        .otherwise("ok")
    )
    result_struct = F.struct(
        "status", *(F.when(is_accepted(), F.col(f)).alias(f) for f in FIELDS)
    )
    return (
        raw_lines.filter((F.col("line_no") != 1) & (F.trim(text) != ""))
        .withColumn("_cells", csv_struct)
        .withColumns(typed_fields)
        .withColumn("status", status)
        # Use inline so predicate pushdown cannot copy the parsing expressions into later filters.
        .select(*raw_lines.columns, F.inline(F.array(result_struct)))
    )


def is_accepted() -> Column:
    return F.col("status") == "ok"


def _parse_number(raw_value: Column, pattern: str, data_type: str) -> Column:
    number = F.regexp_extract(raw_value, pattern, 1).try_cast(data_type)
    return (
        F.when(F.abs(number) < float("inf"), number)
        if data_type == "double"
        else number
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(is_accepted()).select(*FIELDS, "file_date", "line_id")


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected lines with their source location, raw text and rejection reason."""
    return parsed.filter(~is_accepted()).select(
        "line_id",
        "file_name",
        "file_date",
        "line_no",
        "line_text",
        F.col("status").alias("reason"),
    )


def recency_sort_key() -> Column:
    """Return a sort key that orders a SKU's lines by file date, then by arrival order."""
    return F.struct("file_date", "line_id")


def ingest_deliveries(raw_lines: DataFrame, out: OutputFolder) -> DataFrame:
    """Save `catalog_rows` and `catalog_quarantine`, and return each parsed line with its status."""
    parsed = materialize(parse_deliveries(raw_lines), "deliveries")
    accepted = out.save("catalog_rows", get_accepted_rows(parsed))
    rejected = out.save("catalog_quarantine", get_quarantined_lines(parsed))
    return (
        accepted.withColumn("status", F.lit("ok"))
        .unionByName(
            rejected.withColumnRenamed("reason", "status"), allowMissingColumns=True
        )
        .select("line_id", "file_date", "status", *FIELDS)
    )
