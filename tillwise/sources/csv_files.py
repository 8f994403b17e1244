"""CSV helpers for interoperable files and lossless round trips."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.text import NULL_TOKENS, null_if_missing
from tillwise.operators.ranking import with_global_row_number
from tillwise.operators.tidy import normalize_headers
from tillwise.sources import files
from tillwise.sources.schemas import Schema, conform_to_schema, quoted

# RFC 4180: embedded quotes are doubled, and there is no other escape character.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_DIALECT = QUOTE_OPTIONS | {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = _DIALECT | {"multiLine": "true"}
WRITE_OPTIONS = _DIALECT | {
    "lineSep": "\n",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Multiline CSV is not splittable, so keep each file small enough for a single task.
    "maxRecordsPerFile": "2000000",
}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    null_tokens: Sequence[str] = NULL_TOKENS,
    headers: Mapping[str, str] | None = None,
    multiline: bool = True,
    streaming: bool = False,
) -> DataFrame:
    """Read external CSV files, matching columns to `schema` by header name.

    Headers are trimmed and renamed using `headers`; extra columns pass through. Values that are
    in `null_tokens` or fail to cast become null. If `schema` declares a `row_id` that the files
    lack, it is generated from the row position, with files ordered by name. If no field contains
    a line break, `multiline=False` lets Spark split large files across tasks. With `streaming`,
    files added later are also read.
    """
    # Disable `enforceSchema` so mismatched headers fail the read instead of misaligning columns.
    options = READ_OPTIONS | {"enforceSchema": False, "multiLine": multiline}
    raw_df = spark.read.options(**options).csv(str(path))
    if streaming:
        raw_df = (
            files.create_stream_reader(spark)
            .options(**options)
            .csv(str(path), raw_df.schema)
        )
    raw_df = normalize_headers(raw_df, headers)
    if "row_id" in schema and "row_id" not in raw_df.columns:
        raw_df = _with_row_id(raw_df)
    typed_cols = {
        name: _lenient_cast(null_if_missing(F.col(name), null_tokens), dtype)
        for name, dtype in schema.items()
    }
    return conform_to_schema(
        raw_df, dict.fromkeys(schema, "string"), str(path)
    ).withColumns(typed_cols)


def format_plain_decimals(df: DataFrame) -> DataFrame:
    """Format fractional columns as lossless plain decimal strings, such as `25025348.97`."""
    fractional_cols = (
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("double", "float", "dec"))
    )
    return df.withColumns(
        {name: _plain_decimal(quoted(name)) for name in fractional_cols}
    )


def _plain_decimal(col_name: str) -> Column:
    text = f"string({col_name})"
    exponent = f"int(substring_index({text}, 'E', -1))"
    digits = (
        f"trim(TRAILING '0' FROM translate(substring_index({text}, 'E', 1), '-.', ''))"
    )
    padded = f"rpad({digits}, greatest(length({digits}), {exponent} + 2), '0')"
    large_expr = (
        f"concat(left({padded}, {exponent} + 1), '.', substr({padded}, {exponent} + 2))"
    )
    small_expr = f"concat('0.', repeat('0', -{exponent} - 1), {digits})"
    plain_expr = f"concat(if({col_name} < 0, '-', ''), if({exponent} < 0, {small_expr}, {large_expr}))"
    return F.expr(f"if(contains({text}, 'E'), {plain_expr}, {text})")


def _with_row_id(df: DataFrame) -> DataFrame:
    order_cols = {
        "_file": F.col("_metadata.file_path"),
        "_block": F.col("_metadata.file_block_start"),
        "_row": F.monotonically_increasing_id(),
    }
    return with_global_row_number(
        df.withColumns(order_cols), list(order_cols), "row_id"
    ).drop(*order_cols)


def _lenient_cast(column: Column, dtype: str) -> Column:
    if dtype in ("int", "bigint"):
        # Spreadsheets export integers as floats (270.0) when the column has missing values.
        column = F.regexp_replace(column, r"\.0*\s*\z", "")
    return column.try_cast(dtype)
