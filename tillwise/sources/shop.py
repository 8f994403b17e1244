"""Read a shop's raw tables from files or a catalog."""

import uuid
from collections.abc import Hashable, Iterable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.sources import files
from tillwise.sources.csv_files import scan_csv
from tillwise.sources.schemas import (
    LEGACY_HEADERS,
    OPERATIONAL_TABLES,
    SCHEMAS,
    conform_to_schema,
    to_ddl,
)

FILE_FORMATS = ("parquet", "orc", "csv", "json")
FORMATS = (*FILE_FORMATS, "table")

_TABLES_WITHOUT_FREE_TEXT = ("shop_orders", "order_items", "web_sessions")


class Shop:
    """Lazily loads each raw table and validates it against its declared schema.

    Each table is a file or folder at `<location>/<name>.<format>`. If `fmt` is omitted, the first
    format found is used for each table. With `fmt="table"`, `location` instead names a database
    in one of the session's catalogs.

    Multiline CSV files are not splittable, so each is read by a single task. By default, only
    tables with free-text columns use multiline mode; `multiline` overrides this for all tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        fmt: str | None = None,
        multiline: bool | None = None,
    ):
        if fmt and fmt not in FORMATS:
            raise ValueError(
                f"Unknown format {fmt!r}; choose from {', '.join(FORMATS)}"
            )
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.fmt = fmt
        self.multiline = multiline
        self._opened: dict[str, DataFrame] = {}

    def reopened(self):
        """Return a fresh instance, since loaded tables keep their original file listings."""
        return type(self)(self.spark, self.location, self.fmt, self.multiline)

    def has(self, name: str) -> bool:
        if self.fmt == "table":
            return self.spark.catalog.tableExists(f"{self.location}.{name}")
        return self._format_of(name) is not None

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform_to_schema(
                self._open(name), SCHEMAS[name], f"Table {name}"
            )
        return self._opened[name]

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load several tables up front so invalid input fails the job before any writes."""
        return {name: self.table(name) for name in names}

    def substitute(self, name: str, df: DataFrame) -> None:
        """Override table `name` with `df`, such as a subset of its rows, for later reads."""
        self._opened[name] = conform_to_schema(df, SCHEMAS[name], f"Table {name}")

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of its existing rows, followed by those in new files."""
        return conform_to_schema(
            self._open(name, streaming=True), SCHEMAS[name], f"Table {name}"
        )

    def _open(self, name: str, streaming: bool = False) -> DataFrame:
        reader = (
            files.create_stream_reader(self.spark) if streaming else self.spark.read
        )
        if self.fmt == "table":
            return reader.table(f"{self.location}.{name}")
        fmt, schema = self._format_of(name), SCHEMAS[name]
        if fmt is None:
            raise FileNotFoundError(f"Table {name} is not in {self.location}")
        path = f"{self.location}/{name}.{fmt}"
        # A streaming source only accepts a single file if its path is a glob pattern.
        pattern = f"{self.location}/{{{name}.{fmt}}}" if streaming else path
        if fmt == "csv":
            multiline = (
                name not in _TABLES_WITHOUT_FREE_TEXT
                if self.multiline is None
                else self.multiline
            )
            # Preserve raw text; the cleaning rules decide whether tokens like `n/a` mean null.
            return scan_csv(
                self.spark, pattern, schema, (), LEGACY_HEADERS, multiline, streaming
            )
        if fmt == "json":
            # JSON omits null fields, so the column list must come from the declared schema.
            return reader.schema(to_ddl(dict.fromkeys(schema, "string"))).json(pattern)
        version = files.get_file_version(self.spark, path) or uuid.uuid4()
        return reader.load(
            pattern, fmt, _read_stored_schema(self.spark, path, fmt, version)
        )

    def _format_of(self, name: str) -> str | None:
        formats = [self.fmt] if self.fmt else FILE_FORMATS
        paths = {fmt: f"{self.location}/{name}.{fmt}" for fmt in formats}
        return next(
            (fmt for fmt, path in paths.items() if files.exists(self.spark, path)), None
        )

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @property
    def sessions(self) -> DataFrame:
        return self.table("web_sessions")

    @property
    def legacy(self) -> DataFrame:
        return self.table("legacy_customers")

    @property
    def catalog(self) -> DataFrame:
        return self.table("supplier_catalog")

    @property
    def drops(self) -> DataFrame:
        return self.table("catalog_drops")


@lru_cache(maxsize=128)
def _read_stored_schema(
    spark: SparkSession, path: str, fmt: str, version: Hashable
) -> StructType:
    """Read the file schema, cached per table version because reading a footer runs a Spark job."""
    return spark.read.load(path, fmt).schema


def scan_tables(
    spark: SparkSession,
    location: str,
    fmt: str | None = None,
    multiline: bool | None = None,
) -> dict[str, DataFrame]:
    """Load the six operational tables and register each as a temp view for ad hoc SQL."""
    tables = Shop(spark, location, fmt, multiline).tables(OPERATIONAL_TABLES)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
