"""Read and write named tables in an output folder."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.sources import csv_files, files
from tillwise.sources.scratch import scratch_folder

_MAX_CONCURRENT_WRITES = 32


class MissingTableError(FileNotFoundError):
    """Raised when a saved table does not exist or its write did not complete."""


class SplitOutput(NamedTuple):
    """Output for two tables. Rows whose `flag` column is true go to the table named `aside`."""

    rows: DataFrame
    flag: str
    aside: str


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write `df`, overwriting any existing table. CSV has a header and empty fields for nulls.

    Rejects a path that contains anything other than a table, to prevent accidental data loss.
    """
    _check_replaceable(df.sparkSession, path)
    options = _compression_options(df) if fmt == "parquet" else {}
    if fmt == "csv":
        df = csv_files.format_plain_decimals(df)
        options = csv_files.WRITE_OPTIONS
    df.write.mode("overwrite").format(fmt).options(
        **options, **files.SUCCESS_MARKER_OPTIONS
    ).save(path)


def write_split_tables(
    df: DataFrame, flag_col: str, path: str, flagged_path: str
) -> None:
    """Split `df` into two Parquet tables on `flag_col`, which must not contain nulls.

    Computes `df` once in a partitioned staging write, then moves the files to their target tables.
    """
    spark = df.sparkSession
    target_paths = {"true": flagged_path, "false": path}
    for target in target_paths.values():
        _check_replaceable(spark, target)
    staging_path = f"{path}.{uuid.uuid4().hex}"
    files.make_temp_folder(spark, staging_path)
    df.write.partitionBy(flag_col).parquet(
        f"{staging_path}/rows", **_compression_options(df)
    )
    partition_paths = {
        target: f"{staging_path}/rows/{flag_col}={value}"
        for value, target in target_paths.items()
    }
    for target, partition_path in partition_paths.items():
        if files.exists(spark, target) or not files.exists(spark, partition_path):
            empty_writer = (
                df.drop(flag_col)
                .limit(0)
                .write.options(**files.NO_SUCCESS_MARKER_OPTIONS)
            )
            empty_writer.parquet(target, "overwrite")
    for target, partition_path in partition_paths.items():
        files.hand_over_parts(spark, partition_path, target)
        files.write_text(spark, f"{target}/{files.SUCCESS_FILE}", "")
    files.remove_temp_folder(spark, staging_path)


def _compression_options(df: DataFrame) -> dict[str, str]:
    """Return write options with the session's Parquet codec, or zstd for compact files if unset."""
    return {
        "compression": df.sparkSession.conf.get(
            "spark.sql.parquet.compression.codec", "zstd"
        )
    }


def _check_replaceable(spark: SparkSession, path: str) -> None:
    if files.contains_non_spark_files(spark, path):
        raise FileExistsError(
            f"{path} is not a saved table, so it will not be replaced"
        )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a table written by `write_table`. CSV does not store types, so it requires `schema`."""
    if not files.is_complete(spark, path):
        raise MissingTableError(
            f"No complete table at {path}; run the job that saves it first"
        )
    reader = spark.read.format(fmt)
    if fmt == "csv":
        if schema is None:
            raise ValueError("A CSV table can only be reloaded with its schema")
        reader = reader.options(**csv_files.READ_OPTIONS, lineSep="\n", mode="FAILFAST")
    return reader.load(path, schema=schema)


class OutputFolder:
    """Manages named tables under `path`, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = str(path).rstrip("/") if path else scratch_folder(spark, "output")
        self._opened: dict[str, DataFrame] = {}
        self._writing: dict[str, Future] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return files.is_complete(self.spark, self.path(name))

    def save(
        self, name: str, df: DataFrame | SplitOutput, fmt: str = "parquet"
    ) -> DataFrame:
        """Overwrite table `name` and return a DataFrame backed by the written files."""
        table_names = [name, df.aside] if isinstance(df, SplitOutput) else [name]
        for table_name in table_names:
            self._opened.pop(table_name, None)
        if isinstance(df, SplitOutput):
            write_split_tables(df.rows, df.flag, *map(self.path, table_names))
            df = df.rows.drop(df.flag)
        else:
            write_table(df, self.path(name), fmt)
        for table_name in table_names:
            self._opened[table_name] = read_table(
                self.spark, self.path(table_name), df.schema, fmt
            )
        return self._opened[name]

    def save_all(
        self,
        builders: Mapping[str, Callable[[], DataFrame | SplitOutput]],
        fmt: str = "parquet",
    ) -> dict[str, DataFrame]:
        """Build and save tables concurrently to improve cluster utilization.

        A builder may `read` tables listed before its own, blocking until they are written.
        """

        def build_and_save(name: str) -> DataFrame:
            self.spark.sparkContext.setJobDescription(name)
            return self.save(name, builders[name](), fmt)

        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            for name in builders:
                thread_target = inheritable_thread_target(self.spark)(build_and_save)
                self._writing[name] = pool.submit(thread_target, name)
        futures = {name: self._writing.pop(name) for name in builders}
        return {name: future.result() for name, future in futures.items()}

    def read(self, name: str) -> DataFrame:
        """Read a table saved by this instance, or a Parquet table from a previous run."""
        if future := self._writing.get(name):
            return future.result()
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.path(name))
        return self._opened[name]

    def save_text(self, name: str, text: str) -> None:
        files.write_text(self.spark, self.path(name), text)

    def read_text(self, name: str) -> str | None:
        return files.read_text(self.spark, self.path(name))
