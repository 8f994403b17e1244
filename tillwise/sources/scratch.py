"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame materialized by this application to its scratch folder.
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# DataFrames to drop when this thread's innermost `scratch_scope` exits.
_scoped_dataframes: ContextVar[set[DataFrame]] = ContextVar("scoped")


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Falls back to the system temp directory in local mode only.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is deleted on application exit."""
    path = f"{shared_folder(spark)}/tillwise-{label}-{uuid.uuid4().hex}"
    files.make_temp_folder(spark, path)
    return path


def materialize(df: DataFrame, label: str, bulky: bool = False) -> DataFrame:
    """Eagerly write `df` to Parquet and read it back, truncating its lineage.

    Use this for results that are read multiple times. Unlike a cache, it survives executor loss
    and gives downstream queries column pruning and accurate size statistics for join planning.
    Set `bulky` to use stronger compression for large data, such as full text columns.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, label)
    df.write.parquet(f"{folder}/rows", compression="zstd" if bulky else None)
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _materialized_folders[materialized_df] = folder
    _scoped_dataframes.get(set()).add(materialized_df)
    return materialized_df


def drop_materialized(df: DataFrame) -> None:
    """Delete the files backing a `materialize` result. It must not be read afterwards."""
    files.remove_temp_folder(df.sparkSession, _materialized_folders.pop(df))


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], None]]:
    """Drop the DataFrames this thread materializes in the block when it exits, even on error.

    Yields a function that retains one of these DataFrames by moving it to the enclosing scope.
    """
    scope_dfs = set()
    parent_scope_dfs = _scoped_dataframes.get(set())

    def retain(df: DataFrame) -> None:
        scope_dfs.remove(df)
        parent_scope_dfs.add(df)

    token = _scoped_dataframes.set(scope_dfs)
    try:
        yield retain
    finally:
        _scoped_dataframes.reset(token)
        for df in scope_dfs:
            if df in _materialized_folders:
                drop_materialized(df)
