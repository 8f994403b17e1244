"""Shared sources, sinks and deduplication helpers for the streaming jobs.

No job uses a watermark, because orders, returns and duplicates arrive weeks or months late and
must still be handled. Jobs therefore need the full history of lines, orders or visits. That history
is appended to plain Parquet tables and combined with each micro-batch through batch joins and
aggregations, which process rows in bulk and can spill to disk. Only the running totals are kept in
Spark's state store, by a second query that streams the output files of the first.

Spark replays an unfinished batch with the same batch ID, and every sink is idempotent, so a
restart neither loses nor duplicates data.
"""

from collections.abc import Callable, Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from tillwise.operators.sizing import SHUFFLE_PARTITIONS
from tillwise.session import STATE_STORE_SETTINGS
from tillwise.sources import files, partitions
from tillwise.sources.schemas import SCHEMAS, to_ddl
from tillwise.sources.store import write_table

RESULT_TABLE = "table"

Transform = Callable[[DataFrame], DataFrame]

_START_LOCK = Lock()
_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def read_inbox(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream Parquet files recursively from `<inbox>/<table>` using the table's schema."""
    reader = files.create_stream_reader(spark).schema(to_ddl(SCHEMAS[table]))
    return reader.parquet(f"{inbox}/{table}", recursiveFileLookup=True)


class MicroBatch(NamedTuple):
    """A micro-batch's rows and ID, with access to the batch-partitioned tables under `folder`."""

    rows: DataFrame
    number: int
    folder: str

    def earlier(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the rows previous batches appended to a table, using the schema of `template_df`."""
        spark = self.rows.sparkSession
        path = f"{self.folder}/{name}"
        files.make_folder(spark, path)
        table_df = spark.read.schema(
            StructType([*template_df.schema]).add("batch", "long")
        ).parquet(path)
        return table_df.filter(F.col("batch") < self.number).drop("batch")

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Idempotently append `df` to a table and read back the written partition."""
        spark = self.rows.sparkSession
        staging_path = f"{self.folder}/staged/{name}/{self.number}"
        partition_path = f"{self.folder}/{name}/batch={self.number}"
        # The downstream query must not see files that a replay would rewrite under different names.
        if not files.is_complete(spark, staging_path):
            write_table(df, staging_path)
        files.hand_over_parts(spark, staging_path, partition_path)
        return spark.read.schema(df.schema).parquet(partition_path)


class StreamJob:
    """A chain of streaming queries, each maintaining a Parquet table under `folder`.

    The result is written to `<folder>/table`, and checkpoints to `<folder>/checkpoint`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._writers: dict[str, DataStreamWriter] = {}
        self._schemas: dict[str, StructType] = {}

    def append(self, name: str, stream_df: DataFrame) -> DataFrame:
        """Append `stream_df` to a table with Spark's file sink and return the table as a stream."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", self._path(name)
        )
        self._add(name, stream_df.schema, writer)
        return self._follow(name)

    def append_batches(
        self,
        name: str,
        stream_df: DataFrame,
        transform: Callable[[MicroBatch], DataFrame],
        schema: StructType,
    ) -> DataFrame:
        """Like `append`, but apply `transform` to each micro-batch. `stream_df` must be stateless."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Size-based AQE coalescing puts too many rows in each task. This only affects the query's session.
            batch_df.sparkSession.conf.set(_COALESCE_PARTITIONS_KEY, "false")
            batch = MicroBatch(batch_df, batch_id, self.folder)
            batch.append(
                name,
                transform(batch).select(*(_cast_to_field(field) for field in schema)),
            )

        self._add(name, schema, stream_df.writeStream.foreachBatch(write_batch))
        return self._follow(name)

    def upsert(
        self, totals_df: DataFrame, keys: Sequence[str], partition_col: Column
    ) -> None:
        """Upsert an aggregation into the result table by `keys`, rewriting affected partitions."""

        def write_batch(batch_df: DataFrame, _: int) -> None:
            partitions.upsert(
                batch_df.select("*", partition_col), self._path(RESULT_TABLE), keys
            )

        self._add(
            RESULT_TABLE,
            totals_df.schema,
            _foreach_batch_writer(totals_df, "update", write_batch),
        )

    def rebuild(self, totals_df: DataFrame, transform: Transform, schema: str) -> None:
        """After each batch, apply `transform` to the full aggregation and overwrite the result."""

        def write_batch(batch_df: DataFrame, _: int) -> None:
            # Materialize the batch first so that state advances even if `transform` reads no rows.
            batch_df.count()
            write_table(transform(batch_df), self._path(RESULT_TABLE))

        self._add(
            RESULT_TABLE,
            StructType.fromDDL(schema),
            _foreach_batch_writer(totals_df, "complete", write_batch),
        )

    def read(self, name: str = RESULT_TABLE) -> DataFrame:
        """Read a table's current contents, excluding its partition column."""
        schema = self._schemas[name]
        return (
            self.spark.read.schema(schema)
            .parquet(self._path(name))
            .select(*schema.names)
        )

    def start(
        self, state_partitions: int | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Start or resume all queries with a Spark trigger, such as `processingTime="1 minute"`.

        `state_partitions` defaults to the shuffle partition count and is fixed after the first start.
        """
        return [self._start(name, state_partitions, trigger) for name in self._writers]

    def catch_up(self, state_partitions: int | None = None) -> list[StreamingQuery]:
        """Process all data that has arrived since the last run and return the finished queries."""
        queries = []
        for name in self._writers:
            queries.append(self._start(name, state_partitions, {"availableNow": True}))
            queries[-1].awaitTermination()
        return queries

    def _start(
        self, name: str, state_partitions: int | None, trigger: dict
    ) -> StreamingQuery:
        # These settings have no per-query options; a query copies them from the session at startup.
        conf = self.spark.conf
        with _START_LOCK:
            original_partitions = conf.get(SHUFFLE_PARTITIONS)
            unset_keys = [
                key for key in STATE_STORE_SETTINGS if conf.get(key, None) is None
            ]
            conf.set(SHUFFLE_PARTITIONS, state_partitions or original_partitions)
            try:
                for key in unset_keys:
                    conf.set(key, STATE_STORE_SETTINGS[key])
                return self._writers[name].trigger(**trigger).start()
            finally:
                conf.set(SHUFFLE_PARTITIONS, original_partitions)
                for key in unset_keys:
                    conf.unset(key)

    def _add(self, name: str, schema: StructType, writer: DataStreamWriter) -> None:
        files.make_folder(self.spark, self._path(name))
        self._schemas[name] = schema
        self._writers[name] = writer.option(
            "checkpointLocation", self._path(f"checkpoint/{name}")
        )

    def _follow(self, name: str) -> DataFrame:
        reader = files.create_stream_reader(self.spark).schema(self._schemas[name])
        return reader.parquet(self._path(name), recursiveFileLookup=True)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def _cast_to_field(field: StructField) -> Column:
    return F.col(field.name).cast(field.dataType)


def _foreach_batch_writer(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Cache the batch, as `write_batch` may read it repeatedly. Lost blocks are recomputed."""
        try:
            write_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(
        write_cached_batch
    )


def deduplicate_new_rows(
    df: DataFrame,
    seen_df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[str], Column] = F.first,
) -> DataFrame:
    """Deduplicate `df` by `keys`, excluding keys already in `seen_df`. Nulls compare as equal.

    `agg_func` selects the values of non-key columns. Duplicates are reduced map-side, and seen keys
    are unioned into the aggregation as marker rows, which avoids an anti join and its sort.
    """
    non_key_aggs = [
        agg_func(name).alias(name) for name in df.columns if name not in keys
    ]
    return (
        df.unionByName(
            seen_df.select(*keys, F.lit(True).alias("_seen")), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(F.max("_seen").alias("_seen"), *non_key_aggs)
        .filter(F.isnull("_seen"))
        .select(*df.columns)
    )


def union_with_is_new_flag(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union both DataFrames, adding an `is_new` column that flags rows from `new_df`."""
    return existing_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
