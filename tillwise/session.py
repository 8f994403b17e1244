"""Build a SparkSession with the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_JOIN_STATE_FORMAT_KEY = "spark.sql.streaming.join.stateFormatVersion"

# The streams never drop late data, so their state must be able to grow beyond the JVM heap.
STATE_STORE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RECOMMENDED_SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    **STATE_STORE_SETTINGS,
}


def build_session(
    app_name: str = "tillwise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Cluster config and `settings` override the recommended defaults."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in RECOMMENDED_SQL_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if (
        spark.conf.get(_STATE_STORE_PROVIDER_KEY) == _ROCKSDB_PROVIDER
        and spark.conf.get(_JOIN_STATE_FORMAT_KEY, None) is None
    ):
        # Use one RocksDB instance per stream-stream join partition instead of four.
        spark.conf.set(_JOIN_STATE_FORMAT_KEY, "3")
    return spark
