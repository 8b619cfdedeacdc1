"""Spark session builder and the recommended configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    _FORCE_SKEW_JOIN_CONF: "true",
    # Prefer shuffled hash join to sort-merge join when every partition's runtime size fits this.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Use RocksDB because live balances keep one state row per member, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The jobs share many subplans. These two settings let them reuse the compiled code as well.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("punchcard")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Let AQE split skewed join partitions even when that requires an extra shuffle.

    Many jobs join and then aggregate on the same key, so one shuffle serves both steps. By default
    Spark leaves such a join skewed to avoid a second shuffle. An explicit session setting is not
    overridden.
    """
    if spark.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_CONF, "true")
