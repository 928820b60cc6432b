"""Build a SparkSession tuned for these jobs. Any other session also works and is left unchanged."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings take effect only if set before Spark starts.
STARTUP_SETTINGS = {
    "spark.app.name": "tradeloom",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A report generates more classes than the default cache size of 100, and the next study's report reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression takes longer than planning a wide panel.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These defaults apply only where neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, which makes scanning a 41-column panel five times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Lookups too large to broadcast need a shuffle join, which is skewed: one country can hold a third of the rows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep state per response and per product flow, which does not fit in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` overrides both ``STARTUP_SETTINGS`` and ``SQL_DEFAULTS``."""
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
