"""SparkSession builder and configuration tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when one side's partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A map-building job generates several hundred classes, most of which are reused across stages.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Share one class loader across sessions so restarted streams can also reuse those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column triples the time to build a query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# The streams never evict reports from state, so on a cluster it is stored off-heap in RocksDB.
CLUSTER_SETTINGS = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each executor hosts dozens of state stores, so limit the memory and disk they preallocate.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Tuned for local mode, where files are small, tasks are short and GC pauses are acceptable.
LOCAL_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g",
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on `local_cores` threads, or on the spark-submit master if unset."""
    builder = SparkSession.builder.appName("districtlens").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    else:
        builder = builder.config(map=CLUSTER_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
