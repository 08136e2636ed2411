"""A Spark session configured for the jobs. The library also works in any existing session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Indicator windows and scoring are CPU-intensive, so preserve parallelism for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One chain of window functions generates dozens of classes, thrashing the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Streaming queries keep per-symbol state indefinitely. RocksDB stores it on disk, off the JVM heap.
ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    local_cores: int | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    With ``local_cores``, the session runs in local mode with one shuffle partition per core.
    Otherwise, the master and all sizing come from ``spark-submit`` and the cluster's defaults, and
    streaming queries use ``ROCKSDB_STATE_OPTIONS``. ``options`` override all other settings.
    """
    builder = SparkSession.builder.appName("tickertide").config(map=_OPTIONS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    else:
        builder = builder.config(map=ROCKSDB_STATE_OPTIONS)
    return builder.config(map=dict(options or {})).getOrCreate()
