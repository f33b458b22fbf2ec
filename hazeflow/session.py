"""Build a SparkSession tuned for these jobs. The library also works with any other session."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress to a few bytes, so even a small shuffle partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Write several day or batch partitions concurrently to avoid sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Keep streaming state on disk instead of the heap, and checkpoint only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reuse generated code across micro-batches and query restarts instead of recompiling it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column expression adds about a second per micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Long-running streams would otherwise keep the checkpoints of finished batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# For sessions that checkpoint to local disk, where Spark's default checkpoint file manager spawns
# several processes for every rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` override the defaults."""
    export_package_to_local_workers()
    builder = SparkSession.builder.appName("hazeflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def export_package_to_local_workers() -> None:
    """Add the package to ``PYTHONPATH`` so local Python workers can import it without installation."""
    project_root = str(Path(__file__).resolve().parents[1])
    sc = SparkContext._active_spark_context
    env = sc.environment if sc else os.environ
    paths = [path for path in env.get("PYTHONPATH", "").split(os.pathsep) if path]
    env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, project_root]))


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
