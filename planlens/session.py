"""Spark session setup, tuned for this dataset. The library also works with any other session."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression doubles the time to build a query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Required for correct results and skew handling, so jobs apply these to any session they are given.
REQUIRED_SETTINGS = {
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Match from_json: when an object has duplicate keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Page and CSV file rows can reach 100 kB each, so the default batch size of 4096 is too large.
READER_BATCH_SIZE_CONF = "spark.sql.parquet.columnarReaderBatchSize"
MAX_READER_BATCH_ROWS = 512

SQL_DEFAULTS = REQUIRED_SETTINGS | {
    "spark.sql.session.timeZone": "UTC",
    READER_BATCH_SIZE_CONF: str(MAX_READER_BATCH_ROWS),
    # The tables compress 10-40x, so file sizes greatly underestimate the data size.
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "64m",
    # Keep a few thousand sketches per task in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming state holds every page key, which is too much to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` override ``SQL_DEFAULTS``."""
    builder = SparkSession.builder.config(map=STARTUP_SETTINGS | (settings or {}))
    spark = (
        (builder.master(master) if master else builder)
        .appName("planlens")
        .getOrCreate()
    )
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def apply_required_settings(spark: SparkSession) -> None:
    """Apply ``REQUIRED_SETTINGS`` and cap the Parquet reader batch size on any existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    if int(spark.conf.get(READER_BATCH_SIZE_CONF)) > MAX_READER_BATCH_ROWS:
        spark.conf.set(READER_BATCH_SIZE_CONF, MAX_READER_BATCH_ROWS)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks don't leave cores idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value() -> None:
    """Pickle this package's task functions by value so that executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
