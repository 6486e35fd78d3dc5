"""Recommended Spark session configuration and library-specific settings."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.chargebook.rowsPerTask"
BYTES_PER_BATCH = "spark.chargebook.bytesPerBatch"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Row-level lookups by member or provider rely on adaptive execution to split skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each posting micro-batch uses many generated classes; keep them cached for the next batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings. The master is left to `spark-submit`."""
    settings = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("chargebook").config(map=settings).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    """Configure the caller's session with the only setting required for correct results.

    Spark 4.1 skips the shuffle after a union of identically partitioned inputs. A plan that uses an
    aggregate over such a union twice can then return duplicate keys. Any ledger table with
    appended rows is read as a union.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum bytes of pending files that a stream reads per micro-batch."""
    return int(spark.conf.get(BYTES_PER_BATCH, str(64 * 2**30)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group, such as one member's rows, is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor() as pool:
        # Each thread needs its own copy of the job properties, since Spark mutates them as it runs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
