"""Helpers for running code with Spark config overrides or injected failures."""

import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from chargebook.session import ROWS_PER_TASK
from chargebook.sources import files


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_split_threshold(
    spark: SparkSession, group_size: int
) -> AbstractContextManager[None]:
    """Set the group split threshold and stop AQE from coalescing the small partitions."""
    min_partition_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    return configured(
        spark, {ROWS_PER_TASK: str(group_size), min_partition_size_key: "500b"}
    )


@contextmanager
def stopped_before_publishing() -> Iterator[None]:
    """Fail a job after it writes all its data but before it publishes the new version."""
    with mock.patch.object(
        files, "rename", side_effect=InterruptedError("stopped by the test")
    ):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def wait_until(condition: Callable[[], bool], timeout_seconds: int = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.2)
