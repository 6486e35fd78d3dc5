"""Test harness for writing input files and running file-source streaming queries."""

from unittest import mock

import pytest

from chargebook import Ledger
from chargebook.sources.ledger import Draft
from tests.ledgers import write_rows


class FileStreamHarness:
    """Manage a landing directory and the streaming query that reads it."""

    def __init__(self, spark, start_stream, table, ledger_dir, base_dir):
        self.spark = spark
        self.stream = start_stream
        self.table = table
        self.ledger = ledger_dir
        self.landing = base_dir / "landing"
        self.output = str(base_dir / "output")
        self.deliveries = 0

    def deliver(self, rows):
        self.deliveries += 1
        staging_path = self.landing / f"_{self.deliveries}.parquet"
        write_rows(staging_path, self.table, rows)
        staging_path.rename(self.landing / f"{self.deliveries}.parquet")
        return self

    def run(self):
        self.stream(
            self.spark, str(self.landing), self.ledger, self.output
        ).awaitTermination()
        return Ledger.open(self.spark, self.output)

    def run_but_lose_progress(self):
        """Publish a batch and fail before the checkpoint commit, so the next run replays it."""
        original_publish = Draft.publish

        def publish_then_fail(draft):
            original_publish(draft)
            raise InterruptedError("stopped by the test")

        with mock.patch.object(Draft, "publish", publish_then_fail):
            with pytest.raises(Exception, match="stopped by the test"):
                self.run()
