"""Test that a batch's key set is computed once and reused for lookups."""

from chargebook.operators.probing import KeySet
from chargebook.schemas import POSTING_CALLS
from tests.compare import get_physical_plan


def test_lookup_does_not_rescan_batch(spark, output):
    spark.range(0, 4000, 2).write.parquet(output)
    matched_df = KeySet.of(spark.read.parquet(output), "id").pick(spark.range(10))
    assert "Scan parquet" not in get_physical_plan(matched_df)
    assert matched_df.count() == 5
