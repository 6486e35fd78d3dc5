"""Test that columnar counts and sums of stored rows match Spark's row-based aggregation."""

import pytest
from pyspark.sql import functions as F

from chargebook.sources.ledger import Draft
from chargebook.sources.subtotals import Subtotals
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.conditions import override_split_threshold


@pytest.mark.parametrize("keys", [["id"], ["id", "name", "blank"]])
def test_arrow_subtotals_of_patched_table_match_spark_aggregation(
    spark, tmp_path, keys
):
    df = spark.range(0, 60, numPartitions=2).selectExpr(
        "nullif(id % 4, 3) AS id",
        "get(array('', 'é😀 ', 'a'), id % 5) AS name",
        "CAST(NULL AS STRING) AS blank",
        "CAST(get(array(999999999999999.9999, -0.0001), id % 4) AS DECIMAL(19, 4)) AS amount",
    )
    draft = Draft.of_folder(spark, tmp_path / "a b+é")
    draft.replace("rows", df)
    draft.append("rows", df.limit(0))
    draft.replace_groups(
        "rows", spark.range(1, 3), df.where("id = 1 AND name > ''"), None
    )
    ledger = draft.publish()
    agg_spec = Subtotals(keys, ["amount"], ["name", "blank"])
    with override_split_threshold(spark, 7):
        actual = ledger.subtotals("rows", agg_spec)
    expected = agg_spec.of(ledger.table("rows"), ["hdfs://a/b"])
    assert "MapInArrow" in get_physical_plan(
        actual
    ) and "MapInArrow" not in get_physical_plan(expected)
    assert actual.dtypes == expected.dtypes
    assert collect_sorted_rows(
        actual.groupBy(keys).agg(*map(F.sum, actual.columns[-3:]))
    ) == collect_sorted_rows(expected)
