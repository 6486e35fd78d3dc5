import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chargebook.llm import selection
from chargebook.llm.corpus import filter_kept_documents, text_hash
from tests.compare import get_physical_plan
from tests.conditions import configured
from tests.llm.corpora import documents, collect_sorted_ids


def count_shuffled_text_rows(df: DataFrame) -> int:
    """Execute `df` and count shuffled rows that include the `text` column. AQE must be disabled."""

    def count_in_subtree(node) -> int:
        shuffles_text = (
            node.nodeName() == "Exchange" and "text" in node.schema().fieldNames()
        )
        row_count = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_text
            else 0
        )
        return row_count + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "blocks", [2**14, 1, 0], ids=["sparse", "crowded", "no bitmap"]
)
def test_prefiltered_join_result_is_independent_of_bitmap_size(
    spark, as_on_a_cluster, monkeypatch, blocks, how
):
    monkeypatch.setattr(selection, "_MAX_BLOCKS", blocks)
    rows = [(doc_id, "text") for doc_id in (*range(3000), 30, 31, None)]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["block", "bits", "place"], lit(""))
    )
    keys = range(0, 600_000, 30)
    keys_df = spark.range(keys.start, keys.stop, keys.step).selectExpr(
        "int(id) AS wanted"
    )
    joined = selection.join_with_prefilter(docs, docs["doc_id"], keys_df, how)
    expected = [row for row in rows if (row[0] in keys) != (how == "left_anti")]
    assert collect_sorted_ids(joined) == collect_sorted_ids(expected)
    assert joined.drop("wanted").columns == docs.columns
    assert ("Broadcast" in get_physical_plan(joined)) == (
        blocks > 0
    ) and "Python" not in get_physical_plan(joined)


def test_dropping_many_documents_avoids_shuffling_most_retained_text(
    spark, as_on_a_cluster
):
    docs = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(5000)])
    decisions = docs.select(
        "doc_id", text_hash(), (col("doc_id") % 10 > 0).alias("kept")
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        filtered = filter_kept_documents(docs, decisions)
        assert 500 <= count_shuffled_text_rows(filtered) < 700
    assert collect_sorted_ids(filtered) == [
        doc_id for doc_id in range(5000) if doc_id % 10
    ]


def test_filter_removes_duplicate_rows(spark, as_on_a_cluster):
    rows = [(doc_id, f"text {doc_id}") for doc_id in (*range(200), None)]
    docs = documents(spark, [*rows, *rows[100:], *rows[150:]])
    is_kept = ~(col("doc_id") % 2).eqNullSafe(1)
    filtered = filter_kept_documents(
        docs, docs.select("doc_id", text_hash(), is_kept.alias("kept"))
    )
    assert filtered.columns == docs.columns and collect_sorted_ids(filtered) == [
        *range(0, 200, 2),
        None,
    ]
