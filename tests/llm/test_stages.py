import pytest
from pyspark.sql.functions import coalesce, col, lit, raise_error, when

from chargebook.llm.stages import run_stages
from tests.llm.corpora import documents, collect_sorted_ids


def test_pipeline_resumes_after_failure_and_restarts_when_corpus_changes(
    spark, tmp_path, output
):
    def run_pipeline(failing_stage=None):
        def make_stage(stage_id):
            def stage(spark, docs, corpus_dir):
                executed_stages.append(stage_id)
                failure = when(
                    lit(stage_id == failing_stage), raise_error("stopped by the test")
                )
                return docs.where(coalesce(failure, col("doc_id") != stage_id))

            return f"without_{stage_id}", stage

        executed_stages = []
        return (
            collect_sorted_ids(
                run_stages(spark, [*map(make_stage, range(1, 6))], tmp_path, output)
            ),
            executed_stages,
        )

    table_path = str(tmp_path / "documents.parquet")
    documents(spark, [(doc_id, "text") for doc_id in range(7)]).write.parquet(
        table_path
    )
    with pytest.raises(Exception, match="stopped by the test"):
        run_pipeline(failing_stage=4)
    assert run_pipeline() == ([0, 6], [4, 5])
    assert run_pipeline() == ([0, 6], [])
    documents(spark, [(9, "text")]).write.parquet(table_path, mode="append")
    assert run_pipeline() == ([0, 6, 9], [1, 2, 3, 4, 5])
