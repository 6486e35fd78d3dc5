"""End-to-end corpus pipeline tests. The toxic term used here is a made-up word."""

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted_ids,
    generate_text,
)


def write_corpus(spark, corpus_dir, docs, labels, benchmark):
    tables = {
        "documents": documents(spark, docs),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(benchmark, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return tables["documents"].columns


def test_each_stage_removes_only_expected_documents(spark, tmp_path, output):
    clean = [(n, generate_text(n, 60), "en") for n in range(100, 400)]
    toxic = [(n, f"{generate_text(n, 60)} zorpish", "en") for n in range(400, 480)]
    original = generate_text(500, 9000)
    item = generate_text(501, 30)
    injected = [
        (500, original, "en"),
        (501, original.replace(" ", "", 1), "en"),
        (502, f"{original.upper()} postscript", "en"),
        (503, f"{generate_text(502, 900)} {item} {generate_text(503, 900)}", "en"),
    ]
    labels = [(row[0], int(row in toxic)) for row in (*clean[:250], *toxic[:60])]
    docs = [*EDGE_CASE_ROWS, *clean, *toxic, *injected]
    columns = write_corpus(spark, tmp_path, docs, labels, [(1, item)])
    packed_df = corpus_pipeline.run(spark, str(tmp_path), output)

    removed_by_stage = {
        "toxicity": range(400, 480),
        "exact_dedup": [1, 2, 8, 501, 2**62, None, None],
        "near_dedup": [502],
        "decontamination": [503],
    }
    remaining_ids = collect_sorted_ids(docs)
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        *removed_by_stage,
        "packing",
    ]
    for name, doc_ids in removed_by_stage.items():
        for doc_id in doc_ids:
            remaining_ids.remove(doc_id)
        stage_df = spark.read.parquet(f"{output}/{name}.parquet")
        assert (
            stage_df.columns == columns
            and collect_sorted_ids(stage_df) == remaining_ids
        ), name
    assert collect_sorted_ids(packed_df.where("piece = 0")) == remaining_ids


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
