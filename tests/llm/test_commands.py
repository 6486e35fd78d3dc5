from chargebook.cli import main
from chargebook.llm.__main__ import COMMANDS


def test_cli_runs_corpus_job(spark, data_dir, output):
    options = ["--corpus-dir", str(data_dir / "sf0.001"), "--report-dir", output]
    main(
        ["pack_documents", *options, "--sequence-lengths", "256", "1024"],
        spark,
        COMMANDS,
    )
    packed_df = spark.read.parquet(output)
    assert (
        packed_df.where("piece = 0 AND sequence_length IN (256, 1024)").count() == 200
    )
