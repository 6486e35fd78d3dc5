"""A five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a session, the previous stage's output and the corpus directory, which also holds
`labels` and `benchmark`. The first four stages filter rows and leave all columns unchanged. Null
text is treated as empty, a null `doc_id` alone does not cause a row to be dropped, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from chargebook.cli import main
from chargebook.llm.corpus import read_table
from chargebook.llm.decontamination import drop_contaminated
from chargebook.llm.exact_dedup import drop_exact_duplicates
from chargebook.llm.packing import pack_texts
from chargebook.llm.simhash import drop_near_duplicates
from chargebook.llm.stages import run_stages
from chargebook.llm.toxicity import train_corpus_toxicity_model, drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, treating duplicates alike."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts differing only in whitespace, preferring the longest, then the lowest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, treating duplicates alike."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens and EOS token into sequences, returning one row per segment."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the final stage's output.

    Each output is written to `<stage>.parquet` in `output_dir`, or in a new scratch folder, and
    read back, so executor loss never recomputes an earlier stage. Rerunning with the same
    `output_dir` resumes after the last stage completed on the same input.
    """
    return run_stages(spark, STAGES, sf_dir, output_dir)


if __name__ == "__main__":
    main(commands=[run])
