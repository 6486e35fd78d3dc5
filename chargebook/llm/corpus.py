"""Helpers for reading corpus tables, assigning folds, joining labels and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, crc32, struct, xxhash64

from chargebook.llm.selection import join_with_prefilter
from chargebook.session import apply_required_settings
from chargebook.sources.scratch import materialize


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    apply_required_settings(spark)
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if it has too few partitions to use every core."""
    docs_df = read_table(spark, corpus_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs_df.repartition(parallelism)
        if docs_df.rdd.getNumPartitions() < parallelism
        else docs_df
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `crc32(doc_id) % num_folds` equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def join_labels(docs_df: DataFrame, labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return the documents labelled 0 or 1 in `label_col`, with that value as `label`.

    Conflicting labels for a document resolve to 1.
    """
    by_document = labels_df.where(col(label_col).isin(0, 1)).groupBy(
        col("doc_id").alias("marked")
    )
    doc_labels_df = materialize(
        by_document.agg(F.max(label_col).cast("int").alias("label"))
    )
    unlabelled_df = docs_df.drop("marked", "label")
    return join_with_prefilter(
        unlabelled_df, unlabelled_df["doc_id"], doc_labels_df
    ).drop("marked")


def text_hash() -> Column:
    """Hash `text` to distinguish documents whose `doc_id` is null or duplicated."""
    return xxhash64("text").alias("text_hash")


def identity(docs_df: DataFrame) -> Column:
    """Return a null-safe composite join key of `doc_id` and `text_hash`."""
    return struct(docs_df["doc_id"], xxhash64(docs_df["text"]).alias("text_hash"))


def filter_kept_documents(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the documents flagged as `kept` in `decisions_df`, with all their columns.

    `decisions_df` must have the `doc_id` and `text_hash` of every row. The result is deduplicated
    on that key.
    """
    doc_decisions_df = decisions_df.groupBy(
        struct("doc_id", "text_hash").alias("identity")
    ).agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    rejected_or_duplicate_df = materialize(
        doc_decisions_df.where(~col("kept") | (col("rows") > 1))
    )
    unique_docs_df = join_with_prefilter(
        docs_df, identity(docs_df), rejected_or_duplicate_df, "left_anti"
    )
    duplicate_keys_df = rejected_or_duplicate_df.where("kept")
    if duplicate_keys_df.isEmpty():
        return unique_docs_df
    duplicates_df = join_with_prefilter(
        docs_df, identity(docs_df), duplicate_keys_df, "left_semi"
    )
    return unique_docs_df.union(duplicates_df.dropDuplicates(["doc_id", "text"]))
