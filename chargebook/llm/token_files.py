"""Store a tokenized corpus as Parquet with `doc_id`, `n_tokens` and a `token_ids` array.

Files, row groups and pages are sorted by `doc_id`, and every column has a page index. Looking up a
few documents decodes only their pages, and reading only lengths skips the token data.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    size,
)

from chargebook.llm.corpus import read_table
from chargebook.llm.tokens import token_ids
from chargebook.llm.workers import prepare_workers
from chargebook.operators.ordered import OrderedGroups
from chargebook.sources.scratch import materialize, new_scratch_path

_SCHEMA = "doc_id long, n_tokens long, token_ids array<int>"
_ENCODINGS = ("dictionary", "delta")


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary: str | None = None,
    eos_id: int = 1,
    encoding: str = "dictionary",
    row_group_bytes: int = 2**23,
    page_bytes: int = 2**18,
) -> None:
    """Write each row's token ids, followed by `eos_id`, to a new directory sorted by `doc_id`.

    Null or empty text produces only the EOS token. Null `doc_id` values sort first, and rows with
    the same `doc_id` keep their input order. Empty input produces a readable, empty dataset.
    """
    if encoding not in _ENCODINGS:
        raise ValueError(f"encoding must be one of {_ENCODINGS}")
    indexed_docs = docs.select(
        col("doc_id").cast("long"), monotonically_increasing_id().alias("row"), "text"
    )
    # Range partitioning samples its input in an extra pass, so run the costly tokenization after it.
    sorted_docs = indexed_docs.repartitionByRange("doc_id", "row").sortWithinPartitions(
        "doc_id", "row"
    )
    ids = concat(token_ids(docs.sparkSession, "text", vocabulary), array(lit(eos_id)))
    tokenized = sorted_docs.select("doc_id", ids.alias("token_ids"))
    parquet_options = {
        # Version 2 pages delta-encode integer columns that are not dictionary-encoded.
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": False,
        "parquet.enable.dictionary#token_ids.list.element": encoding == "dictionary",
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        "parquet.page.row.count.limit": 1024,
        # Row sizes vary widely, so check the page size more often than the default of 100 rows.
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 16,
    }
    with_counts = tokenized.select(
        "doc_id", size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )
    with_counts.write.options(**parquet_options).parquet(
        str(output_dir), compression="zstd"
    )


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read token files. Filters on `doc_id` or `n_tokens` prune row groups and pages."""
    return spark.read.schema(_SCHEMA).parquet(str(token_dir))


def describe_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return each document's start offset in the global token stream, length and checksum.

    `ids_crc32` is the CRC-32 of its token ids as little-endian 32-bit integers.
    """
    prepare_workers(spark)
    doc_stats = read_token_files(spark, token_dir).select(
        "doc_id",
        "_metadata.file_name",
        "_metadata.row_index",
        "n_tokens",
        arrow_udf(_crc32_checksums, "long")("token_ids").alias("ids_crc32"),
    )
    ordered = OrderedGroups.of(
        materialize(doc_stats), [], ["doc_id", "file_name", "row_index"]
    )
    with_end_offsets = ordered.with_running_sums(end=col("n_tokens")).rows()
    start = col("end") - col("n_tokens")
    return with_end_offsets.select(
        "doc_id", start.alias("start"), "n_tokens", "ids_crc32"
    )


def tokenize_documents(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write a corpus as token files and return the stored offsets, lengths and checksums."""
    token_dir = output_dir or new_scratch_path(spark)
    write_token_files(read_table(spark, corpus_dir, "documents"), token_dir, vocabulary)
    return describe_token_files(spark, token_dir)


def _crc32_checksums(lists: pa.Array) -> pa.Array:
    ids = lists.values.to_numpy().astype("<u4")
    bounds = pairwise(lists.offsets.to_pylist())
    return pa.array([zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64())
