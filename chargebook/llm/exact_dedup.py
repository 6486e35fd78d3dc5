"""Whitespace-insensitive exact deduplication using counting quotient filters and byte comparison.

Each partition counts its fingerprints in one filter per shard of the fingerprint range, and the
filters are then merged by shard. A document whose fingerprint occurs once is unique. Only the
remaining texts are shuffled and compared byte for byte, so a hash collision never groups distinct
texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from chargebook.llm.corpus import (
    identity,
    filter_kept_documents,
    read_documents,
    text_hash,
)
from chargebook.llm.quotient_filter import CountingQuotientFilter
from chargebook.llm.selection import join_with_prefilter
from chargebook.llm.workers import prepare_workers
from chargebook.session import apply_required_settings, shuffle_partitions
from chargebook.sources.scratch import (
    materialize,
    materialize_lookup,
    materialize_parquet,
)

_ROWS_PER_SHARD = 2**21
_MIN_SHARD_BITS = 6
_DUPLICATES_PER_SALT = 64


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 56) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash` for each row.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
    blank texts form one group. `text_sha256` is the hash of this normalized text. Exactly one row
    per group is `kept`, even among identical rows: the one with the most characters, with ties
    broken by smallest ID (nulls last).

    Lowering `fingerprint_bits` shrinks the filters but compares more texts. The result is the same.
    """
    if not 1 <= fingerprint_bits <= 63:
        raise ValueError("fingerprint_bits must be from 1 to 63")
    apply_required_settings(docs.sparkSession)
    hashed = docs.select(
        "doc_id", text_hash(), sha2(_normalized_content(docs), 256).alias("text_sha256")
    )
    fingerprint = shiftrightunsigned(xxhash64("text_sha256"), 64 - fingerprint_bits)
    digests = materialize_parquet(hashed.withColumn("fingerprint", fingerprint))
    duplicate_fingerprints = materialize_lookup(
        find_duplicate_fingerprints(digests, fingerprint_bits)
    )

    unique = digests.join(
        duplicate_fingerprints, "fingerprint", "left_anti"
    ).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    verified = _group_candidates_by_content(
        docs, digests.join(duplicate_fingerprints, "fingerprint")
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_hash"]
    return unique.select(columns).union(verified.select(columns))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the canonical document and duplicate group size for each document in the corpus."""
    return find_exact_duplicates(read_documents(spark, corpus_dir)).drop("text_hash")


def find_duplicate_fingerprints(df: DataFrame, bits: int) -> DataFrame:
    """Return each duplicated `fingerprint` of width `bits`, with its count in `sightings`."""
    shard_bits = max(_MIN_SHARD_BITS, (df.count() // _ROWS_PER_SHARD).bit_length())
    stored_bits = max(bits - shard_bits, 0)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [batch["fingerprint"].to_numpy() for batch in batches]
        if not arrays:
            return
        fingerprints, counts = np.unique(np.concatenate(arrays), return_counts=True)
        shards, shard_starts = np.unique(fingerprints >> stored_bits, return_index=True)
        suffixes = fingerprints & ((1 << stored_bits) - 1)
        parts = zip(
            np.split(suffixes, shard_starts[1:]), np.split(counts, shard_starts[1:])
        )
        filters = [
            CountingQuotientFilter.of(*part, stored_bits).to_bytes() for part in parts
        ]
        yield pa.record_batch({"shard": shards, "filter": filters})

    def merge_filters(shard: pa.Table) -> pa.Table:
        filters = [
            CountingQuotientFilter.from_bytes(blob)
            for blob in shard["filter"].to_pylist()
        ]
        suffixes, counts = CountingQuotientFilter.merge(filters).entries()
        fingerprints = shard["shard"][0].as_py() << stored_bits | suffixes
        return pa.table(
            {"fingerprint": fingerprints[counts > 1], "sightings": counts[counts > 1]}
        )

    prepare_workers(df.sparkSession)
    filters = df.select("fingerprint").mapInArrow(
        build_filters, "shard long, filter binary"
    )
    return filters.groupBy("shard").applyInArrow(
        merge_filters, "fingerprint long, sightings long"
    )


def _normalized_content(docs: DataFrame) -> Column:
    text = coalesce(docs["text"], lit(""))
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "").cast("binary")


def _group_candidates_by_content(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Group candidates by normalized bytes, using the filter counts to salt skewed groups."""
    max_salts = lit(shuffle_partitions(docs.sparkSession))
    num_salts = least(ceil(col("sightings") / _DUPLICATES_PER_SALT), max_salts)
    candidate_ids = candidates.select(
        struct("doc_id", "text_hash").alias("identity"), num_salts.alias("salts")
    )
    texts = docs.select("doc_id", "text")
    candidate_docs = materialize(
        join_with_prefilter(
            texts, identity(texts), materialize(candidate_ids.distinct())
        ).select(
            "identity.*",
            "salts",
            _normalized_content(texts).alias("content"),
            coalesce(length("text"), lit(0)).alias("length"),
            monotonically_increasing_id().alias("row"),
        )
    )
    sort_key = struct(-col("length"), isnull("doc_id"), "doc_id", "text_hash", "row")
    groups = candidate_docs.groupBy("content", "salts").agg(
        count("*").alias("group_size"), F.min(sort_key).alias("best")
    )
    salted_groups = groups.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    salted_docs = candidate_docs.withColumn("salt", pmod(xxhash64("row"), col("salts")))
    # Force a sort-merge join: both sides hold full texts, so broadcasting on an estimate is unsafe.
    return salted_docs.join(
        salted_groups.hint("merge"), ["content", "salt"]
    ).withColumns(
        {
            "keep_id": col("best.doc_id"),
            "kept": col("row") == col("best.row"),
            "text_sha256": sha2("content", 256),
        }
    )
