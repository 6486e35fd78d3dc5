"""Near-duplicate detection that clusters 64-bit SimHash fingerprints by Hamming distance."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lower, lpad, struct
from xxhash import xxh64_intdigest

from chargebook.llm.components import find_connected_components
from chargebook.llm.corpus import filter_kept_documents, read_documents, text_hash
from chargebook.llm.hamming import find_hamming_pairs
from chargebook.llm.workers import make_text_udf
from chargebook.session import apply_required_settings
from chargebook.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_lookup,
)

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

_SEED = 42


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, only A-Z are lowercased, and every occurrence of a shingle
    counts. A text with fewer than `shingle_words` words is a single shingle, and a text with no
    words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, hex `fingerprint`, `component_id`, `kept` and `text_hash` for every row.

    Fingerprints within Hamming distance `max_distance` share an edge. `component_id` is the
    smallest id in the connected component, and is null only if all its ids are null. The document
    with that id is marked `kept`, including its duplicate rows; if different texts share the id,
    only one is marked. Null and blank texts have fingerprint 0, which is matched like any other.
    """

    def compute_fingerprints(texts: list[str]) -> pa.Array:
        return pa.array([simhash(text, shingle_words) for text in texts], pa.int64())

    apply_required_settings(docs.sparkSession)
    simhash_udf = make_text_udf(docs.sparkSession, compute_fingerprints, "long")
    hashed = materialize(
        docs.select("doc_id", text_hash(), simhash_udf("text").alias("fingerprint"))
    )
    doc_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")

    # Deduplicate fingerprints so that the pair search processes each only once.
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(doc_key).alias("first"), count("*").alias("rows")
        )
    )
    edges = find_hamming_pairs(distinct.select("fingerprint"), max_distance)
    roots = broadcast_if_small(
        find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    )
    with_roots = distinct.join(roots, "fingerprint", "left")
    members = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )

    components = members.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("rows").alias("size")
    )
    duplicates = members.join(
        materialize_lookup(components.where(col("size") > 1)), "root"
    )
    canonical_docs = materialize_lookup(duplicates.select("fingerprint", "leader"))
    canonical_key = coalesce("leader", doc_key)
    return hashed.join(canonical_docs, "fingerprint", "left").select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == doc_key).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep one row per component found by `find_near_duplicates`, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its duplicate cluster."""
    return find_near_duplicates(read_documents(spark, corpus_dir)).drop("text_hash")
