"""Detect benchmark contamination in documents using the MinHash search in `item_index`.

If the benchmark fits in a single index, it is broadcast and the documents are scanned once without
a shuffle. Larger benchmarks are split into parts, indexed in parallel and kept distributed. In that
case the documents are sketched once, keys that pass a bounded-size broadcast prefilter are joined
to the index, and candidates are verified in a second scan. Both strategies return the same result,
and in both the number of corpus scans is independent of the benchmark size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    inline,
    make_valid_utf8,
    octet_length,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from chargebook.llm.corpus import identity, read_documents, read_table
from chargebook.llm.count_min import CountMinSketch
from chargebook.llm.item_index import (
    MATCHES_TYPE,
    ItemIndex,
    Partition,
    SearchSettings,
    shingles_by_width,
    sketch_keys,
    verify_candidates,
)
from chargebook.llm.selection import join_with_prefilter
from chargebook.llm.workers import to_strings, prepare_workers, make_text_udf
from chargebook.operators.ordered import OrderedGroups
from chargebook.sources.scratch import materialize, materialize_parquet

# Bytes added to each item's size estimate, since even a tiny item takes up space in the index.
_ITEM_OVERHEAD = 64


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return one row per row of `docs` and benchmark item (`item_id`, `text`) it contains.

    The output columns are `doc_id`, `item_id`, `shared_shingles`, `item_shingles` and their ratio,
    `containment`. Matching ignores case and punctuation, and treats each character as a word in
    scripts written without spaces. Items shorter than a shingle must match word for word, and texts
    with no words never match. Duplicate items are counted once. Null and duplicate document IDs are
    passed through.
    """
    items = _distinct_items(benchmark)
    if _fits_broadcast_index(items, settings):
        matches = docs.select("doc_id", inline(_broadcast_search(items, settings)))
    else:
        matches = _join_search(docs, items, settings).select(
            "identity.doc_id", inline("matches")
        )
    containment = col("shared_shingles") / col("item_shingles")
    return materialize(matches).withColumn("containment", containment)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    items = _distinct_items(benchmark)
    if _fits_broadcast_index(items, settings):
        return docs.where(size(_broadcast_search(items, settings)) == 0)
    matches = _join_search(docs, items, settings).where(size("matches") > 0)
    contaminated_ids = materialize(matches.select("identity").distinct())
    return join_with_prefilter(docs, identity(docs), contaminated_ids, "left_anti")


def contaminated_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Match the corpus documents against the items in its `benchmark` table."""
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return find_contamination(read_documents(spark, corpus_dir), benchmark)


def _distinct_items(benchmark: DataFrame) -> DataFrame:
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    return materialize(items.withColumn("size", octet_length("text") + _ITEM_OVERHEAD))


def _fits_broadcast_index(items: DataFrame, settings: SearchSettings) -> bool:
    return (items.agg(F.sum("size")).first()[0] or 0) <= settings.index_bytes


def _broadcast_search(items: DataFrame, settings: SearchSettings) -> Column:
    """Broadcast the item index and return a column of the items found in `text`."""
    spark = items.sparkSession
    broadcast_index = spark.sparkContext.broadcast(
        ItemIndex.of(items.toArrow(), settings)
    )
    return make_text_udf(
        spark,
        lambda texts: broadcast_index.value.search(texts),
        from_arrow_type(MATCHES_TYPE),
    )("text")


def _join_search(
    docs: DataFrame, items: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return verified `matches` for each document `identity` and benchmark part with candidates."""
    ordered = OrderedGroups.of(items, [], ["text", "item_id"]).with_running_sums(
        item=col("size")
    )
    part_id = floor((col("item") - col("size")) / settings.index_bytes)
    item_parts = materialize_parquet(ordered.rows().withColumn("part", part_id))
    index = _build_distributed_index(item_parts, settings)

    pairs = (
        _document_keys(docs, index)
        .join(index, "key")
        .select("identity", "item")
        .distinct()
    )
    item_struct = struct("item_id", make_valid_utf8("text").alias("text"))
    by_part = pairs.join(item_parts, "item").groupBy("identity", "part")
    candidates = materialize_parquet(
        by_part.agg(collect_list(item_struct).alias("items"))
    )

    def verify_batch(texts: pa.Array, item_lists: pa.Array) -> pa.Array:
        items_per_doc = (
            [tuple(item.values()) for item in item_list.as_py()]
            for item_list in item_lists
        )
        return pa.array(
            [
                verify_candidates(*row, settings)
                for row in zip(to_strings(texts), items_per_doc)
            ],
            MATCHES_TYPE,
        )

    candidate_ids = materialize(candidates.select("identity").distinct())
    candidate_docs = join_with_prefilter(
        docs, identity(docs), candidate_ids, "left_semi"
    )
    joined = candidate_docs.select(identity(docs).alias("identity"), "text").join(
        candidates, "identity"
    )
    matches = arrow_udf(verify_batch, from_arrow_type(MATCHES_TYPE))("text", "items")
    return joined.select("identity", matches.alias("matches"))


def _build_distributed_index(
    item_parts: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Build an index row per `key` and `item`, with its partition and count of hash `functions`."""

    def index_part(part: pa.Table) -> pa.Table:
        index = ItemIndex.of(part, settings)
        partition_info = np.array(
            [(*p, index.functions.get(p, 0)) for p in index.partitions]
        )
        keys = index.keys.view(np.int64)
        items = part["item"].take(index.items)
        return pa.table([keys, items, *partition_info[index.items].T], names=columns)

    prepare_workers(item_parts.sparkSession)
    columns = ["key", "item", *Partition._fields, "functions"]
    schema = ", ".join(f"{name} long" for name in columns)
    return materialize_parquet(
        item_parts.groupBy("part").applyInArrow(index_part, schema)
    )


def _document_keys(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Return each document's `identity` with its sketch keys that pass the index prefilter."""
    # There is one index partition per shingle width and power of two.
    partition_rows = index.groupBy(*Partition._fields).max("functions").collect()
    hash_counts = {Partition(*partition): count for *partition, count in partition_rows}
    prefilter = docs.sparkSession.sparkContext.broadcast(
        CountMinSketch.of(index.select("key"), 1)
    )

    def compute_keys(texts: list[str]) -> pa.Array:
        shingles = shingles_by_width(texts, hash_counts)
        keys = sketch_keys(len(texts), shingles, hash_counts, prefilter.value.may_reach)
        return pa.ListArray.from_arrays(keys.bounds, keys.values.view(np.int64))

    sketch = make_text_udf(docs.sparkSession, compute_keys, "array<long>")("text")
    return docs.select(identity(docs).alias("identity"), explode(sketch).alias("key"))
