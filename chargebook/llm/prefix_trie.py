"""Build a prefix trie of conversations to measure how much text prefix caching would save.

A node is a distinct prefix of turns, and its members are the conversations that start with it.
Each prefix gets a 128-bit digest, and a count-min sketch counts the digests. An estimate of one
proves that a prefix is a singleton, so its descendants can be computed without a shuffle. Most
turns are in these tails. Only potentially shared prefixes and the first turn after them (the
heads) are shuffled and aggregated exactly. Text is never shuffled.

A prefix digest is a running sum of hashes of each turn's depth and SHA-256, so even a single
conversation can be split across many tasks. Subtree aggregates need no traversal either: each
member contributes to every node on its own path.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from chargebook.functions.money import coalesce_zero
from chargebook.llm.corpus import read_table
from chargebook.llm.count_min import CountMinSketch
from chargebook.llm.workers import prepare_workers
from chargebook.operators.ordered import OrderedGroups
from chargebook.session import apply_required_settings, rows_per_task
from chargebook.sources.scratch import broadcast_if_small, materialize_parquet

TURN_ORDER = ["turn", "role", "content"]
NODE_KEY = ["conv_id", "depth"]
NODE_COLUMNS = [
    *NODE_KEY,
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "n_bytes",
    "n_ends",
    "first_end",
]

# Digests are summed in four 32-bit lanes, so billions of turns fit without overflow.
_LANES = [f"lane_{i}" for i in range(4)]
# Id lists are built in blocks that each span at most 2 ** 16 ids.
_BLOCK_BITS = 16
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """Aggregated nodes (`grouped`), singleton `tails`, and conversations ending at shared nodes.

    A node is keyed by its smallest member `conv_id` and its `depth`, so its last turn is that
    conversation's turn at that depth, of length `n_bytes`. It has `n_convs` members, of which
    `n_ends` end at the node; `first_end` is the smallest of those ids. `n_leaves` and
    `saved_tokens` (the bytes saved by storing each shared turn once) are aggregated over its
    subtree. `ends` holds a node key and an `ended_conv_id`.

    `borrowed` holds the ranges of a conversation's turns, from `first_depth` to `last_depth`, whose
    nodes are owned by another conversation (`lender`) and have the same `n_convs`.
    """

    grouped: DataFrame
    tails: DataFrame
    ends: DataFrame
    borrowed: DataFrame

    @property
    def nodes(self) -> DataFrame:
        return self.grouped.unionByName(self.tails)


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, sketch_bytes: int = 2**26
) -> PrefixTrie:
    """Build the trie from rows with `conv_id`, `turn`, `role` and `text`.

    Turns are ordered by `turn`, nulls first, with ties broken by role and then by a text digest.
    Duplicate rows count as separate turns. A null role or text is treated as empty, and rows with a
    null `conv_id` are dropped. Ids in `conversations` are members even if they have no turns. With
    no conversations there is no root. The broadcast sketch is capped at `sketch_bytes`; below about
    one byte per shared node and per 64 turns, more rows are shuffled but the result is the same.
    """
    spark = turns.sparkSession
    apply_required_settings(spark)
    prefixes = materialize_parquet(_hash_prefixes(turns))
    sketch = CountMinSketch.of(prefixes.select("node.high"), 2, sketch_bytes)
    broadcast_sketch = spark.sparkContext.broadcast(sketch)

    def may_be_shared(digests: pa.Array) -> pa.Array:
        return pa.array(broadcast_sketch.value.may_reach(digests.to_numpy()))

    may_be_shared_udf = arrow_udf(may_be_shared, "boolean")
    is_head = (col("depth") == 1) | may_be_shared_udf("parent.high")
    roots = _root_prefixes(prefixes, conversations)
    heads = materialize_parquet(
        prefixes.where(is_head).unionByName(roots, allowMissingColumns=True)
    )
    tails = prefixes.where(is_head.eqNullSafe(False)).withColumns(
        _singleton_node_stats()
    )
    grouped, members = _group_exact_prefixes(heads)
    return PrefixTrie(
        _select_node_columns(grouped),
        _select_node_columns(tails),
        _conversation_ends(members),
        _shared_path_ranges(members),
    )


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node's stats and `ends_sha256` of the sorted, comma-joined ids that end at it."""
    first_end_hash = sha2(coalesce(col("first_end").cast("string"), lit("")), 256)
    id_list_hashes = _hash_id_lists(trie.ends.where(col("n_ends") > 1))
    grouped = trie.grouped.join(id_list_hashes, NODE_KEY, "left")
    nodes = grouped.unionByName(trie.tails, allowMissingColumns=True)
    report_columns = NODE_COLUMNS[: NODE_COLUMNS.index("n_bytes")]
    return nodes.select(
        *report_columns, coalesce("digest", first_end_hash).alias("ends_sha256")
    )


def conversation_trie(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the trie nodes of a corpus's `conversations`, with their prefix caching savings."""
    return trie_report(build_trie(read_table(spark, corpus_dir, "conversations")))


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Normalize turns and add the `content` digest, the final tiebreaker in `TURN_ORDER`."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    content = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256))
    return turns.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        content.alias("content"),
        text.alias("text"),
    )


def _hash_prefixes(turns: DataFrame) -> DataFrame:
    """Return one row per turn, with the digests of the prefix ending there and of its parent."""
    n_bytes = octet_length("text").cast("long")
    hashed = normalize_turns(turns).withColumn("n_bytes", n_bytes).drop("text")
    terms = {
        lane: shiftright(xxhash64(lit(lane), "depth", "content"), 32) for lane in _LANES
    }
    by_turn = OrderedGroups.of(materialize_parquet(hashed), ["conv_id"], TURN_ORDER)
    numbered = by_turn.with_running_sums(depth=lit(1), bytes_through=col("n_bytes"))
    # Duplicate rows tie on TURN_ORDER, so order by depth, which is unique within a conversation.
    ordered = replace(numbered, order=["depth"]).with_running_sums(**terms)
    ordered = ordered.with_next(continues=lit(True))
    return ordered.rows().select(
        "conv_id",
        "depth",
        _digest([col(lane) for lane in _LANES]).alias("node"),
        _digest([col(lane) - terms[lane] for lane in _LANES]).alias("parent"),
        "n_bytes",
        "bytes_through",
        col("continues").isNull().alias("is_last"),
    )


def _digest(lanes: list[Column]) -> Column:
    return struct(xxhash64(*lanes[:2]).alias("high"), xxhash64(*lanes[2:]).alias("low"))


def _root_prefixes(prefixes: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return the empty (root) prefix of each conversation."""
    roots = prefixes.where(col("depth") == 1).select(
        "conv_id", lit(False).alias("is_last")
    )
    if conversations is not None:
        conv_ids = conversations.select(col("conv_id").cast("long"), lit(True)).dropna()
        roots = (
            roots.union(conv_ids)
            .groupBy("conv_id")
            .agg(bool_and("is_last").alias("is_last"))
        )
    zero = lit(0).cast("long")
    zero_columns = dict.fromkeys(["depth", "n_bytes", "bytes_through"], zero)
    return roots.withColumns(zero_columns | {"node": _digest([zero] * len(_LANES))})


def _singleton_node_stats() -> dict[str, Column]:
    is_last = col("is_last")
    return {
        "parent_conv_id": col("conv_id"),
        "n_convs": lit(1),
        "n_children": (~is_last).cast("long"),
        "n_leaves": lit(1),
        "saved_tokens": lit(0),
        "n_ends": is_last.cast("long"),
        "first_end": when(is_last, col("conv_id")),
    }


def _group_exact_prefixes(heads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate prefixes into nodes and return them along with the members of shared nodes."""
    is_last = col("is_last")
    conv_id = col("conv_id")
    nodes = materialize_parquet(
        heads.groupBy("node", "parent", "depth", "n_bytes").agg(
            F.min(conv_id).alias("owner"),
            count("*").alias("n_convs"),
            count_if(is_last).alias("n_ends"),
            F.min(when(is_last, conv_id)).alias("first_end"),
        )
    )
    shared_nodes = nodes.where(col("n_convs") > 1).select(
        "node", "owner", "n_convs", "n_ends"
    )
    skew_threshold = _skew_threshold(shared_nodes)
    members = _join_shared_nodes(heads, shared_nodes, "node", skew_threshold)
    if skew_threshold:
        members = materialize_parquet(members)

    # The only child of a proven singleton, if any, is in a tail, so only shared nodes need their
    # children counted.
    children = nodes.select(
        col("parent").alias("node"), lit(1).alias("children")
    ).dropna()
    contribs = _subtree_contributions(members).unionByName(
        children, allowMissingColumns=True
    )
    sums = contribs.groupBy("node").agg(
        *[F.sum(name).alias(name) for name in contribs.columns[1:]]
    )
    node_stats = {
        "conv_id": col("owner"),
        "parent_conv_id": when(col("depth") > 0, coalesce("parent_owner", "owner")),
        "n_children": coalesce("children", (col("n_ends") == 0).cast("long")),
        "n_leaves": col("n_convs") - coalesce_zero("leafless"),
        "saved_tokens": coalesce_zero("saved"),
    }
    parents = shared_nodes.drop("n_ends").toDF("parent", "parent_owner", "parent_convs")
    joined = _join_shared_nodes(
        nodes, parents, "parent", skew_threshold, "parent_convs", "left"
    )
    return joined.join(sums, "node", "left").withColumns(node_stats), members


def _skew_threshold(shared_nodes: DataFrame) -> int:
    """Return a member count that at most `rowsPerTask` nodes exceed, or 0 if all nodes fit."""
    n_nodes, n_members = shared_nodes.agg(count("*"), F.sum("n_convs")).first()
    max_rows = rows_per_task(shared_nodes.sparkSession)
    return n_members // max_rows if n_nodes > max_rows else 0


def _join_shared_nodes(
    df: DataFrame,
    shared_nodes: DataFrame,
    key: str,
    skew_threshold: int,
    count_col: str = "n_convs",
    how: str = "inner",
) -> DataFrame:
    """Skew-join rows to shared nodes, since the root or a system prompt may hold all conversations.

    Hot nodes are broadcast to avoid shuffling their rows. Only the remaining nodes are shuffled,
    and none of them has more than 1 / `rowsPerTask` of all members.
    """
    is_hot = col(count_col) > skew_threshold
    hot_nodes = broadcast(shared_nodes.where(is_hot))
    if not skew_threshold:
        return df.join(hot_nodes, key, how)
    non_skewed = df.join(hot_nodes, key, "left_anti").join(
        shared_nodes.where(~is_hot), key, how
    )
    return df.join(hot_nodes, key).unionByName(non_skewed)


def _conversation_ends(members: DataFrame) -> DataFrame:
    ends = members.where("is_last").select("owner", "depth", "n_ends", "conv_id")
    return ends.toDF(*NODE_KEY, "n_ends", "ended_conv_id")


def _shared_path_ranges(members: DataFrame) -> DataFrame:
    """Return the depth ranges over which a conversation shares nodes owned by another.

    Member counts never increase along a path, so nodes with the same count are consecutive.
    """
    non_owners = members.where((col("conv_id") != col("owner")) & (col("depth") > 0))
    ranges = non_owners.groupBy("conv_id", col("owner").alias("lender"), "n_convs")
    return ranges.agg(
        F.min("depth").alias("first_depth"), F.max("depth").alias("last_depth")
    )


def _subtree_contributions(members: DataFrame) -> DataFrame:
    """Compute each member's `saved` bytes from a shared node onward, and its `leafless` flag.

    Each node's bytes are attributed to its owner, the member with the smallest id. A conversation
    saves its turns down to the last node owned by another. It contributes a leaf unless it ends at
    a node that is owned by another conversation or has children.
    """
    is_non_owner = col("conv_id") != col("owner")
    is_leafless = col("is_last") & (is_non_owner | (col("n_ends") < col("n_convs")))
    paths = members.where(is_non_owner | is_leafless).groupBy("conv_id")
    path_stats = paths.agg(
        F.max(when(is_non_owner, col("bytes_through"))).alias("followed_bytes"),
        count_if(is_leafless).alias("leafless"),
    )
    bytes_before = col("bytes_through") - col("n_bytes")
    saved_bytes = greatest(col("followed_bytes") - bytes_before, lit(0))
    contribs = members.join(
        broadcast_if_small(materialize_parquet(path_stats)), "conv_id"
    )
    return contribs.select("node", saved_bytes.alias("saved"), "leafless")


def _select_node_columns(df: DataFrame) -> DataFrame:
    return df.select([col(name).cast("long") for name in NODE_COLUMNS])


def _hash_id_lists(ends: DataFrame) -> DataFrame:
    """Compute the `digest` of each node's id list.

    Blocks of a list are sorted and serialized in parallel. SHA-256 must consume them in order, so
    they are streamed through a single task that holds one batch in memory at a time.
    """
    ids = sort_array(collect_list("ended_conv_id")).cast("array<string>")
    block = shiftright("ended_conv_id", _BLOCK_BITS).alias("block")
    blocks = ends.groupBy(*NODE_KEY, block).agg(
        array_join(ids, ",").cast("binary").alias("ids")
    )

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for node_key, node_rows in groupby(rows, itemgetter(*NODE_KEY)):
            digest = hashlib.sha256(next(node_rows)["ids"])
            for row in node_rows:
                digest.update(b"," + row["ids"])
            yield dict(zip(NODE_KEY, node_key), digest=digest.hexdigest())

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            pa.RecordBatch.from_pylist, batched(iter_digests(batches), _ROWS_PER_BATCH)
        )

    prepare_workers(ends.sparkSession)
    sorted_blocks = blocks.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, "block"
    )
    return sorted_blocks.mapInArrow(
        hash_partition, "conv_id long, depth long, digest string"
    )
