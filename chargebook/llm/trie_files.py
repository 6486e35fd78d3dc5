"""Store a conversation trie and its text as files from which every conversation can be rebuilt.

Each turn is stored once per trie node, no matter how many conversations share that prefix, which
saves the root's `saved_tokens` bytes of text. A trainer reading `turns.parquet` sees each shared
prefix once and can weight it by `n_convs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from chargebook.llm.corpus import read_table
from chargebook.llm.prefix_trie import NODE_KEY, TURN_ORDER, build_trie, normalize_turns
from chargebook.operators.ordered import with_row_number
from chargebook.session import rows_per_task
from chargebook.sources.scratch import broadcast_if_small, materialize_parquet


def write_trie(turns: DataFrame, trie_dir: str) -> None:
    """Build a trie from `turns` and write it as two tables, which must not exist in `trie_dir`.

    `turns.parquet` has one row per non-root node: `conv_id`, `depth`, `parent_conv_id`, `n_convs`
    and the last turn's `role` and `text`. `borrowed.parquet` has the ranges of turns stored under
    another conversation. Nulls, ties and duplicate rows are handled as in `build_trie`, other
    columns are dropped, and empty input produces empty tables. Unlike computing the trie's
    statistics, this shuffles the text to assign row numbers.
    """
    trie = build_trie(turns)
    trie.borrowed.write.parquet(f"{trie_dir}/borrowed.parquet")
    turn_refs = _explode_path_ranges(
        read_table(turns.sparkSession, trie_dir, "borrowed")
    )
    duplicates = turn_refs.select(*NODE_KEY, lit(True).alias("is_borrowed"))
    grouped_nodes = trie.grouped.select(*NODE_KEY, "parent_conv_id", "n_convs")
    node_lookup = materialize_parquet(
        grouped_nodes.unionByName(duplicates, allowMissingColumns=True)
    )

    numbered = with_row_number(normalize_turns(turns), "depth", TURN_ORDER, ["conv_id"])
    deduplicated = numbered.join(
        broadcast_if_small(node_lookup), NODE_KEY, "left"
    ).where(isnull("is_borrowed"))
    # Turns with no match in the lookup belong to a conversation's unshared suffix.
    deduplicated.select(
        *NODE_KEY,
        coalesce("parent_conv_id", "conv_id").alias("parent_conv_id"),
        coalesce("n_convs", lit(1)).alias("n_convs"),
        "role",
        "text",
    ).write.parquet(f"{trie_dir}/turns.parquet")


def read_conversations(spark: SparkSession, trie_dir: str) -> DataFrame:
    """Rebuild all conversations from trie files as `conv_id`, 1-based `turn`, `role` and `text`.

    The join is salted to avoid skew: each shared turn is replicated once per `rowsPerTask`
    conversations, so no single task has to expand a system prompt for every conversation.
    """
    stored_turns = read_table(spark, trie_dir, "turns")
    n_salts = ceil(col("n_convs") / rows_per_task(spark))
    replicated_turns = stored_turns.where(col("n_convs") > 1).select(
        col("conv_id").alias("lender"),
        "depth",
        explode(sequence(lit(0), n_salts - 1)).alias("copy"),
        "role",
        "text",
    )
    turn_refs = _explode_path_ranges(read_table(spark, trie_dir, "borrowed"))
    salted_refs = turn_refs.withColumn("copy", pmod(xxhash64("conv_id"), n_salts))
    columns = "conv_id", col("depth").alias("turn"), "role", "text"
    resolved_turns = salted_refs.join(
        replicated_turns, ["lender", "depth", "copy"]
    ).select(*columns)
    return stored_turns.select(*columns).union(resolved_turns)


def store_conversation_trie(
    spark: SparkSession, corpus_dir: str, trie_dir: str
) -> DataFrame:
    """Write a corpus's `conversations` as a trie and return input and stored sizes by role."""
    write_trie(read_table(spark, corpus_dir, "conversations"), trie_dir)
    text_bytes = octet_length("text")
    n_convs = col("n_convs")
    by_role = read_table(spark, trie_dir, "turns").groupBy("role")
    return by_role.agg(
        F.sum(n_convs).alias("given_turns"),
        count("*").alias("stored_turns"),
        F.sum(n_convs * text_bytes).alias("given_bytes"),
        F.sum(text_bytes).alias("stored_bytes"),
    )


def _explode_path_ranges(path_ranges: DataFrame) -> DataFrame:
    depth = explode(sequence("first_depth", "last_depth")).alias("depth")
    return path_ranges.select("conv_id", "lender", "n_convs", depth)
