"""Tests for the conversation prefix trie, using synthetic chat turns."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from chargebook.llm.count_min import CountMinSketch
from chargebook.llm.prefix_trie import build_trie, conversation_trie, trie_report
from chargebook.llm.prefix_trie_sql import CONVERSATION_TRIE
from chargebook.llm.trie_files import (
    read_conversations,
    store_conversation_trie,
    write_trie,
)
from tests.compare import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.llm.tries import reference_trie_report

TURNS_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)


def make_turns_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
    )
    conflicting_columns = dict.fromkeys(
        ["depth", "node", "parent", "n_bytes", "content"], lit("extra")
    )
    return spark.createDataFrame(table).coalesce(3).withColumns(conflicting_columns)


def build_trie_from_conversations(spark, conversations, **options):
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame(pa.table({"conv_id": list(conversations)}))
    return build_trie(make_turns_df(spark, rows), ids, **options)


def generate_branching_conversations(count):
    """Generate conversations with varied lengths and shared prefixes. A third are duplicates."""
    rng = random.Random(count)
    turns = [("user", "a"), ("user", "é😀"), ("bot", "a")]
    ids = rng.sample(range(-(10**6), 10**6), count)
    conversations = {c: rng.choices(turns, [6, 1, 1], k=rng.randrange(12)) for c in ids}
    return conversations | dict.fromkeys(ids[::3], turns)


def test_corpus_trie_matches_sql(spark, corpus):
    assert_matches_sql(conversation_trie(spark, corpus), CONVERSATION_TRIE, corpus)


@pytest.mark.parametrize(
    "sketch_bytes", [2**26, 150, 1], ids=["roomy", "crowded", "full"]
)
def test_trie_is_independent_of_sketch_size(spark, sketch_bytes):
    conversations = generate_branching_conversations(300)
    actual = trie_report(
        build_trie_from_conversations(spark, conversations, sketch_bytes=sketch_bytes)
    )
    assert collect_sorted_rows(actual) == reference_trie_report(conversations)


def test_long_conversations_and_skewed_nodes_match_reference(spark, as_on_a_cluster):
    long_conv = [("user", str(i % 7)) for i in range(400)]
    conversations = generate_branching_conversations(150) | {
        1: long_conv,
        2: long_conv[:250],
        3: [*long_conv[:300], ("bot", "")],
    }
    assert collect_sorted_rows(
        trie_report(build_trie_from_conversations(spark, conversations))
    ) == reference_trie_report(conversations)


def test_tails_are_not_shuffled(spark):
    conversations = {
        c: [("system", "Be brief."), *[("user", f"{c} {n}") for n in range(20)]]
        for c in range(200)
    }
    trie = build_trie_from_conversations(spark, conversations)
    assert "Exchange" not in get_physical_plan(trie.tails)
    assert trie.nodes.count() == 2 + 200 * 20
    assert 2 + 200 <= trie.grouped.count() < 2 + 200 + 30


def test_skewed_nodes_use_broadcast_join(spark, as_on_a_cluster):
    shared_prefix = [("system", "Be brief.")]
    conversations = {c: [*shared_prefix, ("user", str(c // 2))] for c in range(200)}
    trie = build_trie_from_conversations(spark, conversations)
    assert "BroadcastHashJoin" in get_physical_plan(
        trie.grouped
    ) and "LeftAnti" in get_physical_plan(trie.grouped)
    assert collect_sorted_rows(trie_report(trie)) == reference_trie_report(
        conversations
    )


def test_trie_files_deduplicate_nodes_and_round_trip_all_turns(
    spark, as_on_a_cluster, tmp_path
):
    long_conv = [("user", str(i % 7)) for i in range(60)]
    conversations = generate_branching_conversations(150) | {
        1: long_conv,
        2: long_conv[:45],
        3: [*long_conv[:50], ("bot", "x" * 10**6)],
    }
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns, 1)
    ]
    write_trie(make_turns_df(spark, rows), tmp_path)
    assert collect_sorted_rows(read_conversations(spark, tmp_path)) == sorted(rows)

    nodes = [node[:4] for node in reference_trie_report(conversations) if node[1] > 0]
    expected = [(*node, *conversations[node[0]][node[1] - 1]) for node in nodes]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/turns.parquet")) == expected
    )


@pytest.mark.parametrize("copies", [2, 0], ids=["odd", "empty"])
def test_trie_files_handle_nulls_and_duplicate_rows(spark, tmp_path, copies):
    input_turns = [(None, None, None), (4, "a", "tie"), (4, "a", "tie")]
    rows = [(c, *turn) for c in [*range(copies), None] for turn in input_turns]
    make_turns_df(spark, rows).write.parquet(str(tmp_path / "conversations.parquet"))
    savings = collect_sorted_rows(
        store_conversation_trie(spark, tmp_path, tmp_path / "trie")
    )
    assert savings == ([("", 2, 1, 0, 0), ("a", 4, 2, 12, 6)] if copies else [])
    normalized_turns = [(1, "", ""), (2, "a", "tie"), (3, "a", "tie")]
    expected = [(c, *turn) for c in range(copies) for turn in normalized_turns]
    assert collect_sorted_rows(read_conversations(spark, tmp_path / "trie")) == expected


def test_handles_edge_case_turns(spark):
    long_text = "x" * 3_000_000
    rows = [
        (1, None, None, None),
        (1, 5, "a", long_text),
        (2, -9, "", ""),
        (2, 0, "a", long_text + "y"),
    ]
    rows += [
        (3, 1, "b", "tie"),
        (3, 1, "a", "tie"),
        (4, 1, "a", "tie"),
        (4, 1, "a", "tie"),
    ]
    rows += [
        (5, 0, "a:", "b"),
        (6, 0, "a", ":b"),
        (None, 0, "a", "b"),
        (2**63 - 1, 0, "", None),
    ]
    expected = {
        1: [("", ""), ("a", long_text)],
        2: [("", ""), ("a", long_text + "y")],
        3: [("a", "tie"), ("b", "tie")],
        4: [("a", "tie"), ("a", "tie")],
        5: [("a:", "b")],
        6: [("a", ":b")],
        2**63 - 1: [("", "")],
    }
    assert collect_sorted_rows(
        trie_report(build_trie(make_turns_df(spark, rows)))
    ) == reference_trie_report(expected)


def test_trie_without_turns_has_root_only_if_conversations_exist(spark, tmp_path):
    make_turns_df(spark, []).write.parquet(str(tmp_path / "conversations.parquet"))
    assert conversation_trie(spark, tmp_path).isEmpty()
    assert collect_sorted_rows(
        trie_report(build_trie_from_conversations(spark, {7: []}))
    ) == reference_trie_report({7: []})


@pytest.mark.parametrize("max_bytes", [2**26, 30_000], ids=["whole", "folded"])
def test_sketch_has_no_false_negatives_and_few_false_positives(spark, max_bytes):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 200_000)
    input_keys = np.concatenate([keys, keys[:1000], np.full(100_000, keys[0])])
    sketch = CountMinSketch.of(
        spark.createDataFrame(pa.table({"key": input_keys})), 2, max_bytes
    )
    assert sketch.reached.nbytes <= max_bytes
    assert sketch.may_reach(keys[:1000]).all()
    assert sketch.may_reach(keys[1000:]).mean() < 0.002


def test_folded_sketch_rejects_all_keys_when_no_counter_reaches_threshold(spark):
    sketch = CountMinSketch.of(spark.range(50), times=9, max_bytes=3)
    assert not sketch.may_reach(np.arange(50)).any()
