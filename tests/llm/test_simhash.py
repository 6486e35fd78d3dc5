import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from chargebook.llm.components import find_connected_components
from chargebook.llm.hamming import find_hamming_pairs
from chargebook.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicates,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted_ids,
    generate_text,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(words[i : i + 3]), 42).intdigest()
            for i in shingle_starts
        ],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_near_duplicates_match_brute_force_comparison(spark, corpus_texts, tmp_path):
    texts = corpus_texts | {
        5000 - n: f"{generate_text(0, 2000)} {generate_text(1, n)}" for n in range(60)
    }
    documents(spark, list(texts.items())).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    assert collect_sorted_rows(near_duplicates(spark, tmp_path)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id, component_id == doc_id)
        for doc_id, component_id in sorted(
            reference_connected_components(fingerprints, edges).items()
        )
    ]


@pytest.mark.parametrize(
    ("distance", "crowded_above"), [(0, None), (1, 3), (2, None), (2, 3), (3, 9)]
)
def test_finds_all_hamming_pairs_with_and_without_key_skew(
    spark, as_on_a_cluster, distance, crowded_above
):
    rng = random.Random(distance)
    bits = [0, 1, 9, 17, 30, 31, 32, 33, 40, 55, 62, 63]
    unsigned = {
        base_hash ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
        for base_hash in (0, 2**64 - 1, rng.getrandbits(64))
        for _ in range(150)
    }
    values = sorted(value - 2**64 * (value >> 63) for value in unsigned)
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    expected = {
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert (
        set(collect_sorted_rows(find_hamming_pairs(df, distance, crowded_above)))
        == expected
    )


def test_finds_connected_components_in_path_and_star_graphs(spark, as_on_a_cluster):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    pairs = [
        *zip(nodes[:99], nodes[1:100]),
        *[(nodes[100], node) for node in nodes[101:300]],
    ]
    pairs += [*zip(nodes[300::2], nodes[301::2]), pairs[0]]
    edges = spark.createDataFrame(
        [sorted(pair) for pair in pairs], "low long, high long"
    )
    roots = reference_connected_components(nodes, pairs)
    assert collect_sorted_rows(find_connected_components(edges)) == sorted(
        p for p in roots.items() if p[0] != p[1]
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    actual = collect_sorted_rows(
        find_near_duplicates(odd_docs), "doc_id", "component_id", "fingerprint"
    )
    assert {(doc_id, fingerprint) for doc_id, _, fingerprint in actual} == {
        (doc_id, f"{reference_simhash(text):016x}")
        for doc_id, text, _ in EDGE_CASE_ROWS
    }
    duplicates = [row[:2] for row in actual if row[0] != row[1]]
    assert len(actual) == len(EDGE_CASE_ROWS) and duplicates == [
        (None, 1),
        (None, 8),
        (2, 1),
        (3, 1),
    ]

    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert collect_sorted_ids(deduplicated) == [
        -(2**62),
        1,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
        2**62,
        None,
    ]
    assert drop_near_duplicates(no_docs).isEmpty()
