import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from chargebook.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_exact_duplicates,
)
from chargebook.llm.exact_dedup_sql import EXACT_DUPLICATES
from chargebook.llm.quotient_filter import CountingQuotientFilter
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import documents, collect_sorted_ids


@settings(max_examples=300, deadline=None, database=None)
@given(st.data(), st.sampled_from([0, 1, 5, 12, 50, 63]))
def test_deserialized_filters_merge_with_exact_counts(data, bits):
    counts_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1), st.integers(1, 2**40), min_size=1
    )
    partial_counts = data.draw(st.lists(counts_strategy, min_size=1, max_size=4))
    filters = (
        CountingQuotientFilter.of(*np.array(sorted(counts.items())).T, bits)
        for counts in partial_counts
    )
    deserialized = [
        CountingQuotientFilter.from_bytes(cqf.to_bytes()) for cqf in filters
    ]
    merged = CountingQuotientFilter.merge(deserialized)
    assert list(zip(*merged.entries())) == sorted(
        sum(map(Counter, partial_counts), Counter()).items()
    )


def test_filter_stores_only_remainders():
    fingerprints = np.unique(np.random.default_rng(0).integers(2**32, size=60_000))
    serialized = CountingQuotientFilter.of(
        fingerprints, np.ones_like(fingerprints), 32
    ).to_bytes()
    assert len(serialized) < 0.7 * 4 * len(fingerprints)


def test_corpus_duplicates_match_reference_sql(spark, corpus):
    assert_matches_sql(exact_duplicates(spark, corpus), EXACT_DUPLICATES, corpus)


@pytest.mark.parametrize("fingerprint_bits", [56, 1], ids=["usual", "colliding"])
def test_edge_case_rows(as_on_a_cluster, odd_docs, fingerprint_bits):
    result_df = find_exact_duplicates(odd_docs, fingerprint_bits)
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        *[(None, None, 1, True), (None, 3, 4, False), (None, 8, 3, False)],
        (-(2**62), -(2**62), 2, True),
        *[(1, 3, 4, False), (2, 3, 4, False), (3, 3, 4, True)],
        *[(doc_id, doc_id, 1, True) for doc_id in (4, 5, 6, 7)],
        *[(8, 8, 3, False), (8, 8, 3, True), (9, 9, 1, True), (9, 9, 1, True)],
        (2**62, -(2**62), 2, False),
    ]
    digests = dict(
        collect_sorted_rows(
            result_df.where("group_size IN (2, 4)"), "group_size", "text_sha256"
        )
    )
    assert digests == {
        2: hashlib.sha256(b"abcd").hexdigest(),
        4: hashlib.sha256().hexdigest(),
    }


def test_dedup_keeps_one_row_per_text_and_preserves_columns(odd_docs, no_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert collect_sorted_ids(deduped_df) == [-(2**62), 3, 4, 5, 6, 7, 8, 9, 9, None]
    assert drop_exact_duplicates(no_docs).isEmpty()


def test_skewed_duplicate_group_is_split_across_partitions(spark, as_on_a_cluster):
    rows = [
        (n, "many copies" + " " * (n == 1500) if n % 3 == 0 else f"{n}")
        for n in range(6000)
    ]
    duplicates_df = find_exact_duplicates(documents(spark, rows)).where(
        "group_size = 2000 AND keep_id = 1500"
    )
    sizes = [
        size
        for _, size in duplicates_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 2000 and max(sizes) < 1100


def test_random_texts_match_python_reference(spark):
    rng, groups = random.Random(0), defaultdict(list)
    rows = [
        (n, "".join(rng.choices("aé\xa0 \t\x0b", k=rng.randrange(12))))
        for n in range(1500)
    ]
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text)].append((-len(text), doc_id))
    expected = [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(text.encode()),
        )
        for text, group in groups.items()
        for _, doc_id in group
    ]
    actual = [
        row[:5]
        for row in collect_sorted_rows(find_exact_duplicates(documents(spark, rows), 8))
    ]
    assert actual == sorted((*row, digest.hexdigest()) for *row, digest in expected)
