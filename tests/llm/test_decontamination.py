import math
import random
from unittest import mock

import pyarrow as pa
import pytest

from chargebook.llm.decontamination import (
    contaminated_documents,
    drop_contaminated,
    find_contamination,
)
from chargebook.llm.decontamination_sql import CONTAMINATED_DOCUMENTS
from chargebook.llm.item_index import ItemIndex, SearchSettings
from tests.compare import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted_ids,
    generate_text,
)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


def words(text, start, end=None):
    return " ".join(text.split()[start:end])


def shingle_set(text, width):
    """Return distinct shingles. Supports only space-separated words and Chinese characters."""
    tokens = "".join(f" {c} " if c >= "一" else c for c in text).split()
    return {" ".join(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}


def test_corpus_contamination_matches_reference_sql(spark, corpus):
    result_df = contaminated_documents(spark, corpus)
    assert result_df.count() > 10
    assert_matches_sql(result_df, CONTAMINATED_DOCUMENTS, corpus)


def test_detects_items_regardless_of_position_and_formatting(spark):
    item = generate_text(1, 24)
    long_item = generate_text(2, 900)
    docs = [
        (1, f"{generate_text(3, 80_000)} {item}"),
        (2, item.upper().replace(" ", ",\n")),
        (3, f"{words(item, 0, 14)} {generate_text(4, 5000)} {words(item, 10)}"),
        (4, words(item, 0, 20)),
        (5, words(item, 0, 19)),
        (6, f"{generate_text(5, 3000)} {long_item} {item}"),
    ]
    items_df = benchmark(spark, [(10, item), (20, long_item)])
    two_shard_args = documents(spark, docs), items_df, SearchSettings(index_bytes=200)
    result_df = find_contamination(*two_shard_args)
    assert collect_sorted_ids(drop_contaminated(*two_shard_args)) == [5]
    assert collect_sorted_rows(result_df, "doc_id", "item_id", "containment") == [
        *[
            (1, 10, 1.0),
            (2, 10, 1.0),
            (3, 10, 1.0),
            (4, 10, 0.8),
            (6, 10, 1.0),
            (6, 20, 1.0),
        ]
    ]


def test_detects_items_of_all_sizes_at_containment_threshold():
    sizes = [*range(1, 140)] * 5
    items = [generate_text(item_id, size + 4) for item_id, size in enumerate(sizes)]
    index = ItemIndex.of(
        pa.table({"item_id": range(len(items)), "text": items}), SearchSettings()
    )
    doc_texts = [
        f"{generate_text(1000 + item_id, item_id)} {words(item, 0, math.ceil(0.8 * size) + 4)} the end"
        for item_id, (item, size) in enumerate(zip(items, sizes))
    ]
    actual = [
        [match["item_id"] for match in row]
        for row in index.search(doc_texts).to_pylist()
    ]
    assert sorted(index.functions) == [(5, size) for size in (1, 16, 32, 64, 128, 256)]
    assert actual == [[item_id] for item_id in range(len(items))]


@pytest.mark.parametrize("opening_words", [12, 33, 60, 120])
def test_items_with_common_prefix_match_brute_force(opening_words):
    items = [
        f"{generate_text(0, opening_words)} {generate_text(seed, 20)}"
        for seed in range(1, 64)
    ]
    index = ItemIndex.of(
        pa.table({"item_id": range(63), "text": items}), SearchSettings()
    )
    doc_texts = [
        f"{generate_text(1000 + item_id, item_id)} {words(item, 0, opening_words + item_id % 21)}"
        for item_id, item in enumerate(items)
    ]
    item_shingles = [shingle_set(item, 5) for item in items]
    expected = [
        [
            i
            for i, shingles in enumerate(item_shingles)
            if len(shingles & doc_shingles) / len(shingles) >= 0.8
        ]
        for doc_shingles in (shingle_set(text, 5) for text in doc_texts)
    ]
    actual = [
        [match["item_id"] for match in row]
        for row in index.search(doc_texts).to_pylist()
    ]
    assert any(expected) and actual == expected


def test_common_prefix_alone_produces_no_candidates():
    items = [
        f"{generate_text(0, 20)} {generate_text(seed, 20)}" for seed in range(1, 201)
    ]
    index = ItemIndex.of(
        pa.table({"item_id": range(200), "text": items}), SearchSettings()
    )
    with mock.patch.object(ItemIndex, "_candidates") as mock_candidates:
        assert index.search([f"before {generate_text(0, 20)} after"]).to_pylist() == [
            []
        ]
    mock_candidates.assert_not_called()


def test_detects_short_and_chinese_items_in_longer_documents(spark, tmp_path):
    question = "中国最长的河流是哪一条它流经哪些省"
    items = [
        (1, "Who wrote Moby Dick?"),
        (2, f"{question}？"),
        (3, "Ishmael"),
        (4, "wrote Dick"),
    ]
    docs = [
        (1, f"{generate_text(1, 900)} who wrote MOBY-DICK {generate_text(2, 900)}"),
        (2, f"请问{question}呢"),
    ]
    documents(spark, [*docs, (3, "Ishmaels"), (4, "叫我Ishmael吧")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark(spark, items).write.parquet(str(tmp_path / "benchmark.parquet"))
    actual = collect_sorted_rows(
        contaminated_documents(spark, tmp_path), "doc_id", "item_id", "item_shingles"
    )
    assert actual == [(1, 1, 1), (2, 2, 13), (4, 3, 1)]


@pytest.mark.parametrize("index_bytes", [2**24, 6000, 300], ids=["one", "few", "many"])
def test_any_shard_count_finds_all_pairs_in_at_most_two_scans(spark, index_bytes):
    rng = random.Random(0)
    tokens = [*"一二三四五", " ba ", " de ", " fi ", " go "]
    texts = [rng.choices(tokens, k=rng.randrange(120)) for _ in range(60)]
    spans = (
        (rng.choice(texts), rng.randrange(40), rng.randint(1, 16)) for _ in range(150)
    )
    items = [
        "".join([*text[start : start + length], rng.choice(tokens)])
        for text, start, length in spans
    ]
    docs = list(enumerate(map("".join, texts)))
    expected = []
    for item_id, item in enumerate(items):
        width = max(width for width in range(1, 6) if shingle_set(item, width))
        item_shingles = shingle_set(item, width)
        overlaps = [
            (doc_id, len(item_shingles & shingle_set(text, width)))
            for doc_id, text in docs
        ]
        expected += [
            (doc_id, item_id, n)
            for doc_id, n in overlaps
            if n / len(item_shingles) >= 0.8
        ]

    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(spark, docs)
    inputs = docs_df.mapInArrow(count_rows, docs_df.schema), benchmark(
        spark, list(enumerate(items))
    )
    result_df = find_contamination(*inputs, SearchSettings(index_bytes=index_bytes))
    assert collect_sorted_rows(
        result_df, "doc_id", "item_id", "shared_shingles"
    ) == sorted(expected)
    assert rows_read.value <= 2 * len(docs)


@pytest.mark.parametrize("index_bytes", [2**24, 100], ids=["broadcast", "joined"])
def test_edge_case_documents_and_items(spark, odd_docs, no_docs, index_bytes):
    settings = SearchSettings(index_bytes=index_bytes)
    doc_suffix = words(generate_text(1, 60_000), 59_970)
    rows = [
        (1, None),
        (2, ""),
        (3, "same row"),
        (4, "One, ID"),
        (None, doc_suffix),
        (None, doc_suffix),
    ]
    items_df = benchmark(spark, [*rows, (5, "the same row twice")])
    actual = collect_sorted_rows(
        find_contamination(odd_docs, items_df, settings), "doc_id", "item_id"
    )
    assert actual == [
        (None, 3),
        (None, 5),
        (6, None),
        (8, 3),
        (8, 3),
        (8, 5),
        (8, 5),
        (9, 4),
    ]

    clean_df = drop_contaminated(odd_docs, items_df, settings)
    assert clean_df.columns == odd_docs.columns
    assert ("Exchange" not in get_physical_plan(clean_df)) == (index_bytes == 2**24)
    assert collect_sorted_ids(clean_df) == [
        -(2**62),
        1,
        2,
        3,
        4,
        5,
        7,
        9,
        2**62,
        None,
        None,
    ]
    assert collect_sorted_ids(
        drop_contaminated(odd_docs, benchmark(spark, []))
    ) == collect_sorted_ids(EDGE_CASE_ROWS)
    assert drop_contaminated(no_docs, items_df, settings).isEmpty()
