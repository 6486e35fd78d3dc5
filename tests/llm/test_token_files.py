import os
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chargebook.llm import tokens
from chargebook.llm.token_files import (
    describe_token_files,
    read_token_files,
    tokenize_documents,
    write_token_files,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.conditions import override_split_threshold
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
EDGE_CASE_FRAGMENTS = [
    *"aA'sé.,!~7 \t\n\x0b\x01\x1c\x85 ́ İΣ😀",
    "'ll",
    "<|endoftext|>",
    "word.",
]


def reference_token_ids(texts, vocabulary=tokens.DEFAULT_VOCABULARY):
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / vocabulary))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def expected_index_rows(doc_ids, texts):
    offset = 0
    for doc_id, ids in zip(doc_ids, reference_token_ids(texts)):
        yield doc_id, offset, len(ids) + 1, zlib.crc32(
            struct.pack(f"<{len(ids) + 1}I", *ids, 1)
        )
        offset += len(ids) + 1


@pytest.mark.parametrize("vocabulary", [tokens.DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_word_caching_and_eviction_preserve_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 40)
    encoder = tokens.Encoder((TOKENIZER_DIR / vocabulary).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / vocabulary))

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_matches_tokenizer()


def test_token_files_match_reference_tokenizer(spark, corpus, corpus_texts, output):
    with override_split_threshold(spark, 20):
        actual = collect_sorted_rows(tokenize_documents(spark, corpus, output))
    doc_ids = sorted(corpus_texts)
    assert actual == list(expected_index_rows(doc_ids, map(corpus_texts.get, doc_ids)))

    part_files = sorted(Path(output).glob("*.parquet"))
    stored_ids = [
        doc_id
        for path in part_files
        for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ]
    assert len(part_files) > 1 and stored_ids == doc_ids


def test_writes_all_edge_case_rows_in_order(spark, odd_docs, output):
    write_token_files(odd_docs, output)
    doc_ids, texts, _ = zip(
        *sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0] or 0))
    )
    assert collect_sorted_rows(describe_token_files(spark, output)) == list(
        expected_index_rows(doc_ids, texts)
    )


def test_empty_input_round_trips(spark, no_docs, output):
    write_token_files(no_docs, output)
    assert describe_token_files(spark, output).isEmpty()


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_requested_encoding_row_groups_and_indexes(
    spark, output, encoding, stored_as
):
    rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(200)]
    write_token_files(
        documents(spark, rows),
        output,
        encoding=encoding,
        row_group_bytes=2**16,
        page_bytes=2**13,
    )
    (part_file,) = Path(output).glob("*.parquet")
    metadata = pq.read_metadata(part_file)
    assert metadata.num_row_groups > 2
    for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
        assert stored_as in row_group.column(2).encodings
        assert row_group.column(2).total_compressed_size < 2**17
        assert (
            row_group.column(0).has_column_index
            and row_group.column(2).has_offset_index
        )

    filtered = read_token_files(spark, output).where("doc_id = 77")
    assert filtered.first()["token_ids"] == [*reference_token_ids([rows[77][1]])[0], 1]
    plan = get_physical_plan(filtered.select("n_tokens"))
    assert "EqualTo(doc_id,77)" in plan and "token_ids" not in plan
