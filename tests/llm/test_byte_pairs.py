import hashlib
import random
import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chargebook.llm.byte_pairs import (
    DEFAULT_PATTERN,
    BytePairCodec,
    Vocabulary,
    byte_pair_round_trip,
    decode_documents,
    encode_documents,
)
from chargebook.llm.pre_tokens import make_splitter
from chargebook.llm.rank_queue import NONE, RankQueue
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_CHARACTERS = "aet's \n\r\x1c\xa01é\u0301中😀"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.spellings.to_pylist())}
    options = {
        "pat_str": DEFAULT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options)


@pytest.fixture(scope="module")
def library_ids(library):
    return library.encode_ordinary


def reference_bpe_encode(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while candidates := [
        i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in ranks
    ]:
        merge_idx = min(candidates, key=lambda i: ranks[parts[i] + parts[i + 1]])
        parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
    return [ranks[part] for part in parts]


def test_corpus_matches_tiktoken_and_round_trips(
    spark, corpus, corpus_texts, library_ids
):
    def make_expected_row(doc_id, text):
        ids = library_ids(text)
        digests = (
            hashlib.sha256(t.encode()).hexdigest()
            for t in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    result_df = byte_pair_round_trip(spark, corpus)
    assert get_physical_plan(result_df).count("encode(") == 1
    assert collect_sorted_rows(result_df) == [
        make_expected_row(*doc) for doc in sorted(corpus_texts.items())
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(st.sampled_from(EDGE_CASE_CHARACTERS) | st.characters(codec="utf-8"))
    )
)
def test_arbitrary_texts_match_tiktoken_and_round_trip(vocabulary, library_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [*map(library_ids, texts)]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pre_tokenization_matches_tiktoken_for_all_code_points():
    """Add a merge for every byte after "a", "1" and "!" so the IDs reveal pre-token boundaries."""
    tokens = [
        *BYTES,
        *(prefix + byte for prefix in (b"a", b"1", b"!") for byte in BYTES),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    options = {
        "pat_str": DEFAULT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    characters = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    text = "".join(
        f"a{character}\n1{character}\n!{character}\n" for character in characters
    )
    expected = tiktoken.Encoding("test", **options).encode_to_numpy(text)
    assert np.array_equal(
        Vocabulary.of(ranks).encode(pa.array([text])).values, expected
    )


def test_character_class_splitter_matches_regex_splitter_on_short_texts():
    texts = [
        "".join(text)
        for n in range(6)
        for text in product("'srel \n\u2003é1", repeat=n)
    ]
    random.Random(0).shuffle(texts)
    # The last two values are deliberately invalid UTF-8.
    rows = pa.array(
        [None, *texts, "we've I'm he'd don't'T", b"a \xe4\xb8", b"\xad b"], "binary"
    )
    class_splitter = make_splitter(DEFAULT_PATTERN)
    regex_splitter = make_splitter(f"(?:{DEFAULT_PATTERN})")
    assert type(class_splitter) is not type(regex_splitter)
    assert class_splitter.split(rows).equals(regex_splitter.split(rows))


def test_very_long_pre_tokens(vocabulary, library_ids):
    texts = [
        generate_text(1, 8000).replace(" ", ""),
        "a" * 50_001,
        " " * 30_000,
        "ha" * 20_000,
        "的" * 9000,
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [*map(library_ids, texts)]
    long_text = generate_text(2, 500_000).replace(" ", "")
    assert (
        vocabulary.decode(vocabulary.encode(pa.array([long_text])))[0].as_py()
        == long_text.encode()
    )


@pytest.mark.parametrize("seed", range(40))
def test_random_merge_ranks_match_reference_bpe(seed):
    rng = random.Random(seed)
    words = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(30)}
    )
    ranks = dict(zip([*BYTES, *words], rng.sample(range(9000), 256 + len(words))))
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randint(1, 60))) for _ in range(30)
    ]
    actual = Vocabulary.of(ranks).encode(pa.array(texts)).to_pylist()
    assert actual == [reference_bpe_encode(text.encode(), ranks) for text in texts]


def test_rank_queue_pops_lowest_rank_with_interleaved_pushes():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, NONE, 4096, 64]), np.arange(5))
    rank, positions = queue.pop()
    assert (rank, sorted(positions)) == (64, [1, 4])
    queue.push(np.array([63, 0]), np.arange(2))
    assert [queue.pop()[0] for _ in range(4)] == [0, 63, 4096, 299_999] and not queue


def test_edge_case_rows_round_trip_without_shuffle(
    spark, vocabulary, odd_docs, no_docs
):
    codec = BytePairCodec.of(spark, vocabulary)
    decoded_df = decode_documents(encode_documents(odd_docs, codec), codec)
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert decoded_df.collect() == [
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert decode_documents(encode_documents(no_docs, codec), codec).isEmpty()


def test_decode_handles_invalid_ids_and_partial_characters(spark, vocabulary):
    lead_byte_id = int(vocabulary.merges.byte_ids[0xC3])
    id_lists = [None, [], [0, None], [-1], [len(vocabulary.spellings)], [lead_byte_id]]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id long, token_ids array<int>"
    )
    decoded_df = decode_documents(
        encoded_df.coalesce(1), BytePairCodec.of(spark, vocabulary)
    )
    assert [text for _, text in collect_sorted_rows(decoded_df)] == [
        None,
        "",
        None,
        None,
        None,
        "�",
    ]


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="lacks 255"):
        Vocabulary.of(dict(zip(BYTES, range(255))))
    with pytest.raises(ValueError, match="same rank"):
        Vocabulary.of(dict.fromkeys(BYTES, 0))
    with pytest.raises(ValueError, match="capture"):
        Vocabulary.of(dict(zip(BYTES, range(256))), "(a)|b")


def test_token_offsets_match_tiktoken_within_multibyte_characters(
    spark, vocabulary, library
):
    texts = ["", "Plain words.", EDGE_CASE_CHARACTERS * 3, "𓀀𓀁 龘" * 5000]
    valid_id_lists = [library.encode_ordinary(text) for text in texts]
    id_lists = [[1, 10**6], *valid_id_lists, None, [5, None]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, ids array<int>"
    )
    offsets_df = ids_df.withColumn(
        "offsets", BytePairCodec.of(spark, vocabulary).offsets("ids")
    )
    expected = [
        None,
        *(library.decode_with_offsets(ids)[1] for ids in valid_id_lists),
        None,
        None,
    ]
    assert collect_sorted_rows(offsets_df, "doc_id", "offsets") == list(
        enumerate(expected)
    )
    assert vocabulary.offsets(pa.array(id_lists)).to_pylist() == expected
