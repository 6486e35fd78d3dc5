from collections import Counter

from chargebook.llm.sequences import (
    pack_token_ids,
    training_sequences,
    write_training_sequences,
)
from chargebook.llm.token_files import read_token_files, write_token_files
from tests.compare import collect_sorted_rows

TOKENS_SCHEMA = "doc_id long, token_ids array<int>"


def test_sequences_contain_ordered_pieces_followed_by_padding(spark, tmp_path, output):
    rows = [(1, [*range(10, 21)]), (2, [30, 31, 32, 33, 34]), (3, [40, 41])]
    spark.createDataFrame(rows, TOKENS_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "tokens")
    )
    report = write_training_sequences(
        spark, tmp_path / "tokens", output, [4, 8], pad_id=9
    )
    assert collect_sorted_rows(report) == [(4, 1, 2, 2), (8, 2, 16, 0)]
    written = spark.read.parquet(output).orderBy("sequence_id").collect()
    assert [(row.token_ids, [*map(tuple, row.pieces)]) for row in written] == [
        ([10, 11, 12, 13, 14, 15, 16, 17], [(0, 1, 0)]),
        ([30, 31, 32, 33, 34, 18, 19, 20], [(0, 2, 0), (5, 1, 8)]),
        ([40, 41, 9, 9], [(0, 3, 0)]),
    ]


def test_edge_case_rows_round_trip_through_sequences(spark, as_on_a_cluster):
    rows = [(doc_id, [*range(doc_id, 2 * doc_id)]) for doc_id in range(1, 70)]
    rows += [
        (7, [1, 2, 3]),
        rows[6],
        (None, [5]),
        (80, []),
        (81, None),
        (82, [*range(1, 9000)]),
    ]
    tokens = spark.createDataFrame(rows, TOKENS_SCHEMA).selectExpr(
        "*", "0 AS row", "0 AS n_tokens"
    )
    actual = Counter()
    for sequence in pack_token_ids(tokens.coalesce(2), {16: 16, 64: 70}).collect():
        starts = [piece.sequence_offset for piece in sequence.pieces]
        for piece, start, end in zip(
            sequence.pieces, starts, [*starts[1:], sequence.n_tokens]
        ):
            actual[piece.doc_id, piece.token_start, *sequence.token_ids[start:end]] += 1
        padding = [0] * (sequence.sequence_length - sequence.n_tokens)
        assert sequence.token_ids[sequence.n_tokens :] == padding
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 64])
        for doc_id, ids in rows
        for start in range(0, len(ids or []), 64)
    )
    assert pack_token_ids(tokens.limit(0)).isEmpty()


def test_packed_corpus_token_ids_match_token_files(spark, odd_docs, tmp_path, output):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = Counter()
    for sequence in training_sequences(spark, tmp_path).collect():
        starts = [piece.sequence_offset for piece in sequence.pieces]
        for piece, start, end in zip(
            sequence.pieces, starts, [*starts[1:], sequence.n_tokens]
        ):
            actual[piece.doc_id, piece.token_start, *sequence.token_ids[start:end]] += 1
    write_token_files(odd_docs, output)
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 8192])
        for doc_id, n_tokens, ids in read_token_files(spark, output).collect()
        for start in range(0, n_tokens, 8192)
    )
