import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from chargebook.llm.packing import (
    pack_best_fit,
    pack_lengths,
    pack_texts,
    training_costs,
)
from chargebook.llm.token_files import read_token_files, write_token_files
from tests.compare import collect_sorted_rows


def validate_and_summarize_sequences(pieces, costs):
    """Assert that pieces are contiguous and return (length, token count) for each sequence."""
    pieces_by_sequence = defaultdict(list)
    sequences = []
    for piece in pieces:
        pieces_by_sequence[piece.sequence_id].append(piece)
    for sequence_pieces in pieces_by_sequence.values():
        n_tokens = 0
        for piece in sorted(sequence_pieces, key=lambda piece: piece.sequence_offset):
            assert piece.sequence_offset == n_tokens
            n_tokens += piece.n_tokens
        (length,) = {piece.sequence_length for piece in sequence_pieces}
        assert length == min(
            (length for length in costs if length >= n_tokens), key=costs.get
        )
        sequences.append((length, n_tokens))
    return sequences


def test_best_fit_fills_tightest_bin_opens_cheapest_and_shrinks_to_fit():
    # Cost per token is lowest for length 8 and highest for length 4.
    costs = {4: 6, 8: 8, 16: 20}
    assert pack_best_fit([11, 6, 5, 3, 2, 1], costs).tolist() == [
        *[[0, 16, 0], [1, 8, 0], [0, 16, 11]],
        *[[2, 4, 0], [1, 8, 6], [2, 4, 3]],
    ]


def test_packs_every_token_once_with_low_padding(spark, as_on_a_cluster):
    rng, costs = random.Random(0), training_costs()
    rows = [(doc_id, 1 + int(rng.lognormvariate(6.3, 1.2))) for doc_id in range(4000)]
    rows += [(7, 700)] * 2000 + [(None, 8192), (4000, 16385), (4001, 0), (4002, None)]
    lengths = spark.createDataFrame(rows, "doc_id long, n_tokens int")
    packed = pack_lengths(lengths, shard_size=1500)
    pieces = packed.collect()

    assert Counter(piece[:4] for piece in pieces) == Counter(
        (doc_id, start // 8192, start, min(8192, n_tokens - start))
        for doc_id, n_tokens in rows
        for start in range(0, n_tokens or 0, 8192)
    )
    sequences = validate_and_summarize_sequences(pieces, costs)
    assert len({length for length, _ in sequences}) >= 3
    total_tokens = sum(n_tokens for _, n_tokens in sequences)
    assert total_tokens > 0.98 * sum(length for length, _ in sequences)
    # Using only maximum-length sequences would cost more, even with no padding.
    assert (
        sum(costs[length] for length, _ in sequences)
        < 0.95 * costs[8192] * total_tokens / 8192
    )
    assert collect_sorted_rows(
        pack_lengths(lengths.repartition(5), shard_size=1500)
    ) == collect_sorted_rows(packed)


def test_packed_token_counts_match_token_files_for_edge_cases(spark, odd_docs, output):
    write_token_files(odd_docs, output)
    packed = pack_texts(odd_docs)
    validate_and_summarize_sequences(packed.collect(), training_costs())
    stored_counts, packed_counts = (
        collect_sorted_rows(df.groupBy("doc_id").sum("n_tokens"))
        for df in (read_token_files(spark, output), packed)
    )
    assert packed_counts == stored_counts


def test_accepts_empty_input_and_requires_sequence_lengths(no_docs):
    assert pack_texts(no_docs).isEmpty()
    with pytest.raises(ValueError, match="sequence length"):
        pack_lengths(no_docs, {})


def test_single_shard_matches_naive_best_fit_decreasing(spark):
    rng = random.Random(1)
    costs = {8: 12, 16: 17, 32: 40}
    bins = []
    sizes = [rng.randint(1, rng.choice([6, 32])) for _ in range(400)]
    for doc_id in sorted(range(400), key=lambda doc_id: -sizes[doc_id]):
        if candidate_bins := [bin_ for bin_ in bins if bin_["room"] >= sizes[doc_id]]:
            best_bin = min(candidate_bins, key=lambda bin_: bin_["room"])
        else:
            candidate_lengths = [length for length in costs if length >= sizes[doc_id]]
            best_bin = {
                "room": min(candidate_lengths, key=lambda n: costs[n] / n),
                "held": [],
            }
            bins.append(best_bin)
        best_bin["room"] -= sizes[doc_id]
        best_bin["held"].append(doc_id)

    expected = []
    for sequence_id, bin_ in enumerate(bins):
        *offsets, n_tokens = accumulate(
            (sizes[doc_id] for doc_id in bin_["held"]), initial=0
        )
        length = min((length for length in costs if length >= n_tokens), key=costs.get)
        expected += [
            (doc_id, sequence_id, length, offset)
            for doc_id, offset in zip(bin_["held"], offsets)
        ]
    lengths = spark.createDataFrame(enumerate(sizes), "doc_id int, n_tokens int")
    packed = pack_lengths(lengths, costs)
    assert collect_sorted_rows(
        packed.drop("piece", "token_start", "n_tokens")
    ) == sorted(expected)
