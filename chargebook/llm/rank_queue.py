"""Byte-pair encoding (BPE) merges using a bucket queue indexed by a hierarchical bitmap.

The tokens of a pre-token form a doubly linked list over its byte positions. Each adjacent pair that
merges into a token is enqueued, by its left position, in the bucket for that token's rank. One
bitmap tracks the non-empty buckets, the next level tracks its non-zero words, and so on up to a
single word, so a few find-first-set operations give the lowest rank. Deletion is lazy: entries
invalidated by a merge are skipped when their bucket is popped.

Running time is therefore roughly linear in the number of bytes, regardless of pre-token length.
Many pre-tokens share one queue, and each bucket is merged in one vectorized step.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from chargebook.llm.hashing import RaggedArray

# Sentinel for a missing token or rank. It exceeds every valid rank, so it is never the minimum.
NONE = 2**31 - 1

_WORD_BITS = 64


class RankQueue:
    """Priority queue that buckets positions by rank and pops the entire lowest-rank bucket."""

    def __init__(self, rank_count: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-rank_count // _WORD_BITS)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // _WORD_BITS))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping those whose rank is `NONE`."""
        order = ranks.argsort()[: np.count_nonzero(ranks != NONE)]
        if not len(order):
            return
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and unordered positions."""
        rank = 0
        for words in reversed(self._levels):
            first_set = (words[rank] & -words[rank]).bit_length() - 1
            rank = rank * _WORD_BITS + first_set
        index = rank
        for words in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            words[index] ^= 1 << bit
            if words[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank], index = [], rank
        for words in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            words[index] |= 1 << bit


@dataclass(frozen=True)
class MergeTable:
    """Lookup tables for the token id of each byte and the rank of each mergeable token pair.

    `pairs` packs the two ids of each pair into one integer. It is sorted and ends with a sentinel
    pair that never merges.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    rank_count: int

    @staticmethod
    def of(ranks: Mapping[bytes, int]) -> MergeTable:
        """Build the merge table from a vocabulary in which each token's id is its rank."""
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs all bytes, but lacks {missing[0]}"
            )
        rank_by_pair = {NONE << 32 | NONE: NONE}
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    rank_by_pair[ranks[token[:split]] << 32 | ranks[token[split:]]] = (
                        rank
                    )
        pairs, pair_ranks = np.array(sorted(rank_by_pair.items())).T
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return MergeTable(
            byte_ids, pairs.copy(), pair_ranks.astype("i4"), max(ranks.values()) + 1
        )

    def merge(self, pre_tokens: RaggedArray) -> RaggedArray:
        """Encode pre-tokens as ids by repeatedly merging the lowest-rank pair, leftmost on ties."""
        boundaries = pre_tokens.bounds + np.arange(len(pre_tokens.bounds))
        tokens = np.insert(self.byte_ids[pre_tokens.values], pre_tokens.bounds, NONE)
        positions = np.arange(len(tokens), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        pair_ranks = self._ranks(tokens, np.roll(tokens, -1))
        queue = RankQueue(self.rank_count)
        queue.push(pair_ranks, positions)

        while queue:
            rank, candidates = queue.pop()
            candidates = np.sort(candidates[pair_ranks[candidates] == rank])
            if not len(candidates):
                continue
            lefts = _drop_overlapping_pairs(candidates, next_pos[candidates])
            rights = next_pos[lefts]
            previous = prev_pos[lefts]
            following = next_pos[rights]
            merged = np.full(len(lefts), rank, np.int32)
            # Merges apply left to right, so an adjacent pair on the left counts as already merged.
            neighbours = tokens[previous]
            is_adjacent = previous[1:] == rights[:-1]
            neighbours[1:][is_adjacent], previous[1:][is_adjacent] = (
                rank,
                lefts[:-1][is_adjacent],
            )
            left_ranks = self._ranks(neighbours, merged)
            right_ranks = self._ranks(merged, tokens[following])

            ready = slice(None)
            if (preempts := np.minimum(left_ranks, right_ranks) < rank).any():
                ready = _until_first_preempting_merge(
                    preempts, np.searchsorted(boundaries, lefts)
                )
                queue.push(np.full(len(candidates), rank), candidates)
            lefts = lefts[ready]
            rights = rights[ready]
            previous = previous[ready]
            tokens[lefts], tokens[rights], pair_ranks[rights] = rank, NONE, NONE
            next_pos[lefts], prev_pos[following[ready]] = following[ready], lefts
            pair_ranks[lefts], pair_ranks[previous] = (
                right_ranks[ready],
                left_ranks[ready],
            )
            queue.push(
                np.append(right_ranks[ready], left_ranks[ready]),
                np.append(lefts, previous),
            )
        return RaggedArray(tokens, boundaries).where(tokens != NONE)

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = left_ids.astype(np.int64) << 32 | right_ids
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], NONE
        )


def _drop_overlapping_pairs(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, such as those in 'aaaa'."""
    overlaps = lefts[1:] == rights[:-1]
    if not overlaps.any():
        return lefts
    indices = np.arange(len(lefts))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return lefts[(indices - run_starts) % 2 == 0]


def _until_first_preempting_merge(
    preempts: np.ndarray, pre_token_ids: np.ndarray
) -> np.ndarray:
    """Select each pre-token's merges up to and including the first that creates a lower-rank pair.

    That pair must be merged before the rest of the bucket. This never happens with a vocabulary
    from standard BPE training.
    """
    prior_counts = np.cumsum(preempts) - preempts
    return prior_counts == prior_counts[np.searchsorted(pre_token_ids, pre_token_ids)]
