"""A MinHash index, partitioned by item size, for finding benchmark items contained in texts.

A short item and a long document have near-zero Jaccard similarity even if one contains the other.
Following Zhu et al., "LSH Ensemble" (2016), items are therefore partitioned by size, and each
partition gets its own search settings. A document is split into blocks whose shingle count is the
partition's maximum item size, and every block is sketched.

Consider an item of q shingles, s of which occur anywhere in a document, and blocks of w shingles.
Each of the s is the minimum of both the item and its own block with probability at least
1 / (q + w - 1), and these events are mutually exclusive. One hash function thus finds the pair with
probability at least s / (q + w - 1), regardless of document length, and each partition uses enough
hash functions to make false negatives rare. Every candidate pair is then verified exactly, on words
rather than hashes.

Items often share an instruction or a question stem, which would make each document that quotes it a
candidate for all of them. Such common shingles are dropped from an item's sketch if enough others
remain. With c dropped, a document that contains the item still has s - c of the remaining q - c, so
the same bound holds for these counts.

An item shorter than the shingle width is treated as a single shingle of its own width. Its
partition has a block size of one, so a single hash function is guaranteed to find it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chargebook.llm.hashing import (
    UNSPACED_SCRIPT_RANGES,
    RaggedArray,
    bucket_indices,
    mix64,
    concat_ranges,
    hash_shingles,
    word_hashes,
)
from chargebook.llm.workers import to_strings, iter_chunk_slices

MATCHES_TYPE = pa.list_(
    pa.struct(
        [(name, pa.int64()) for name in ("item_id", "shared_shingles", "item_shingles")]
    )
)

_UNSPACED_CHAR_CLASS = "".join(
    f"{chr(first)}-{chr(last)}" for first, last in UNSPACED_SCRIPT_RANGES
)
_WORD_PATTERN = re.compile(rf"[^\W_{_UNSPACED_CHAR_CLASS}]+|[^\W_]")
_MIN_BLOCK_SIZE = 16
# A shingle is common if it occurs in more than this many items.
_COMMON_SHINGLE_THRESHOLD = 16
# Maximum fraction of the shingles required for a match that a sketch may drop.
_MAX_DROPPED_FRACTION = 0.75


class Partition(NamedTuple):
    """Partition key for items with up to `block_size` shingles of `width` words each."""

    width: int
    block_size: int

    @staticmethod
    def of(width: int, size: int) -> Partition:
        block_size = (
            max(_MIN_BLOCK_SIZE, 1 << (size - 1).bit_length()) if size > 1 else 1
        )
        return Partition(width, block_size)


@dataclass(frozen=True)
class SearchSettings:
    """Settings for containment search.

    A document matches an item if it has at least `min_containment` of the item's distinct shingles.
    There are no false positives, and the false negative probability is below `miss_chance`.
    Each index holds at most `index_bytes` of text, plus one item.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_chance: float = 1e-6
    index_bytes: int = 2**24

    def __post_init__(self) -> None:
        if not (0 < self.min_containment <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("min_containment and miss_chance must lie between 0 and 1")

    def hash_functions(
        self, item_sizes: np.ndarray, num_dropped: np.ndarray, block_size: int
    ) -> int:
        """Return the number of hash functions needed for the worst-case item."""
        min_shared = np.maximum(1, self.min_containment * item_sizes - num_dropped)
        collision_prob = np.min(
            min_shared / (item_sizes - num_dropped + block_size - 1)
        )
        if collision_prob == 1:
            return 1
        return math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))


@dataclass(frozen=True)
class ItemIndex:
    """An inverted index from per-partition MinHash values to benchmark items.

    `sizes` holds each item's distinct shingle count and `hashed` its shingle hashes. `functions`
    maps a partition to its number of hash functions. `keys` is sorted, and `maybe_key` is a
    Bloom-style prefilter that rejects most absent keys without a binary search.
    """

    item_ids: list[int | None]
    texts: list[str]
    partitions: list[Partition]
    sizes: np.ndarray
    hashed: RaggedArray
    settings: SearchSettings
    functions: dict[Partition, int]
    keys: np.ndarray
    items: np.ndarray
    maybe_key: np.ndarray

    @staticmethod
    def of(items: pa.Table, settings: SearchSettings) -> ItemIndex:
        text_column = items["text"].combine_chunks()
        texts = to_strings(text_column)
        sizes = []
        partitions = []
        items_by_partition = {}
        for item_idx, words in enumerate(map(_words, texts)):
            width = min(len(words), settings.shingle_words)
            sizes.append(len(_shingle_set(words, width)))
            partitions.append(Partition.of(width, sizes[-1]))
            if words:
                items_by_partition.setdefault(partitions[-1], []).append(item_idx)
        sizes = np.array(sizes, np.int64)
        hashes = _distinct_hashes(text_column, settings.shingle_words)
        filtered_hashes = _drop_common_shingles(
            hashes, _MAX_DROPPED_FRACTION * settings.min_containment * hashes.sizes
        )
        num_dropped = hashes.sizes - filtered_hashes.sizes

        num_hashes_by_partition = {}
        keys = [np.empty(0, np.uint64)]
        item_indices = [np.empty(0, np.int32)]
        for partition, indices in items_by_partition.items():
            members = np.array(indices, np.int32)
            num_hashes = settings.hash_functions(
                sizes[members], num_dropped[members], partition.block_size
            )
            num_hashes_by_partition[partition], member_hashes = (
                num_hashes,
                filtered_hashes.take(members),
            )
            for multiplier in _hash_multipliers(num_hashes):
                minhashes = np.minimum.reduceat(
                    member_hashes.values * multiplier, member_hashes.bounds[:-1]
                )
                keys.append(minhashes + partition.block_size)
                item_indices.append(members)
        keys = np.concatenate(keys)
        item_indices = np.concatenate(item_indices)
        order = np.argsort(keys)
        bits = min(24, len(keys).bit_length() + 5)
        prefilter = np.zeros(2**bits, bool)
        prefilter[bucket_indices(keys, bits)] = True
        item_fields = items["item_id"].to_pylist(), texts, partitions, sizes, hashes
        return ItemIndex(
            *item_fields,
            settings,
            num_hashes_by_partition,
            keys[order],
            item_indices[order],
            prefilter,
        )

    def search(self, texts: list[str]) -> pa.ListArray:
        """Return the items contained in each text, with their shared and total shingle counts."""
        hashes_by_width = shingles_by_width(texts, self.functions)
        matches = [[] for _ in texts]
        query_keys = sketch_keys(
            len(texts), hashes_by_width, self.functions, self._may_have
        )
        hits = query_keys.where(_isin_sorted(query_keys.values, self.keys))
        for text_idx in np.flatnonzero(hits.sizes)[:, None]:
            text_hashes = np.concatenate(
                [hashes.take(text_idx).values for hashes in hashes_by_width.values()]
            )
            candidates = self._candidates(text_hashes, hits.take(text_idx).values)
            items = [
                (self.item_ids[item_idx], self.texts[item_idx])
                for item_idx in candidates
            ]
            matches[text_idx[0]] = (
                verify_candidates(texts[text_idx[0]], items, self.settings)
                if items
                else []
            )
        return pa.array(matches, MATCHES_TYPE)

    def _may_have(self, keys: np.ndarray) -> np.ndarray:
        return self.maybe_key.take(
            bucket_indices(keys, len(self.maybe_key).bit_length() - 1)
        )

    def _candidates(self, text_hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Look up items by key and keep those whose hashes meet the containment threshold."""
        starts, ends = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        item_indices = np.unique(self.items[concat_ranges(starts, ends - starts)])
        item_hashes = self.hashed.take(item_indices)
        sizes = self.sizes[item_indices]
        num_missing = item_hashes.where(
            ~_isin_sorted(item_hashes.values, np.sort(text_hashes))
        ).sizes
        return item_indices[
            (sizes - num_missing) / sizes >= self.settings.min_containment
        ]


def shingles_by_width(
    texts: list[str], partitions: Iterable[Partition]
) -> dict[int, RaggedArray]:
    words = word_hashes(texts)
    return {
        width: hash_shingles(words, width) for width in {p.width for p in partitions}
    }


def sketch_keys(
    num_texts: int,
    hashes_by_width: Mapping[int, RaggedArray],
    num_hashes_by_partition: Mapping[Partition, int],
    prefilter: Callable[[np.ndarray], np.ndarray],
) -> RaggedArray:
    """Return each text's distinct block MinHash keys, across partitions, that pass `prefilter`."""
    keys = [np.empty(0, np.uint64)]
    text_indices = [np.empty(0, np.int64)]
    for width, hashes in hashes_by_width.items():
        num_hashes_by_size = {
            p.block_size: n
            for p, n in num_hashes_by_partition.items()
            if p.width == width
        }
        block_starts = {
            size: concat_ranges(hashes.bounds[:-1], -(-hashes.sizes // size), size)
            for size in num_hashes_by_size
        }
        for hash_idx, multiplier in enumerate(
            _hash_multipliers(max(num_hashes_by_size.values()))
        ):
            permuted = hashes.values * multiplier
            for size, starts in block_starts.items():
                if hash_idx < num_hashes_by_size[size]:
                    block_keys = np.minimum.reduceat(permuted, starts) + size
                    selected = np.flatnonzero(prefilter(block_keys))
                    keys.append(block_keys[selected])
                    text_indices.append(
                        hashes.bounds.searchsorted(starts[selected], "right") - 1
                    )
    keys = np.concatenate(keys)
    text_indices = np.concatenate(text_indices)
    sizes = np.bincount(text_indices, minlength=num_texts)
    return RaggedArray.of_sizes(keys[text_indices.argsort()], sizes).distinct()


def verify_candidates(
    text: str, items: Iterable[tuple[int | None, str]], settings: SearchSettings
) -> list[tuple[int | None, int, int]]:
    """Compute exact containment in `text` for candidate (id, text) pairs and return the matches."""
    get_text_shingles = cache(partial(_shingle_set, _words(text)))
    matches = []
    for item_id, item_text in items:
        words = _words(item_text)
        width = min(len(words), settings.shingle_words)
        item_shingles = _shingle_set(words, width)
        num_shared = len(item_shingles & get_text_shingles(width))
        if num_shared / len(item_shingles) >= settings.min_containment:
            matches.append((item_id, num_shared, len(item_shingles)))
    return matches


def _words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _shingle_set(words: list[str], width: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[offset:] for offset in range(width))))


def _distinct_hashes(texts: pa.Array, width: int) -> RaggedArray:
    def hash_items(words: RaggedArray) -> RaggedArray:
        hashes = hash_shingles(words, width)
        for length in range(1, width):
            if len(short_indices := np.flatnonzero(words.sizes == length)):
                hashes.values[hashes.bounds[short_indices]] = hash_shingles(
                    words.take(short_indices), length
                ).values
        return hashes.distinct()

    parts = [
        hash_items(word_hashes(to_strings(texts[chunk])))
        for chunk in iter_chunk_slices(texts)
    ]
    values = np.concatenate([np.empty(0, np.uint64), *(part.values for part in parts)])
    return RaggedArray.of_sizes(values, (size for part in parts for size in part.sizes))


def _drop_common_shingles(hashes: RaggedArray, max_dropped: np.ndarray) -> RaggedArray:
    """Drop each item's common shingles, unless their count exceeds its `max_dropped` limit."""
    _, inverse, counts = np.unique(
        hashes.values, return_inverse=True, return_counts=True
    )
    is_common = counts[inverse] > _COMMON_SHINGLE_THRESHOLD
    can_drop = hashes.where(is_common).sizes <= max_dropped
    return hashes.where(~(is_common & np.repeat(can_drop, hashes.sizes)))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _hash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each of which defines a permutation of well-mixed hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1
