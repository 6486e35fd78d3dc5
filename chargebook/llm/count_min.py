"""A count-min sketch for ruling out keys that occur fewer times than a threshold.

Each key increments one counter per row, and the minimum of those counters is an upper bound on its
frequency. Counts are capped at the threshold, and the final sketch stores one bit per counter:
whether it reached the threshold. Tasks pre-aggregate their keys and shuffle only a few bytes per
distinct cell to each counter shard, so hot keys cost no more than rare ones.

The counters are distributed across the cluster, so their number scales with the number of keys. If
the bitmap would be too large to broadcast, each row is folded into a shorter one by OR-ing its
bits. Only keys that reach the threshold, plus about 1 in 64 of the others, then occupy bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chargebook.llm.hashing import GOLDEN_GAMMA, mix64
from chargebook.llm.workers import prepare_workers

_SKETCH_DEPTH = 3
# At this load factor, collisions inflate the estimate for about 1 in 600 keys.
_COUNTERS_PER_KEY = 8
# In a folded row each collision causes many false positives, so collisions must be rarer.
_FOLDED_COUNTERS_PER_KEY = 32
_SHARD_COUNTERS = 2**20
_KEYS_PER_FLUSH = 2**21


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch stored as a row-major bitmap of the counters that `reached` the threshold."""

    reached: np.ndarray

    @staticmethod
    def of(keys_df: DataFrame, times: int, max_bytes: int = 2**26) -> CountMinSketch:
        """Build a sketch with threshold `times` from a materialized column of non-null 64-bit keys.

        The sketch uses three bytes per key, up to `max_bytes`. Beyond that it is folded, and the
        false positive rate rises as more keys reach the threshold. There are no false negatives.
        """
        key_count = max(keys_df.count(), 1)
        target_row_bytes = math.ceil(key_count * _COUNTERS_PER_KEY / 8)
        unfolded_width = width = 8 * max(
            1, min(target_row_bytes, max_bytes // _SKETCH_DEPTH)
        )
        if is_folded := width < 8 * target_row_bytes:
            unfolded_width *= math.ceil(key_count * _FOLDED_COUNTERS_PER_KEY / width)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys in _buffer_batches(batches):
                cells, counts = np.unique(
                    _cell_indices(keys, unfolded_width), return_counts=True
                )
                yield _group_by_shard(cells.repeat(np.minimum(counts, times)))

        def fold_shard(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            cells = key[0].as_py() * _SHARD_COUNTERS + np.flatnonzero(
                _accumulate_counters(batches) >= times
            )
            if len(cells):
                yield _group_by_shard(
                    np.unique(cells // unfolded_width * width + cells % width)
                )

        def pack_shard(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            bits = np.packbits(
                _accumulate_counters(batches) >= (1 if is_folded else times),
                bitorder="little",
            )
            yield pa.record_batch({"shard": [key[0].as_py()], "bits": [bits.tobytes()]})

        prepare_workers(keys_df.sparkSession)
        partials_df = keys_df.mapInArrow(count_partition, "shard long, places binary")
        if is_folded:
            partials_df = partials_df.groupBy("shard").applyInArrow(
                fold_shard, partials_df.schema
            )
        shards_df = partials_df.groupBy("shard").applyInArrow(
            pack_shard, "shard long, bits binary"
        )
        bitmap = np.zeros(
            (math.ceil(_SKETCH_DEPTH * width / _SHARD_COUNTERS), _SHARD_COUNTERS // 8),
            "u1",
        )
        for shard, bits in shards_df.collect():
            bitmap[shard] = np.frombuffer(bits, "u1")
        return CountMinSketch(bitmap.ravel()[: _SKETCH_DEPTH * width // 8])

    def may_reach(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is False for keys whose count is definitely below the threshold."""
        candidates = np.arange(len(keys))
        width = 8 * len(self.reached) // _SKETCH_DEPTH
        for row in range(_SKETCH_DEPTH):
            cells = _row_cell_indices(keys[candidates], row, width)
            candidates = candidates[self.reached[cells >> 3] >> (cells & 7) & 1 == 1]
        return np.bincount(candidates, minlength=len(keys)) > 0


def _group_by_shard(sorted_cells: np.ndarray) -> pa.RecordBatch:
    shards, offsets = np.divmod(sorted_cells, _SHARD_COUNTERS)
    shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
    buffers = [
        part.tobytes() for part in np.split(offsets.astype("u4"), shard_starts[1:])
    ]
    return pa.record_batch({"shard": shards[shard_starts], "places": buffers})


def _accumulate_counters(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counters = np.zeros(_SHARD_COUNTERS, np.int64)
    for batch in batches:
        np.add.at(
            counters, np.frombuffer(b"".join(batch["places"].to_pylist()), "u4"), 1
        )
    return counters


def _cell_indices(keys: np.ndarray, width: int) -> np.ndarray:
    return np.concatenate(
        [_row_cell_indices(keys, row, width) for row in range(_SKETCH_DEPTH)]
    )


def _row_cell_indices(keys: np.ndarray, row: int, width: int) -> np.ndarray:
    salt = np.uint64(int(GOLDEN_GAMMA) * (row + 1) % 2**64)
    return (mix64(keys.view(np.uint64) + salt) % np.uint64(width)).view(
        np.int64
    ) + row * width


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch[0].to_numpy())
        size += len(batch)
        if size >= _KEYS_PER_FLUSH:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)
