"""Batch key lookups that use predicate pushdown to avoid scanning or shuffling most of a table.

A range predicate is pushed down for each cluster of keys, so Parquet statistics can skip the data
between clusters if the files are roughly sorted by key. Small batches use IN lists, so the Bloom
filters enabled by `get_bloom_filter_options` can also skip row groups regardless of sort order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    log2,
    percentile_approx,
    signum,
    sort_array,
)

from chargebook.session import rows_per_task
from chargebook.sources.scratch import materialize

# Maximum range predicates per scan. Additional keys widen the ranges; no key is dropped.
_MAX_RANGES = 32
_CELLS_PER_DOUBLING = 16
# A smaller gap between keys is unlikely to span a Parquet page, so it is not worth a new range.
_MIN_GAP = 4096
# At this IN-list size, the Bloom filter's false positive rate is about 1% per row group.
_MAX_IN_LIST_KEYS = 1024
_BLOOM_FILTER_FPP = 1e-5
# This false positive probability requires just under four bytes per row in a row group.
_BLOOM_FILTER_BYTES = 2**22


@dataclass(frozen=True)
class KeySet:
    """The distinct non-null values of a batch's integer `key` column.

    All of them satisfy `condition`. If it also matches other values, `rows` holds the exact set.
    """

    key: str
    condition: Column
    rows: DataFrame | None = None

    @staticmethod
    def of(batch_df: DataFrame, key: str) -> KeySet:
        """Build a key set that can be reused across tables, reading `batch_df` only once."""
        keys_df = materialize(batch_df.select(key).dropna().distinct())
        max_keys = rows_per_task(batch_df.sparkSession)
        collected_keys = (
            keys_df.limit(max_keys + 1).agg(sort_array(collect_list(key))).first()[0]
        )
        keys = np.array(collected_keys, np.int64)
        if len(keys) > max_keys:
            return KeySet(
                key,
                _build_range_predicate(key, *_compute_cell_bounds(keys_df, key)),
                keys_df,
            )
        if len(keys) > _MAX_IN_LIST_KEYS:
            return KeySet(
                key, _build_range_predicate(key, keys, keys), broadcast(keys_df)
            )
        clusters = np.split(keys, _cuts(keys, keys)) if collected_keys else []
        in_clauses = (
            f"{key} IN ({', '.join(f'{value}L' for value in cluster)})"
            for cluster in clusters
        )
        return KeySet(key, expr(" OR ".join(in_clauses) or "false"))

    def pick(self, df: DataFrame) -> DataFrame:
        """Filter `df` to these keys. If the keys fit in one task, `df` is not shuffled."""
        candidates_df = df.where(self.condition)
        if self.rows is None:
            return candidates_df
        # Distinct keys make an inner join safe. A semi-join would be repeated per union branch.
        return candidates_df.join(self.rows, self.key).select(*df.columns)


def filter_by_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose integer `key` occurs in `batch_df`."""
    return KeySet.of(batch_df, key).pick(df)


def get_bloom_filter_options(spark: SparkSession, key: str) -> dict[str, object]:
    """Return Parquet writer options that add a Bloom filter on `key` to each row group."""
    return {
        "parquet.block.row.count.limit": min(
            10 * rows_per_task(spark), _BLOOM_FILTER_BYTES // 4
        ),
        "parquet.bloom.filter.max.bytes": _BLOOM_FILTER_BYTES,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.fpp#{key}": _BLOOM_FILTER_FPP,
        # Small row groups use the smallest sufficient candidate size; each is half the previous.
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{key}": 10,
    }


def _compute_cell_bounds(keys_df: DataFrame, key: str) -> np.ndarray:
    """Return the sorted min and max keys of log-scale bins, which are narrowest at the median."""
    distance = (
        col(key).cast("double") - keys_df.agg(percentile_approx(key, 0.5, 100)).scalar()
    )
    # On this scale, 64-bit keys fall into at most about 2,000 bins.
    bin_index = floor(
        signum(distance) * log2(F.abs(distance) + 1) * _CELLS_PER_DOUBLING
    )
    bounds_df = (
        keys_df.withColumn("cell", bin_index)
        .groupBy("cell")
        .agg(F.min(key), F.max(key))
    )
    return np.array(sorted(map(tuple, bounds_df.drop("cell").collect())), np.int64).T


def _cuts(lower_bounds: np.ndarray, upper_bounds: np.ndarray) -> np.ndarray:
    """Return the split indices at the widest gaps between sorted bins."""
    gaps = (lower_bounds[1:] - upper_bounds[:-1]).view(np.uint64)
    widest_indices = gaps.argsort()[::-1][: _MAX_RANGES - 1]
    return np.sort(widest_indices[gaps[widest_indices] >= _MIN_GAP]) + 1


def _build_range_predicate(
    key: str, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> Column:
    split_indices = _cuts(lower_bounds, upper_bounds)
    ranges = zip(
        lower_bounds[np.append(0, split_indices)],
        upper_bounds[np.append(split_indices, 0) - 1],
    )
    return expr(
        " OR ".join(f"{key} >= {low}L AND {key} <= {high}L" for low, high in ranges)
    )
