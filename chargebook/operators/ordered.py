"""Skew-tolerant running totals, row numbers and previous/next values within groups.

A window sends a whole group to one task, which fails when one account holds a third of all rows or
when the group is the whole table. Here ordinary groups use a plain window, while skewed groups are
range-partitioned into consecutive blocks. Each block is windowed independently, then joined to a
summary with one row per block that holds the carryover from the other blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from chargebook.functions.money import coalesce_zero
from chargebook.session import rows_per_task
from chargebook.sources.scratch import materialize, materialize_lookup

# Expected sample count for a group at the size threshold. Groups above half this count are split.
_SAMPLED_PER_LARGE_GROUP = 100
# Above this many skewed groups, handling them separately saves little, so all groups are split.
_MAX_LISTED_GROUPS = 4096


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by ascending `order` within each group.

    The sort key must be unique within a group. Negate a numeric column to sort descending.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    whole: DataFrame | None
    split: DataFrame | None

    @staticmethod
    def of(
        df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Detect skewed groups and split them into blocks. Without keys, all rows form one group.

        With keys, `df` is scanned more than once, so materialize it first if that is expensive.
        """
        skewed_hashes = _find_skewed_key_hashes(df, keys) if keys else None
        if skewed_hashes is None:
            return OrderedGroups(keys, order, None, _range_partition(df, keys, order))
        if not skewed_hashes:
            return OrderedGroups(keys, order, df, None)
        is_skewed = xxhash64(*keys).isin(skewed_hashes)
        blocks_df = _range_partition(df.where(is_skewed), keys, order)
        return OrderedGroups(keys, order, df.where(~is_skewed), blocks_df)

    @property
    def has_large_group(self) -> bool:
        return self.split is not None

    def with_running_sums(self, **values: Column) -> OrderedGroups:
        """Add running sums through the current row. Nulls count as 0; sum 1 to get row numbers."""

        def build_running_sums(partition_cols: Sequence[str]) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return {
                name: coalesce_zero(F.sum(value).over(frame))
                for name, value in values.items()
            }

        def sum_across_blocks(blocks_df: DataFrame) -> DataFrame:
            carryover_window = _preceding_rows_window(["_group"], ["_block"])
            carryover_df = blocks_df.groupBy("_group", "_block").agg(
                *[
                    F.sum(F.sum(v)).over(carryover_window).alias(f"_{name}")
                    for name, v in values.items()
                ]
            )
            block_sums = build_running_sums(["_group", "_block"])
            sums = {
                name: block_sums[name] + coalesce_zero(f"_{name}") for name in values
            }
            return _apply_block_carryover(blocks_df, carryover_df, sums)

        return replace(
            self,
            whole=(
                None
                if self.whole is None
                else self.whole.withColumns(build_running_sums(self.keys))
            ),
            split=None if self.split is None else sum_across_blocks(self.split),
        )

    def with_previous(self, **values: Column) -> OrderedGroups:
        """Add the nearest non-null value among the rows before each row."""
        return self._with_nearest(values, looking_back=True)

    def with_next(self, **values: Column) -> OrderedGroups:
        """Add the nearest non-null value among the rows after each row."""
        return self._with_nearest(values, looking_back=False)

    def only_those_in(self, keys_df: DataFrame) -> OrderedGroups:
        """Semi-join the groups to `keys_df` without shuffling a split group into one partition."""
        keys = list(self.keys)
        unsplit_df = self.whole
        split_df = self.split
        if unsplit_df is not None:
            unsplit_df = unsplit_df.join(keys_df, keys, "left_semi")
        if split_df is not None:
            matched_keys_df = (
                split_df.select(keys).distinct().join(keys_df, keys, "left_semi")
            )
            split_df = split_df.join(
                materialize_lookup(matched_keys_df), keys, "left_semi"
            )
        return replace(self, whole=unsplit_df, split=split_df)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.split is None:
            return self.whole
        split_df = self.split.drop("_group", "_block")
        return split_df if self.whole is None else self.whole.unionByName(split_df)

    def _with_nearest(
        self, values: dict[str, Column], looking_back: bool
    ) -> OrderedGroups:
        direction, boundary_agg = (asc, max_by) if looking_back else (desc, min_by)

        def build_nearest_values(partition_cols: Sequence[str]) -> dict[str, Column]:
            frame = _preceding_rows_window(
                partition_cols, [direction(column) for column in self.order]
            )
            return {
                name: last(value, True).over(frame) for name, value in values.items()
            }

        def fill_across_blocks(blocks_df: DataFrame) -> DataFrame:
            carryover_window = _preceding_rows_window(["_group"], [direction("_block")])
            sort_key = struct(*self.order)
            boundary_values = {
                n: boundary_agg(v, when(v.isNotNull(), sort_key))
                for n, v in values.items()
            }
            carryover_df = blocks_df.groupBy("_group", "_block").agg(
                *[
                    last(v, True).over(carryover_window).alias(f"_{n}")
                    for n, v in boundary_values.items()
                ]
            )
            block_values = build_nearest_values(["_group", "_block"])
            nearest_values = {
                name: coalesce(block_values[name], f"_{name}") for name in values
            }
            return _apply_block_carryover(blocks_df, carryover_df, nearest_values)

        return replace(
            self,
            whole=(
                None
                if self.whole is None
                else self.whole.withColumns(build_nearest_values(self.keys))
            ),
            split=None if self.split is None else fill_across_blocks(self.split),
        )


def with_row_number(
    df: DataFrame, name: str, order: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a deterministic, 1-based bigint row number within each group."""
    return OrderedGroups.of(df, keys, order).with_running_sums(**{name: lit(1)}).rows()


def get_top_n(df: DataFrame, count: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the top `count` rows, ranked in `place`. Each task emits only its local top rows."""
    top_df = df.orderBy(*order).limit(count)
    return top_df.select(row_number().over(Window.orderBy(*order)).alias("place"), "*")


def _find_skewed_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int] | None:
    """Return the hashes of skewed keys found by sampling, or None if there are too many.

    Sampling error and hash collisions affect only how a group is computed, never its result.
    """
    threshold = rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLED_PER_LARGE_GROUP / threshold)
    sampled_groups = (
        df.select(xxhash64(*keys).alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
    )
    skewed_df = sampled_groups.count().where(col("count") > fraction * threshold / 2)
    skewed_groups = skewed_df.orderBy(desc("count")).take(_MAX_LISTED_GROUPS + 1)
    return (
        [group["hash"] for group in skewed_groups]
        if len(skewed_groups) <= _MAX_LISTED_GROUPS
        else None
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    partitioned_df = df.repartitionByRange(*keys, *order)
    group_key = struct(*keys) if keys else lit(0)
    # Range bounds are resampled on every execution. Checkpoint to keep block assignments stable.
    return materialize(
        partitioned_df.withColumns(
            {"_group": group_key, "_block": spark_partition_id()}
        )
    )


def _preceding_rows_window(
    partition_cols: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_block_carryover(
    blocks_df: DataFrame, carryover_df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    joined_df = blocks_df.join(carryover_df, ["_group", "_block"])
    return joined_df.withColumns(columns).drop(*[f"_{name}" for name in columns])
