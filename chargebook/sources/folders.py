"""Track the Parquet folders that make up a table and merge them on read."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from chargebook.functions.money import coalesce_zero
from chargebook.operators.probing import KeySet
from chargebook.sources import files
from chargebook.sources.subtotals import Subtotals

MONTH_PARTITION_COLUMN = "in_month"

_LAYER_COLUMN = "_layer"


class Layer(NamedTuple):
    """A folder of added `rows`, with the number of `changes` compacted into it.

    A patch layer also has a folder of `keys` and replaces earlier rows with those keys.
    """

    rows: str
    keys: str | None = None
    changes: int = 1


@dataclass(frozen=True)
class TableFolders:
    """A table's storage layout: its `base` folders, `appended` layers and `patches`.

    If `by_month_of` is set, each base folder is either one monthly partition or a parent of monthly
    partitions. `is_derived` marks a table that can be rebuilt from the others. `written_by`
    identifies the job that imported the table from another ledger.
    """

    base: tuple[str, ...]
    schema: dict[str, Any] | None = field(default=None, compare=False)
    by_month_of: str | None = None
    is_derived: bool = False
    appended: tuple[Layer, ...] = ()
    patches: tuple[Layer, ...] = ()
    patch_key: tuple[str, ...] = ()
    replaced_groups: int = 0
    written_by: str | None = field(default=None, compare=False)

    @staticmethod
    def from_json(entry: dict[str, Any]) -> TableFolders:
        tuple_fields = {name: tuple(entry[name]) for name in ("base", "patch_key")}
        layers = {
            n: tuple(Layer(*layer) for layer in entry[n])
            for n in ("appended", "patches")
        }
        return TableFolders(**entry | tuple_fields | layers)

    @property
    def paths(self) -> list[str]:
        """The distinct root folders that were written, without monthly partition subfolders."""
        roots = [
            folder.partition(f"/{MONTH_PARTITION_COLUMN}=")[0] for folder in self.base
        ]
        for layer in (*self.appended, *self.patches):
            roots += [layer.keys or layer.rows, layer.rows]
        return list(dict.fromkeys(roots))

    def base_folders(
        self, spark: SparkSession, months: Sequence[date] | None = None
    ) -> list[str]:
        """Return the base data folders, pruning monthly partitions to `months` if given."""
        if not self.by_month_of:
            return list(self.base)
        prefix, partition_dirs = f"{MONTH_PARTITION_COLUMN}=", []
        for folder in self.base:
            if f"/{prefix}" in folder:
                partition_dirs.append(folder)
            else:
                names = files.list_names(spark, folder)
                partition_dirs += [
                    f"{folder}/{name}" for name in names if name.startswith(prefix)
                ]
        suffixes = tuple(f"{prefix}{month}" for month in months) if months else ""
        return [folder for folder in partition_dirs if folder.endswith(suffixes)]

    def row_folders(self, spark: SparkSession) -> list[str]:
        """Return the base and appended data folders."""
        return [*self.base_folders(spark), *(layer.rows for layer in self.appended)]

    def rows(
        self,
        spark: SparkSession,
        months: Sequence[date] | None = None,
        only: KeySet | None = None,
    ) -> DataFrame:
        df = self.read(spark, *self.base_folders(spark, months))
        if self.appended:
            df = df.unionByName(
                self.read(spark, *[layer.rows for layer in self.appended])
            )
        return self.patched(df, self.patches, only)

    def subtotals(self, spark: SparkSession, spec: Subtotals) -> DataFrame:
        """Return the table's subtotals.

        Patches are applied after aggregation, so the subtotals must include `patch_key`.
        """
        layer_folders = [
            self.row_folders(spark),
            *([patch.rows] for patch in self.patches),
        ]
        subtotal_dfs = [
            spec.of(self.read(spark, *folders), folders) for folders in layer_folders
        ]
        return self._overlaid(subtotal_dfs, self.patches)

    def read(self, spark: SparkSession, *folders: str) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        if not folders:
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet(*folders)

    def patched(
        self, df: DataFrame, patches: Sequence[Layer], only: KeySet | None = None
    ) -> DataFrame:
        """Apply any number of patches to `df` with a single join.

        If `only` is given, each layer is filtered to those keys before the join.
        """
        layers = [df, *(self.read(df.sparkSession, patch.rows) for patch in patches)]
        return self._overlaid(layers, patches, only)

    def unpatched(
        self, df: DataFrame, patches: Sequence[Layer], only: KeySet | None = None
    ) -> DataFrame:
        """Return the rows that no patch replaces. Assumes `df` is already filtered to `only`."""
        if not patches:
            return df
        keys_df = self.patched_keys(df.sparkSession, patches)
        if only and only.key in self.patch_key:
            keys_df = only.pick(keys_df)
        # `Draft.replace_groups` caps its key count, so the keys are safe to broadcast.
        return exclude_keys(df, broadcast(keys_df) if self.replaced_groups else keys_df)

    def patched_keys(self, spark: SparkSession, patches: Sequence[Layer]) -> DataFrame:
        return self.read(spark, *[patch.keys for patch in patches]).select(
            *self.patch_key
        )

    def _overlaid(
        self,
        layers: Sequence[DataFrame],
        patches: Sequence[Layer],
        only: KeySet | None = None,
    ) -> DataFrame:
        """Merge `layers`, dropping rows superseded by a later patch.

        `layers` holds the pre-patch data followed by one DataFrame per patch.
        """
        if not patches:
            return only.pick(layers[0]) if only else layers[0]
        df = (
            only.pick(_union_numbered_layers(layers))
            if only
            else _union_numbered_layers(layers)
        )
        keys_df = _union_numbered_layers(
            self.patched_keys(df.sparkSession, [patch]) for patch in patches
        )
        if only and only.key in self.patch_key:
            keys_df = only.pick(keys_df)
        if self.replaced_groups:
            # The keys are small enough to broadcast without aggregation, avoiding a shuffle on read.
            later_keys_df = broadcast(
                keys_df.toDF(*(f"_later{name}" for name in keys_df.columns))
            )
            join_conditions = [
                col(name) == col(f"_later{name}") for name in self.patch_key
            ]
            join_conditions.append(col(_LAYER_COLUMN) <= col(f"_later{_LAYER_COLUMN}"))
            return df.join(later_keys_df, join_conditions, "left_anti").drop(
                _LAYER_COLUMN
            )
        latest_layer_df = keys_df.groupBy(*self.patch_key).agg(
            (F.max(_LAYER_COLUMN) + 1).alias("_last")
        )
        # Use a left join: Spark would push an anti-join below the union and run it once per layer.
        joined_df = df.join(latest_layer_df, list(self.patch_key), "left")
        return joined_df.where(col(_LAYER_COLUMN) >= coalesce_zero("_last")).select(
            *layers[0].columns
        )


def _union_numbered_layers(layers: Iterable[DataFrame]) -> DataFrame:
    numbered_dfs = (
        df.withColumn(_LAYER_COLUMN, lit(index)) for index, df in enumerate(layers)
    )
    return reduce(DataFrame.unionByName, numbered_dfs)


def exclude_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return df.join(keys_df, keys_df.columns, "left_anti").select(*df.columns)
