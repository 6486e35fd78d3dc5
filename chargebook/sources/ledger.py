"""A ledger is a directory of versioned Parquet tables that are committed atomically.

An unversioned ledger holds one `<table>.parquet` file or folder per table. Jobs never overwrite
these. They write new Parquet folders under `data/` and then add a manifest to `_versions/` that
lists the folders of every table. Readers use the latest manifest, so they see all of a job's
changes or none, and a failed job leaves the ledger unchanged. A new version reuses unchanged
folders, so an append writes only the new rows.
"""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial, reduce
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from chargebook.functions.dates import truncate_to_month
from chargebook.operators.probing import KeySet, get_bloom_filter_options
from chargebook.schemas import DECLARED_TABLES, SchemaError, Table
from chargebook.session import apply_required_settings, rows_per_task, run_concurrently
from chargebook.sources import files, scratch
from chargebook.sources.combinations import Combinations
from chargebook.sources.folders import (
    MONTH_PARTITION_COLUMN,
    Layer,
    TableFolders,
    exclude_keys,
)
from chargebook.sources.subtotals import Subtotals

logger = logging.getLogger(__name__)

# An incremental draft compacts this many layers with the same change count into one.
_LAYERS_PER_MERGE = 4
# Approximate number of keys that fit in the task memory used by one full row.
_KEYS_PER_ROW = 20
# Rewrite a table once its patches exceed both this size and this fraction of its other folders.
_PATCH_BYTES, _PATCH_SHARE = 2**26, 0.25

SaveFn = Callable[[DataFrameWriter, str], None]
Rows = DataFrame | Combinations

_publish_lock = threading.Lock()
_subscribers: WeakKeyDictionary[SparkSession, tuple[str, Callable]] = (
    WeakKeyDictionary()
)


class ConcurrentUpdateError(RuntimeError):
    """Publishing would overwrite another job's changes. Rerun the job on that job's output."""


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `<table>.parquet` (e.g. a call log) from a folder, using its declared schema."""
    path = f"{folder}/{table.name}.parquet"
    if not files.exists(spark, path):
        raise SchemaError(f"No table {table.name} in {folder}")
    return spark.read.schema(_read_validated_schema(spark, path, table)).parquet(path)


def _read_validated_schema(spark: SparkSession, path: str, table: Table) -> StructType:
    return table.reading_schema(spark.read.parquet(path).schema)


def _table_property(name: str) -> property:
    return property(lambda ledger: ledger.table(name))


@dataclass(eq=False, repr=False)
class Ledger:
    """A snapshot of one ledger version, unaffected by versions published later.

    `notes` holds metadata that must be committed with the tables, such as a stream's batch ID.
    """

    spark: SparkSession
    folder: str
    version: int
    _tables: dict[str, TableFolders]
    notes: dict[str, Any]

    regions = _table_property("regions")
    categories = _table_property("categories")
    corporations = _table_property("corporations")
    providers = _table_property("providers")
    members = _table_property("members")
    charges = _table_property("charges")
    payments = _table_property("payments")
    statements = _table_property("statements")

    @staticmethod
    def open(spark: SparkSession, folder: str, version: int | None = None) -> Ledger:
        """Open a version, defaulting to the latest. A folder's unversioned tables are version 0."""
        apply_required_settings(spark)
        folder = files.qualify_path(spark, str(folder))
        version = _find_latest_version(spark, folder) if version is None else version
        if version == 0:
            entries = set(files.list_names(spark, folder))
            names = [name for name in DECLARED_TABLES if f"{name}.parquet" in entries]
            tables = {
                name: TableFolders((f"{folder}/{name}.parquet",)) for name in names
            }
            return Ledger(spark, folder, 0, tables, {})
        manifest = json.loads(files.read_text(spark, _version_file(folder, version)))
        return Ledger(spark, folder, version, {}, manifest["notes"]).showing(
            manifest["tables"]
        )

    def showing(self, listing: dict[str, Any]) -> Ledger:
        """Return a copy of this ledger with only the table snapshots recorded in `listing`."""
        return replace(
            self, _tables={n: TableFolders.from_json(t) for n, t in listing.items()}
        )

    def listing(self, names: Iterable[str]) -> dict[str, Any]:
        """Return JSON-serializable storage metadata for the given tables, suitable for `notes`."""
        return {name: asdict(self._tables[name]) for name in names}

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's storage paths, which change whenever its data changes."""
        return self._stored(name).paths

    def written_folders(self, min_age_seconds: float = 0) -> list[str]:
        """List the data folders of jobs that started before this version, including failed jobs."""
        data_dir, paths = f"{self.folder}/data", []
        for table in files.list_names(self.spark, data_dir):
            for name in files.list_names(self.spark, f"{data_dir}/{table}"):
                version, written_at = map(int, name.split("-")[:2])
                if (
                    version <= self.version
                    and time.time() - written_at >= min_age_seconds
                ):
                    paths.append(f"{data_dir}/{table}/{name}")
        return paths

    def table(self, name: str, months: Sequence[date] | None = None) -> DataFrame:
        """Read a table.

        `months` enables partition pruning for tables partitioned by month. It does not replace a
        filter: rows stored outside monthly partitions are always returned.
        """
        return self._readable(name).rows(self.spark, months)

    def look_up(self, name: str, keys: KeySet) -> DataFrame:
        """Return the rows of a table that match `keys`.

        Unlike a join with the full table, this never shuffles unmatched rows to apply patches.
        """
        return self._readable(name).rows(self.spark, only=keys)

    def subtotals(self, name: str, spec: Subtotals) -> DataFrame:
        """Compute counts and sums over a table. The grouping keys must include its patch key."""
        return self._readable(name).subtotals(self.spark, spec)

    def layout(self, name: str) -> TableFolders:
        return self._readable(name)

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist yet."""
        return self.table(name) if name in self._tables else None

    def rows_in(self, name: str, folder: str) -> DataFrame:
        """Read the rows written by a single change without scanning the rest of the table."""
        return self._readable(name).read(self.spark, folder)

    def draft(
        self,
        output_dir: str | None = None,
        job: str | None = None,
        incremental: bool = False,
    ) -> Draft:
        """Start a new version based on this snapshot, to be published to `output_dir`.

        `output_dir` defaults to a new scratch folder. Outside this ledger's own folder, a draft
        may overwrite the output of an earlier draft with the same `job` and source ledger.

        An `incremental` draft writes row-level changes as layers instead of rewriting the table.
        It periodically compacts the latest layers, so the layer count grows only logarithmically.
        """
        folder = files.qualify_path(
            self.spark, str(output_dir or scratch.new_scratch_path(self.spark))
        )
        parent_version = (
            self.version
            if folder == self.folder
            else _find_latest_version(self.spark, folder)
        )
        job = f"{job} of {self.folder}" if job and folder != self.folder else None
        tables = dict(self._tables)
        notes = dict(self.notes)
        return Draft(
            self.spark,
            folder,
            parent_version + 1,
            tables,
            notes,
            self,
            job,
            incremental,
        )

    def _stored(self, name: str) -> TableFolders:
        if name not in self._tables:
            raise SchemaError(f"No table {name} in {self.folder}")
        layout = self._tables[name]
        if layout.schema is None:
            schema = _read_validated_schema(
                self.spark, layout.base[0], DECLARED_TABLES[name]
            )
            layout = self._tables[name] = replace(layout, schema=schema.jsonValue())
        return layout

    def _readable(self, name: str) -> TableFolders:
        return self._stored(name)


@dataclass(eq=False, repr=False)
class Draft(Ledger):
    """An uncommitted ledger version. It reads its own writes; others see them after `publish`.

    Writes are deferred until an affected table is read or the draft is published. They then run
    concurrently, so small outputs do not leave the cluster idle.
    """

    start: Ledger
    job: str | None
    incremental: bool
    _waiting: list[tuple[str, Callable[[], None]]] = field(default_factory=list)

    @staticmethod
    def of_folder(spark: SparkSession, output_dir: str | None) -> Draft:
        """Start a draft from `output_dir`, which may be empty, or in a new scratch folder."""
        folder = output_dir or scratch.new_scratch_path(spark)
        return Ledger.open(spark, folder).draft(folder)

    def replace(
        self,
        name: str,
        rows: Rows,
        is_derived: bool = False,
        by_month_of: str | None = None,
    ) -> None:
        """Overwrite a table with `rows`, preserving its monthly partitioning and derived flag."""
        previous = self._tables.get(name, TableFolders(()))
        is_derived = is_derived or previous.is_derived
        by_month_of = by_month_of or previous.by_month_of
        base = (self._write(name, rows, by_month_of),)
        self._tables[name] = TableFolders(
            base, _serialize_schema(rows), by_month_of, is_derived
        )

    def lay_out(self, name: str, df: DataFrame, save: SaveFn) -> str:
        """Overwrite a table using a custom `save` function and return the output folder."""
        folder = self._write(name, df, save=save)
        self._tables[name] = TableFolders((folder,), _serialize_schema(df))
        return folder

    def lay_out_by_month(self, name: str, column: str) -> None:
        """Rewrite a table partitioned by the calendar month of a date or timestamp column."""
        df = self.table(name)
        self._tables[name] = replace(self._tables[name], by_month_of=column)
        self.replace(name, _rebalance_by_month(df, column))

    def settle(
        self, name: str, is_open: Column, settle_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `settle_fn` to the open rows. It must modify only the rows that it closes.

        Only folders or monthly partitions with newly closed rows are rewritten. In an unpartitioned
        table, their open rows go to a separate folder, so the next call need not rewrite the rest.
        """
        layout, is_closed = self._readable(name), ~is_open.eqNullSafe(True)
        if layout.patches:
            self.replace(name, self.table(name))
            layout = self._readable(name)
        base = layout.base_folders(self.spark)
        folder_dfs = [
            layout.read(self.spark, folder).withColumn("_folder", lit(folder))
            for folder in (*base, *(layer.rows for layer in layout.appended))
        ]
        if not folder_dfs:
            return
        newly_closed_df = settle_fn(
            reduce(DataFrame.unionByName, folder_dfs).where(is_open)
        ).where(is_closed)
        affected_folders = {
            row["_folder"]
            for row in newly_closed_df.select("_folder").distinct().collect()
        }
        if not affected_folders:
            return

        df = layout.read(self.spark, *sorted(affected_folders))
        base_df = df.where(is_closed)
        updated_df = settle_fn(df.where(is_open))
        appended = [
            layer for layer in layout.appended if layer.rows not in affected_folders
        ]
        if layout.by_month_of:
            base_df = base_df.unionByName(
                _rebalance_by_month(updated_df, layout.by_month_of)
            )
        else:
            appended.append(Layer(self._write(name, updated_df)))
        base = [folder for folder in base if folder not in affected_folders]
        base.append(self._write(name, base_df, layout.by_month_of))
        self._tables[name] = replace(layout, base=tuple(base), appended=tuple(appended))

    def append(self, name: str, rows: Rows) -> str:
        """Append rows to a table and return their output folder.

        Columns are matched by name and cast to the table's types. Missing columns are set to null.
        """
        if name not in self._tables:
            self.replace(name, rows)
            return self._tables[name].base[0]
        layout = self._stored(name)
        existing_layers = self._merged(name, layout.appended)
        folder = self._write(
            name, _conform_to_schema(rows, StructType.fromJson(layout.schema))
        )
        self._tables[name] = replace(layout, appended=(*existing_layers, Layer(folder)))
        return folder

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        if name not in self._tables:
            self.replace(name, df)
        elif self._can_patch(name, key):
            self._patch(name, df, key)
        else:
            self.replace(
                name, exclude_keys(self.table(name), df.select(*key)).unionByName(df)
            )

    def update(self, name: str, changes_df: DataFrame, key: str) -> None:
        """Update rows by key with the values of a materialized `changes_df`, including nulls."""
        self.update_together(name, [changes_df], key)

    def update_together(
        self, name: str, updates: Sequence[DataFrame], key: str
    ) -> None:
        """Apply several `update`s in order, reading and writing each row only once."""

        def apply_update(df: DataFrame, changes_df: DataFrame) -> DataFrame:
            update_cols = [column for column in changes_df.columns if column != key]
            new = col("_new")
            values = {
                c: when(new.isNull(), col(c)).otherwise(new[c]) for c in update_cols
            }
            hinted_df = scratch.broadcast_if_small(changes_df)
            new_values_df = hinted_df.select(key, struct(*update_cols).alias("_new"))
            return (
                df.join(new_values_df, key, "left")
                .withColumns(values)
                .select(*df.columns)
            )

        if self._can_patch(name, [key]):
            keys = KeySet.of(
                reduce(DataFrame.union, (df.select(key) for df in updates)), key
            )
            self._patch(
                name, reduce(apply_update, updates, self.look_up(name, keys)), [key]
            )
        else:
            self.replace(name, reduce(apply_update, updates, self.table(name)))

    def replace_groups(
        self,
        name: str,
        keys_df: DataFrame,
        rows: Rows,
        get_remaining_rows: Callable[[], Rows],
    ) -> str:
        """Replace the groups in a materialized `keys_df` with `rows` and return the output folder.

        Intended for tables too large to shuffle, so readers broadcast the replaced keys. If there
        would be too many keys, the rest of the table is rewritten from `get_remaining_rows`.
        """
        new_key_count = keys_df.count()
        max_keys = _KEYS_PER_ROW * rows_per_task(self.spark)
        key_count = self._stored(name).replaced_groups + new_key_count
        if new_key_count <= max_keys < key_count:
            # Recount: streams replace the same groups repeatedly, and compaction deduplicates keys.
            layout = self._readable(name)
            key_count = (
                layout.patched_keys(self.spark, layout.patches).count() + new_key_count
            )
        if key_count > max_keys:
            self.replace(name, get_remaining_rows())
            return self.append(name, rows)
        folder = self._patch(name, rows, keys_df.columns, keys_df)
        self._tables[name] = replace(
            self._tables[name], replaced_groups=max(key_count, 1)
        )
        return folder

    def finish_writes(self) -> None:
        """Flush pending writes. Reads of the draft are then thread-safe until its next change."""
        run_concurrently(self.spark, [write for _, write in self._waiting])
        self._waiting.clear()

    def publish(self) -> Ledger:
        """Flush pending writes, commit them atomically and return the new version.

        Changes published to the folder by other jobs are preserved. If another job modified a
        non-derived table that this draft also modifies, nothing is published.
        """
        self.finish_writes()
        with _publish_lock:
            ledger = self._on_top_of(Ledger.open(self.spark, self.folder))
            tables = ledger.listing(ledger.table_names)
            manifest = json.dumps({"tables": tables, "notes": ledger.notes})
            path = _version_file(self.folder, ledger.version)
            try:
                files.create_text(self.spark, path, manifest)
            except FileExistsError as error:
                raise ConcurrentUpdateError(
                    f"{path} was published by another job"
                ) from error
            logger.info("Published version %d of %s", ledger.version, self.folder)
            for session, (folder, callback) in list(_subscribers.items()):
                if (
                    folder == self.folder
                    and session.sparkContext is self.spark.sparkContext
                ):
                    callback(replace(ledger, spark=session))
        return ledger

    def _on_top_of(self, latest: Ledger) -> Ledger:
        base_tables = self.start._tables
        ours = {n: t for n, t in self._tables.items() if t != base_tables.get(n)}
        theirs = {
            n: t for n, t in latest._tables.items() if self._is_another_jobs(n, t)
        }
        if conflicts := sorted(
            n for n in ours.keys() & theirs.keys() if not ours[n].is_derived
        ):
            raise ConcurrentUpdateError(
                f"Another job has changed {conflicts} in {self.folder}"
            )
        tagged_tables = {
            name: replace(layout, written_by=self.job) for name, layout in ours.items()
        }
        changed_notes = {
            key: note
            for key, note in self.notes.items()
            if note != self.start.notes.get(key)
        }
        tables = self._tables | theirs | tagged_tables
        notes = self.notes | latest.notes | changed_notes
        return Ledger(self.spark, self.folder, latest.version + 1, tables, notes)

    def _is_another_jobs(self, name: str, published: TableFolders) -> bool:
        """Check for table changes that come from neither the base snapshot nor a run of this job."""
        is_rerun = self.job is not None and published.written_by == self.job
        if is_rerun or published == self.start._tables.get(name):
            return False
        if self.start.folder == self.folder or name not in self._tables:
            return True
        output_prefixes = f"{self.folder}/data/", f"{self.folder}/{name}.parquet"
        return any(path.startswith(output_prefixes) for path in published.paths)

    def _can_patch(self, name: str, key: Sequence[str]) -> bool:
        if not (self.incremental and self._tables[name].patches):
            return self.incremental
        layout = self._readable(name)
        get_size = partial(files.total_bytes, self.spark)
        patch_bytes = get_size(patch.rows for patch in layout.patches)
        if patch_bytes > _PATCH_BYTES and patch_bytes > _PATCH_SHARE * get_size(
            layout.row_folders(self.spark)
        ):
            return False
        return layout.patch_key == tuple(key)

    def _patch(
        self,
        name: str,
        rows: Rows,
        key: Sequence[str],
        keys_df: DataFrame | None = None,
    ) -> str:
        layout = self._stored(name)
        existing_layers = self._merged(name, layout.patches)
        folder = self._write(name, rows)
        patches = (
            *existing_layers,
            Layer(folder, folder if keys_df is None else self._write(name, keys_df)),
        )
        self._tables[name] = replace(
            layout,
            schema=_serialize_schema(rows),
            patches=patches,
            patch_key=tuple(key),
        )
        return folder

    def _merged(self, name: str, layers: tuple[Layer, ...]) -> tuple[Layer, ...]:
        """Apply tiered compaction to the latest layers, cascading whenever the next tier fills."""
        merge_count = total_changes = 0
        while self.incremental:
            required_layers = _LAYERS_PER_MERGE - (merge_count > 0)
            change_counts = [
                layer.changes
                for layer in layers[::-1][merge_count : merge_count + required_layers]
            ]
            if len(change_counts) < required_layers or set(change_counts) != {
                total_changes or 1
            }:
                break
            merge_count, total_changes = (
                merge_count + required_layers,
                total_changes + sum(change_counts),
            )
        if not merge_count:
            return layers

        layout = self._readable(name)
        to_merge = layers[-merge_count:]
        if to_merge[0].keys is None:
            df = layout.read(self.spark, *[layer.rows for layer in to_merge])
            return (
                *layers[:-merge_count],
                Layer(self._write(name, df), None, total_changes),
            )
        df = layout.patched(layout.read(self.spark, to_merge[0].rows), to_merge[1:])
        keys_folder = folder = self._write(name, df)
        if layout.replaced_groups:
            keys_folder = self._write(
                name, layout.patched_keys(self.spark, to_merge).distinct()
            )
        return (*layers[:-merge_count], Layer(folder, keys_folder, total_changes))

    def _readable(self, name: str) -> TableFolders:
        if any(pending_table == name for pending_table, _ in self._waiting):
            self.finish_writes()
        return self._stored(name)

    def _write(
        self,
        name: str,
        rows: Rows,
        by_month_of: str | None = None,
        save: SaveFn | None = None,
    ) -> str:
        folder = f"{self.folder}/data/{name}/{self.version:010}-{int(time.time())}-{uuid4().hex}"
        if isinstance(rows, Combinations):
            rows, save = rows.rows, partial(rows.save, by_month_of)
        writer = rows.write
        if by_month_of:
            with_month_df = rows.withColumn(
                MONTH_PARTITION_COLUMN, truncate_to_month(by_month_of)
            )
            writer = with_month_df.write.partitionBy(MONTH_PARTITION_COLUMN)
        if name in DECLARED_TABLES:
            writer = writer.options(
                **get_bloom_filter_options(self.spark, DECLARED_TABLES[name].key)
            )
        self._waiting.append(
            (name, partial(save or DataFrameWriter.parquet, writer, folder))
        )
        return folder


def publish_table(name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    """Create or overwrite a single table in `output_dir` and read it back."""
    draft = Draft.of_folder(df.sparkSession, output_dir)
    draft.replace(name, df)
    return draft.publish().table(name)


def subscribe(
    spark: SparkSession, folder: str, callback: Callable[[Ledger], None]
) -> None:
    """Register `callback` for each new version that this application publishes to `folder`.

    A session can subscribe to only one folder at a time.
    """
    _subscribers[spark] = files.qualify_path(spark, str(folder)), callback


def _version_file(folder: str, version: int) -> str:
    return f"{folder}/_versions/{version:010}.json"


def _find_latest_version(spark: SparkSession, folder: str) -> int:
    """Find the latest version by exponential search, which relies on contiguous version numbers.

    This needs only a few existence checks, even after a stream has published many versions.
    """
    latest, step = 0, 1
    while files.exists(spark, _version_file(folder, latest + step)):
        latest, step = latest + step, 2 * step
    while step := step // 2:
        if files.exists(spark, _version_file(folder, latest + step)):
            latest += step
    return latest


def _serialize_schema(rows: Rows) -> dict[str, Any]:
    return rows.schema.toNullable().jsonValue()


def _conform_to_schema(rows: Rows, schema: StructType) -> Rows:
    if isinstance(rows, Combinations):
        return (
            rows
            if rows.schema.toNullable() == schema
            else _conform_to_schema(rows.rows, schema)
        )
    input_cols = set(rows.columns)
    if unknown_cols := input_cols - set(schema.names):
        raise SchemaError(f"Cannot append unknown columns {sorted(unknown_cols)}")
    missing_cols = {name: lit(None) for name in schema.names if name not in input_cols}
    return rows.withColumns(missing_cols).to(schema)


def _rebalance_by_month(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by month so that small months are coalesced into one file and large ones split."""
    with_month_df = df.withColumn(MONTH_PARTITION_COLUMN, truncate_to_month(column))
    return with_month_df.hint("rebalance", MONTH_PARTITION_COLUMN).drop(
        MONTH_PARTITION_COLUMN
    )
