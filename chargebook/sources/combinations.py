"""Write the Cartesian product of array columns as flat Parquet rows.

Spark's writer copies, hashes and compares every value in every row, even repeated ones. Here Spark
builds and shuffles only the arrays, and each task expands them column by column in Arrow at write
time. Each string is then encoded once per row group rather than once per row.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from chargebook.session import rows_per_task
from chargebook.sources.folders import MONTH_PARTITION_COLUMN

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Per-task buffer sizes as multiples of `rows_per_task`: input bytes and expanded output rows.
_HELD_BYTES, _HELD_ROWS = 640, 2

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Combinations:
    """A dataset in both flat (`rows`) and nested (`groups`) form.

    `lists` names the columns of `groups` that hold non-empty arrays of structs. Each group expands
    to the Cartesian product of these arrays, with its other columns repeated on every row.
    """

    rows: DataFrame
    groups: DataFrame
    lists: Sequence[str]

    @property
    def schema(self) -> StructType:
        return self.rows.schema

    def save(
        self, by_month_of: str | None, fallback_writer: DataFrameWriter, folder: str
    ) -> None:
        """Write the flat rows to a new folder, matching the output of `fallback_writer`.

        Arrow lacks Hadoop's connectors and credentials, so the fallback, a Spark writer for `rows`,
        is used unless the folder is on a mounted file system. It is also used when `by_month_of`
        names a column that is not a field of the first array.
        """
        first_list_fields, written_files = (
            self.groups.schema[self.lists[0]].dataType.elementType.names,
            [],
        )
        if folder.startswith("file:") and by_month_of in (None, *first_list_fields):
            budget = rows_per_task(self.rows.sparkSession)
            layout = (
                folder.removeprefix("file:"),
                by_month_of,
                self.lists,
                self.rows.columns,
            )
            task = partial(_write_task, *layout, budget)
            written_files = self.groups.mapInArrow(task, "path string").collect()
        # Commit by renaming. Failed attempts' files keep a leading underscore, so readers skip them.
        for path in (Path(row["path"]) for row in written_files):
            path.rename(path.with_name(f"part-{path.name[1:]}.parquet"))
        if not written_files:
            fallback_writer.parquet(folder)


def _write_task(
    folder: str,
    by_month_of: str | None,
    lists: Sequence[str],
    columns: Sequence[str],
    budget: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for groups in _coalesce_batches(batches, _HELD_BYTES * budget):
        elements = (
            pa.RecordBatch.from_struct_array(groups[name].flatten()) for name in lists
        )
        sources = [groups.drop_columns(lists), *elements]
        sizes = np.array(
            [groups[name].value_lengths().to_numpy() for name in lists], np.int64
        )
        for partition_dir, first_list_indices in _group_by_partition_dir(
            sources[1], by_month_of
        ):
            path = Path(folder, partition_dir, f"_{uuid4().hex}")
            chunks = _iter_combination_indices(
                sizes, first_list_indices, _HELD_ROWS * budget
            )
            _write_file(
                path,
                (
                    _build_flat_table(sources, indices).select(columns)
                    for indices in chunks
                ),
            )
            yield pa.record_batch({"path": [str(path)]})


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            coalesced = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield coalesced
    if buffer:
        yield pa.concat_batches(buffer)


def _group_by_partition_dir(
    elements: pa.RecordBatch, by_month_of: str | None
) -> list[tuple[str, np.ndarray]]:
    """Return each partition directory with the indices of the elements that belong in it."""
    if not by_month_of:
        return [("", np.arange(len(elements)))]
    months = (
        elements[by_month_of].to_numpy(zero_copy_only=False).astype("datetime64[M]")
    )
    order = months.argsort(kind="stable")
    unique_months, starts = np.unique(months[order], return_index=True)
    dir_names = (
        f"{MONTH_PARTITION_COLUMN}={_NULL_PARTITION if np.isnat(m) else f'{m}-01'}"
        for m in unique_months
    )
    return list(zip(dir_names, np.split(order, starts[1:])))


def _iter_combination_indices(
    sizes: np.ndarray, first_list_indices: np.ndarray, chunk_size: int
) -> Iterator[list[np.ndarray]]:
    """Yield the group and element indices of each combination, in chunks of up to `chunk_size`.

    Only combinations whose first element is in `first_list_indices` are included. `sizes` holds
    the length of each array in each group.
    """
    offsets = sizes.cumsum(axis=1) - sizes
    parent_indices = np.searchsorted(offsets[0], first_list_indices, "right") - 1
    counts = sizes[1:, parent_indices].prod(axis=0)
    ends = counts.cumsum()
    for start in range(0, ends[-1], chunk_size):
        row_indices = np.arange(start, min(start + chunk_size, ends[-1]))
        run_indices = np.searchsorted(ends, row_indices, "right")
        group_indices = parent_indices[run_indices]
        flat_indices = row_indices - (ends - counts)[run_indices]
        source_indices = [group_indices, first_list_indices[run_indices]]
        for size, offset in zip(sizes[1:], offsets[1:]):
            flat_indices, positions = np.divmod(flat_indices, size[group_indices])
            source_indices.append(offset[group_indices] + positions)
        yield source_indices


def _build_flat_table(
    sources: Sequence[pa.RecordBatch], source_indices: Sequence[np.ndarray]
) -> pa.Table:
    columns = {}
    # Group and first-array values repeat over consecutive rows, so expand them by run-end decoding.
    for batch, indices in zip(sources[:2], source_indices):
        last_in_run = np.flatnonzero(np.diff(indices, append=-1))
        columns |= _repeat_columns(
            batch.take(indices[last_in_run]),
            partial(_decode_runs, pa.array(last_in_run + 1)),
        )
    for batch, indices in zip(sources[2:], source_indices[2:]):
        is_used = np.zeros(len(batch), bool)
        is_used[indices] = True
        remapped_indices = pa.array(is_used.cumsum()[indices] - 1)
        columns |= _repeat_columns(
            batch.filter(is_used), partial(pc.take, indices=remapped_indices)
        )
    return pa.table(columns)


def _decode_runs(ends: pa.Array, values: pa.Array) -> pa.Array:
    return pc.run_end_decode(pa.RunEndEncodedArray.from_arrays(ends, values))


def _repeat_columns(
    batch: pa.RecordBatch, repeat: Callable[[pa.Array], pa.Array]
) -> dict[str, pa.Array]:
    """Apply `repeat` to each column. Strings are dictionary-encoded, so only their indices repeat."""
    columns = {}
    for name, values in zip(batch.column_names, batch.columns):
        if values.type in (pa.string(), pa.large_string()):
            encoded = values.dictionary_encode()
            indices = repeat(encoded.indices)
            columns[name] = pa.DictionaryArray.from_arrays(
                indices, encoded.dictionary, safe=False
            )
        else:
            columns[name] = repeat(values)
    return columns


def _write_file(path: Path, row_groups: Iterator[pa.Table]) -> None:
    first = next(row_groups)
    # Groups are not sorted by string or decimal columns, so skip min/max statistics for those.
    unsorted_types = pa.DictionaryType, pa.Decimal128Type
    stats_columns = [
        field.name
        for field in first.schema
        if not isinstance(field.type, unsorted_types)
    ]
    options = {
        "store_schema": False,
        "write_statistics": stats_columns,
        "write_page_checksum": True,
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    with pq.ParquetWriter(path, first.schema, **options) as writer:
        for row_group in chain([first], row_groups):
            writer.write_table(row_group)
