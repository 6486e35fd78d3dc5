"""Compute partial counts and sums over Parquet folders with low-cardinality values.

Spark allocates an object for every decimal with precision above 18 that it reads or adds, and
recomputes string lengths for every row. Here Spark distributes the files across tasks, and each
task aggregates them in Arrow's columnar format. Spark then combines the partial aggregates.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit
from pyspark.sql.pandas.types import to_arrow_schema

from chargebook.functions.money import coalesce_zero
from chargebook.session import rows_per_task

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Subtotals:
    """An aggregation by `keys`: `row_count`, sums of decimal `amounts`, `text_length` of `texts`.

    Each sum keeps its input column's name. A key may have several partial rows that must be summed.
    """

    keys: Sequence[str]
    amounts: Sequence[str]
    texts: Sequence[str] = ()

    def of(self, df: DataFrame, folders: Sequence[str]) -> DataFrame:
        """Compute the subtotals of `df`, which must contain exactly the rows stored in `folders`.

        Arrow lacks Hadoop's connectors and credentials, so it reads only mounted file systems.
        """
        text_length = sum((coalesce_zero(length(name)) for name in self.texts), lit(0))
        aggregated_df = df.groupBy(*self.keys).agg(
            count("*").alias("row_count"),
            *[F.sum(name).alias(name) for name in self.amounts],
            F.sum(text_length).alias("text_length"),
        )
        if not (folders and all(folder.startswith("file:") for folder in folders)):
            return aggregated_df
        spark = df.sparkSession
        schema = aggregated_df.schema.toNullable()
        paths_df = spark.read.format("binaryFile").load(list(folders)).select("path")
        column_groups = self.keys, self.amounts, self.texts
        task = partial(
            _read_task, *column_groups, to_arrow_schema(schema), rows_per_task(spark)
        )
        return paths_df.mapInArrow(task, schema)


def _read_task(
    keys: Sequence[str],
    amounts: Sequence[str],
    texts: Sequence[str],
    schema: pa.Schema,
    held_rows: int,
    listings: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    columns = list(dict.fromkeys([*keys, *amounts, *texts]))
    dictionary_cols = [
        *texts,
        *(field.name for field in schema if field.type == pa.string()),
    ]
    for path in (
        path for path_batch in listings for path in path_batch["path"].to_pylist()
    ):
        options = {
            "read_dictionary": dictionary_cols,
            "page_checksum_verification": True,
        }
        with pq.ParquetFile(path.removeprefix("file:"), **options) as file:
            for row_group in range(file.num_row_groups):
                for batch in file.iter_batches(
                    held_rows, [row_group], columns, use_threads=False
                ):
                    yield from _aggregate_subtotals(batch, keys, amounts, texts).cast(
                        schema
                    ).to_batches()


def _aggregate_subtotals(
    batch: pa.RecordBatch,
    keys: Sequence[str],
    amounts: Sequence[str],
    texts: Sequence[str],
) -> pa.Table:
    values = {
        name: batch[name].view(pa.decimal128(38, batch[name].type.scale))
        for name in amounts
    }
    values["text_length"] = sum(
        (_text_lengths(batch[n]) for n in texts), np.zeros(len(batch), np.int64)
    )
    table = pa.table({name: batch[name] for name in keys} | values)
    aggregations = [([], "count_all"), *((name, "sum") for name in values)]
    aggregated = table.group_by(list(keys), use_threads=False).aggregate(aggregations)
    ordered = aggregated.select(
        [*keys, "count_all", *(f"{name}_sum" for name in values)]
    )
    return ordered.rename_columns([*keys, "row_count", *values])


def _text_lengths(texts: pa.DictionaryArray) -> np.ndarray:
    """Return each row's character count (0 for null), computed once per dictionary entry."""
    lengths = np.append(pc.utf8_length(texts.dictionary).to_numpy(), 0)
    return lengths.take(texts.indices.fill_null(len(texts.dictionary)).to_numpy())
