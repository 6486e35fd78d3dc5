"""Shared utilities for text classifiers. Examples have a `text` and a zero-based `label`."""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from chargebook.llm.hashing import RaggedArray
from chargebook.llm.workers import to_strings, iter_chunk_slices, prepare_workers

Featurizer = Callable[[list[str]], RaggedArray]


def count_features_by_class(
    examples: DataFrame, featurizer: Featurizer, num_classes: int, bits: int
) -> np.ndarray:
    """Count the occurrences of each of `2 ** bits` features per class, across all examples.

    Each task pre-aggregates its counts, so the data shuffled and collected is bounded by the size
    of the count matrix rather than the number of examples.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_classes << bits, np.int64)
        for batch in batches:
            class_offsets = batch["label"].to_numpy().astype(np.int64) << bits
            for chunk in iter_chunk_slices(batch["text"]):
                features = featurizer(to_strings(batch["text"][chunk]))
                np.add.at(
                    counts,
                    features.values + np.repeat(class_offsets[chunk], features.sizes),
                    1,
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    prepare_workers(examples.sparkSession)
    partial_counts = examples.select("label", "text").mapInArrow(
        count_partition, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    dense_counts = np.zeros(num_classes << bits)
    dense_counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return dense_counts.reshape(num_classes, 1 << bits)


def balanced_sample(
    examples: DataFrame, featurizer: Featurizer, max_rows: int, max_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return features and labels for a deterministic sample of distinct texts labeled 0 or 1.

    Each label gets half of the `max_rows` and `max_bytes` budgets. Texts are selected in hash order
    and never truncated. Texts larger than a quarter of their label's byte budget are skipped.
    """
    key = xxhash64("text")
    size = coalesce(octet_length("text"), lit(0))

    def is_sampled(label: int) -> Column:
        is_eligible = (col("label") == label) & (size <= max_bytes // 8)
        sizes_df = (
            examples.where(is_eligible)
            .select(key.alias("key"), size.alias("size"))
            .distinct()
        )
        candidates = sizes_df.orderBy("key").take(max_rows // 2)
        num_selected = sum(
            total <= max_bytes // 2
            for total in accumulate(row["size"] for row in candidates)
        )
        return (
            is_eligible & (key <= candidates[num_selected - 1]["key"])
            if num_selected
            else lit(False)
        )

    sampled_df = examples.where(is_sampled(0) | is_sampled(1)).select(
        key.alias("key"), "label", "text"
    )
    sample = (
        sampled_df.distinct()
        .toArrow()
        .sort_by([("key", "ascending"), ("label", "ascending")])
    )
    texts = sample["text"].combine_chunks()
    features = [
        row
        for chunk in iter_chunk_slices(texts)
        for row in featurizer(to_strings(texts[chunk])).split()
    ]
    return features, sample["label"].to_numpy()


def distinct_features(*features: RaggedArray, bits: int) -> RaggedArray:
    """Return the distinct features of each text, in ascending order."""
    row_offsets = np.arange(len(features[0].bounds)) << bits
    cells = np.sort(
        np.concatenate(
            [f.values + np.repeat(row_offsets[:-1], f.sizes) for f in features]
        )
    )
    cells = cells[np.diff(cells, prepend=-1) > 0]
    return RaggedArray(
        (cells & ((1 << bits) - 1)).astype(np.int32),
        np.searchsorted(cells, row_offsets),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.asarray(values, np.float64)))
