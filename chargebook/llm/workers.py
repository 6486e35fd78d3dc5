"""Helpers for running this package on Python workers and processing text in bounded chunks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from chargebook.sources import files, scratch

# Sized so that a chunk's per-character arrays fit in the CPU cache.
_CHUNK_BYTES = 2**17
# Spark sends batches of up to 64 MiB, and both the JVM and Python keep several buffers that size.
_BATCH_BYTES = 2**22
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "chargebook-workers.zip"
_archive_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to Python workers and set a small Arrow batch size if none is configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _archive_lock:
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        path = f"{scratch.new_scratch_path(spark)}/{_ARCHIVE_NAME}"
        files.create_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each exceeding `chunk_bytes` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def to_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping nulls to empty strings and invalid UTF-8 to U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast("large_binary").to_pylist()
    ]


def make_text_udf(
    spark: SparkSession,
    func: Callable[[list[str]], pa.Array],
    return_type: DataType | str,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that returns one value for each string in a list."""
    prepare_workers(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(to_strings(texts[chunk])) for chunk in iter_chunk_slices(texts)]
        )

    return arrow_udf(process_batch, return_type)
