"""Write pages to a directory of WARC files, and list an archive's records with their digests.

Spark lists the files and assigns byte ranges to tasks. Tasks stream the bytes through `pyarrow.fs`,
so the directory must be on a shared mount, HDFS, S3 or another filesystem that it supports.
"""

import io
import math
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, substr
from pyspark.sql.pandas.types import from_arrow_schema

from chargebook.llm.warc_records import compress_record, encode_record, iter_segments
from chargebook.llm.workers import to_strings, prepare_workers
from chargebook.sources import files, scratch

SPLIT_BYTES = 2**26
GAP_BYTES = 2**24

_INDEX_SCHEMA = pa.schema(
    {"page_id": "int64", "file": "string", "offset": "int64", "length": "int64"}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "file": "string",
        "offset": "int64",
        "length": "int64",
        "digest": "string",
        "is_record": "bool",
        "record_id": "string",
        "url": "string",
        "is_verified": "bool",
    }
)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow filesystem and a path within it."""
    scheme, _, path = uri.partition(":")
    return FileSystem.from_uri({"file": path, "s3a": f"s3:{path}"}.get(scheme, uri))


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    compressed: bool = True,
) -> DataFrame:
    """Write `page_id`, `url` and `html` to a new directory, one WARC file per partition.

    Every row, including duplicates, becomes a record with a unique id, timestamped `captured_at`
    (UTC, defaults to now). Null HTML is written as empty and a null URL as about:blank. Returns the
    `file`, `offset` and `length` of each `page_id`. Files are renamed into place only once
    complete, and a retried task rewrites the same file.
    """
    spark, captured_at = pages.sparkSession, captured_at or datetime.now(UTC)
    archive_uri = files.qualify_path(spark, str(archive_dir))
    if files.list_names(spark, archive_uri):
        raise FileExistsError(archive_uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, path = resolve_filesystem(archive_uri)
        name = f"pages-{TaskContext.get().partitionId():06}.warc{'.gz' * compressed}"
        temp_path = f"{path}/.{uuid4().hex}.pending"
        offset = 0
        fs.create_dir(path)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            for batch in chain([first_batch], batches):
                index = []
                rows = zip(
                    batch["page_id"].to_pylist(),
                    to_strings(batch["url"]),
                    batch["html"],
                )
                for page_id, url, html in rows:
                    block, location = html.as_py() or b"", f"{name} {offset}"
                    record = encode_record(page_id, url, block, captured_at, location)
                    length = file.write(
                        compress_record(record) if compressed else record
                    )
                    index.append((page_id, name, offset, length))
                    offset += length
                yield _to_record_batch(index, _INDEX_SCHEMA)
        fs.move(temp_path, f"{path}/{name}")

    prepare_workers(spark)
    typed_pages = pages.select(
        col("page_id").cast("long"), "url", col("html").cast("binary")
    )
    page_index = scratch.materialize(
        typed_pages.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    )
    files.create_text(spark, f"{archive_uri}/_SUCCESS", "")
    return page_index


def read_segments(
    spark: SparkSession,
    archive_dir: str,
    split_bytes: int = SPLIT_BYTES,
    gap_bytes: int = GAP_BYTES,
) -> DataFrame:
    """Return the records of all WARC files under a directory and the unreadable gaps between them.

    Each segment has a relative `file` path, `offset`, `length`, the SHA-256 `digest` of its stored
    bytes and an `is_record` flag. Records also have `record_id`, `url` and `is_verified`, which
    indicates whether the block matches the digest in the header. Large files are read in parallel
    in splits of `split_bytes`. Gaps are split at multiples of `gap_bytes`, so long gaps are also
    distributed across tasks.
    """
    archive_uri = files.qualify_path(spark, str(archive_dir))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(archive_uri)
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            name, size, start = split.values()
            end = min(size, start + split_bytes)
            with io.BufferedReader(fs.open_input_file(f"{path}/{name}"), 2**20) as file:
                split_segments = iter_segments(
                    file, size, name.endswith(".gz"), start, end, gap_bytes
                )
                yield _to_record_batch(
                    [(name, *segment) for segment in split_segments], _SEGMENT_SCHEMA
                )

    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    listing = reader.format("binaryFile").load(archive_uri).where(col("length") > 0)
    splits = scratch.materialize(
        listing.select(
            substr("path", lit(len(archive_uri) + 2)).alias("file"),
            "length",
            explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
                "start"
            ),
        )
    )
    size_stats = splits.where(col("start") == 0).agg(F.sum("length"), F.max("length"))
    total_bytes, max_file_bytes = (size or 0 for size in size_stats.first())
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / SPLIT_BYTES)
    )
    prepare_workers(spark)
    segments = splits.repartition(n_partitions).mapInArrow(
        read_partition, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    if max_file_bytes <= split_bytes:
        return segments
    return _drop_gaps_inside_records(scratch.materialize_parquet(segments), gap_bytes)


def _drop_gaps_inside_records(segments: DataFrame, gap_bytes: int) -> DataFrame:
    """Drop gaps that start at a multiple of `gap_bytes` inside a record read by another task."""
    offset = col("offset")
    is_record = col("is_record")
    next_boundary = offset - offset % gap_bytes + gap_bytes
    last_byte = offset + col("length") - 1
    false_gaps = segments.where(is_record & (next_boundary <= last_byte)).select(
        "file",
        explode(sequence(next_boundary, last_byte, lit(gap_bytes))).alias("offset"),
        lit(False).alias("is_record"),
    )
    filtered = segments.join(
        scratch.materialize_lookup(false_gaps), false_gaps.columns, "left_anti"
    )
    return filtered.select(segments.columns)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
