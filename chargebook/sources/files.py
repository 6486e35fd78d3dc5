"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

_RENAMING_THREADS = 32


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def total_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    resolved_paths = (_resolve_hadoop_path(spark, path) for path in paths)
    return sum(
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    )


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_bytes(spark, path, text.encode())


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, failing if it already exists."""
    temp_path = f"{path}.{uuid4().hex}.pending"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, failing if the destination already exists."""
    fs, source = _resolve_hadoop_path(spark, path)
    _, destination = _resolve_hadoop_path(spark, new_path)
    if fs.exists(destination) or not fs.rename(source, destination):
        raise FileExistsError(new_path)


def rename_all(spark: SparkSession, new_paths: Mapping[str, str]) -> None:
    """Rename files concurrently, since renames are I/O-bound."""
    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(pool.map(partial(rename, spark), new_paths, new_paths.values()))


def rename_part_files(
    spark: SparkSession, written: str, folder: str, stem: str, suffix: str
) -> None:
    """Move Spark part files from the `written` folder to `<folder>/<stem>-<number><suffix>`."""
    parts = sorted(
        name for name in list_names(spark, written) if name.startswith("part-")
    )
    create_folder(spark, folder)
    new_paths = {
        f"{written}/{p}": f"{folder}/{stem}-{n:05}{suffix}" for n, p in enumerate(parts)
    }
    rename_all(spark, new_paths)
