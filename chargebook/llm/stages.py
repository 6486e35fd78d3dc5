"""Run corpus pipeline stages with checkpoints so that an interrupted run can resume."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from chargebook.llm.corpus import read_documents, read_table
from chargebook.sources import files
from chargebook.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "labels", "benchmark")
_LINEAGE_MARKER = "_MADE_FROM"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the stages over a corpus's documents, checkpointing each result to Parquet.

    Each completed output is marked with a fingerprint of its input files. A later run with the
    same `output_dir` skips the stage if those files are unchanged. Outputs are never overwritten:
    if `<stage>.parquet` is incomplete or stale, `<stage>-2.parquet` is used, and so on. Only the
    data is fingerprinted, so use a new directory after changing a stage's logic.
    """
    checkpoint_dir = output_dir or new_scratch_path(spark)
    docs = read_documents(spark, corpus_dir)
    lineage_paths = [f"{corpus_dir}/{name}.parquet" for name in _INPUT_TABLES]
    for name, stage in stages:
        fingerprint = _fingerprint_tables(spark, lineage_paths) if output_dir else ""
        table = _resolve_stage_table(spark, checkpoint_dir, name, fingerprint)
        lineage_paths.append(f"{checkpoint_dir}/{table}.parquet")
        if files.exists(spark, lineage_paths[-1]):
            logger.info("Stage %s is already done in %s", name, lineage_paths[-1])
        else:
            stage(spark, docs, corpus_dir).write.parquet(lineage_paths[-1])
            files.create_text(
                spark, f"{lineage_paths[-1]}/{_LINEAGE_MARKER}", fingerprint
            )
        docs = read_table(spark, checkpoint_dir, table)
    return docs


def _resolve_stage_table(
    spark: SparkSession, checkpoint_dir: str, name: str, fingerprint: str
) -> str:
    """Return the stage's first table name that is unused or was completed with this fingerprint."""

    def is_usable(table: str) -> bool:
        marker_path = f"{checkpoint_dir}/{table}.parquet/{_LINEAGE_MARKER}"
        if files.exists(spark, marker_path):
            return files.read_text(spark, marker_path) == fingerprint
        return not files.exists(spark, f"{checkpoint_dir}/{table}.parquet")

    return next(filter(is_usable, (f"{name}-{n}" if n > 1 else name for n in count(1))))


def _fingerprint_tables(spark: SparkSession, table_paths: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of the tables' files without opening them."""
    existing_paths = [path for path in table_paths if files.exists(spark, path)]
    listing = spark.read.format("binaryFile").load(
        existing_paths, recursiveFileLookup=True
    )
    metadata_hash = xxhash64("path", "length", "modificationTime")
    stats = listing.agg(F.count("*"), F.sum("length"), bit_xor(metadata_hash)).first()
    return hashlib.sha256(repr(tuple(stats)).encode()).hexdigest()
