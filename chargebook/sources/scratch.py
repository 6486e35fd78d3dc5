"""Materialize intermediate results in shared storage so that they survive executor loss."""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from chargebook.session import rows_per_task

# Parquet v2 delta-encodes increasing line numbers. Small row groups limit how many long lines a
# reader holds in memory at once.
TEXT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": 2**23,
}


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not re.fullmatch(
            r"local(\[.*\])?", context.master
        ):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="chargebook-")
        )
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/run-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` once and truncate its lineage with a reliable checkpoint."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write `df` as Parquet to the scratch directory and read it back, using `schema` if given.

    Unlike a checkpoint, this coalesces small partitions and enables column pruning.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)


def materialize_text(df: DataFrame) -> DataFrame:
    """Like `materialize_parquet`, with compact encoding for numbered text as large as the input."""
    path = new_scratch_path(df.sparkSession)
    df.write.options(**TEXT_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count fits in a single task.

    Without the hint, Spark learns the size only after it starts shuffling the other join side.
    """
    is_small = materialized_df.count() <= rows_per_task(materialized_df.sparkSession)
    return broadcast(materialized_df) if is_small else materialized_df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize `df` for a join with a large table that may have skewed keys.

    Small results are broadcast. Larger ones rely on AQE skew join handling, which does not apply
    if either side comes directly from an aggregation or another join on the same key.
    """
    return broadcast_if_small(materialize(df))
