"""Pack token ids into padded training sequences using best-fit packing."""

import math
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    count,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from chargebook.llm.corpus import read_documents
from chargebook.llm.packing import SEQUENCE_LENGTHS, pack_best_fit, training_costs
from chargebook.llm.token_files import read_token_files
from chargebook.llm.tokens import token_ids
from chargebook.llm.workers import prepare_workers
from chargebook.sources.scratch import materialize_parquet

_CHUNK_KEY = ("shard", "row", "piece")
_PLACEMENT_COLUMNS = ("sequence_id", "sequence_length", "sequence_offset")


def pack_token_ids(
    tokens: DataFrame,
    costs: Mapping[int, float] | None = None,
    pad_id: int = 0,
    shard_size: int = 10_000,
) -> DataFrame:
    """Pack rows of `doc_id` and `token_ids` with `pack_best_fit`, returning one row per sequence.

    Each sequence has a `sequence_id` and `token_ids`: `n_tokens` document tokens, padded with
    `pad_id` to `sequence_length`. `pieces` lists each chunk's `doc_id`, its `token_start` in that
    document and its `sequence_offset`, from which a trainer can build attention masks.

    Rows with null or duplicate ids are packed normally, ties are broken by input order, and null or
    empty token lists are skipped. Chunks are hash-partitioned into shards of about `shard_size` and
    co-located with their packing plan, so token ids are shuffled once. Python only sees counts.
    """
    costs = training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one sequence length, and only positive ones")
    row_id = monotonically_increasing_id()
    n_tokens = size("token_ids")
    docs = materialize_parquet(
        tokens.select(
            row_id.alias("row"), "doc_id", "token_ids", n_tokens.alias("n_tokens")
        )
    )
    docs, max_length = docs.where(col("n_tokens") > 0), max(costs)
    n_chunks = docs.agg(F.sum(ceil(col("n_tokens") / max_length))).first()[0] or 1
    n_shards = math.ceil(n_chunks / shard_size)

    def explode_chunks(name: str, chunk_fn: Callable[[Column], Column]) -> DataFrame:
        starts = sequence(lit(0), col("n_tokens") - 1, lit(max_length))
        exploded = posexplode(transform(starts, chunk_fn)).alias("piece", name)
        shard = pmod(xxhash64("row", "piece"), lit(n_shards))
        return docs.select("row", "doc_id", exploded).withColumn("shard", shard)

    sizes = explode_chunks(
        "size", lambda start: least(col("n_tokens") - start, lit(max_length))
    )
    chunks = explode_chunks(
        "ids", lambda start: F.slice("token_ids", start + 1, max_length)
    )
    # Use a union: a join would shuffle by chunk, and grouping by sequence would shuffle again.
    combined = chunks.unionByName(
        _plan_packing(sizes, costs, n_shards), allowMissingColumns=True
    )
    placements = {
        name: F.max(name).over(Window.partitionBy(*_CHUNK_KEY))
        for name in _PLACEMENT_COLUMNS
    }
    assigned_chunks = (
        combined.repartition("shard").withColumns(placements).dropna(subset="ids")
    )

    token_start = (col("piece") * max_length).alias("token_start")
    origin = struct("sequence_offset", "doc_id", token_start).alias("origin")
    parts = sort_array(collect_list(struct(origin, "ids")))
    sequences = assigned_chunks.groupBy("shard", "sequence_id", "sequence_length").agg(
        F.sum(size("ids")).alias("n_tokens"), parts.alias("parts")
    )
    pad_length = (col("sequence_length") - col("n_tokens")).cast("int")
    padded_ids = concat(flatten("parts.ids"), array_repeat(lit(pad_id), pad_length))
    packed = sequences.withColumns(
        {"token_ids": padded_ids, "pieces": col("parts.origin")}
    )
    return packed.drop("shard", "parts")


def training_sequences(
    spark: SparkSession,
    corpus_dir: str,
    sequence_lengths: Sequence[int] = SEQUENCE_LENGTHS,
    vocabulary: str | None = None,
    end_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize a corpus's documents once and pack the token ids into padded sequences.

    `end_id` is appended to every document, so a null or empty text produces one token.
    """
    ids = concat(token_ids(spark, "text", vocabulary), array(lit(end_id)))
    tokens = read_documents(spark, corpus_dir).select("doc_id", ids.alias("token_ids"))
    return pack_token_ids(tokens, training_costs(sequence_lengths), pad_id)


def write_training_sequences(
    spark: SparkSession,
    token_dir: str,
    output_dir: str,
    sequence_lengths: Sequence[int] = SEQUENCE_LENGTHS,
    pad_id: int = 0,
) -> DataFrame:
    """Pack token files into a new directory partitioned by length, and return padding stats."""
    tokens = read_token_files(spark, token_dir)
    sequences = pack_token_ids(tokens, training_costs(sequence_lengths), pad_id)
    sequences.write.partitionBy("sequence_length").parquet(
        str(output_dir), compression="zstd"
    )
    written = spark.read.schema(sequences.schema).parquet(str(output_dir))
    return written.groupBy("sequence_length").agg(
        count("*").alias("sequences"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(col("sequence_length") - col("n_tokens")).alias("padding"),
    )


def _plan_packing(
    sizes: DataFrame, costs: Mapping[int, float], n_shards: int
) -> DataFrame:
    """Assign each chunk a sequence and offset, using best-fit decreasing within each shard."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("size", "descending"), *[(name, "ascending") for name in _CHUNK_KEY]]
        )
        placements = pack_best_fit(shard["size"].to_pylist(), costs)
        placements[:, 0] = placements[:, 0] * n_shards + shard["shard"][0].as_py()
        return pa.table(
            [*shard.select(_CHUNK_KEY).columns, *placements.T],
            names=[*_CHUNK_KEY, *_PLACEMENT_COLUMNS],
        )

    prepare_workers(sizes.sparkSession)
    by_shard = sizes.withColumn("piece", col("piece").cast("long")).groupBy("shard")
    return by_shard.applyInArrow(
        pack_shard, ", ".join(f"{n} long" for n in (*_CHUNK_KEY, *_PLACEMENT_COLUMNS))
    )
