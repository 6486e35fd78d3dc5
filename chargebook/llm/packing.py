"""Best-fit-decreasing packing of documents into training sequences of several allowed lengths.

Chunks are processed longest first, and each is assigned to the open sequence with the least
remaining capacity that fits it, regardless of sequence length. If none fits, a new sequence is
opened, using the length with the lowest cost per token that can hold the chunk. Finally, each
sequence is shrunk to the cheapest length that holds its contents.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
)

from chargebook.llm.corpus import read_documents
from chargebook.llm.tokens import token_count
from chargebook.llm.workers import prepare_workers
from chargebook.operators.ordered import with_row_number
from chargebook.sources.scratch import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_CHUNK_COLUMNS = ("doc_id", "piece", "token_start", "n_tokens")
_PLACEMENT_COLUMNS = ("sequence_id", "sequence_length", "sequence_offset")


def training_costs(
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    overhead: int = 128,
    attention_parity: int = 32768,
) -> dict[int, float]:
    """Return the cost, in tokens, of training on one sequence of each length.

    The cost is the token count plus a fixed `overhead` and a quadratic attention term, which equals
    the linear term at `attention_parity` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> np.ndarray:
    """Bin-pack `sizes` in input order, returning a (bin id, bin length, offset) row for each.

    Ties on remaining capacity go to the older bin, and ties on cost go to the shorter length.
    """
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, length))
    open_bins: list[tuple[int, int]] = []
    loads: list[int] = []
    placements = []
    for size in sizes:
        best_idx = bisect_left(open_bins, (size, 0))
        if best_idx < len(open_bins):
            remaining, bin_id = open_bins.pop(best_idx)
        else:
            remaining, bin_id = next(
                length for length in by_unit_cost if length >= size
            ), len(loads)
            loads.append(0)
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += size
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
    lengths = [next(length for length in by_cost if length >= load) for load in loads]
    return np.array(
        [(bin_id, lengths[bin_id], offset) for bin_id, offset in placements], np.int64
    )


def pack_lengths(
    lengths_df: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_size: int = 10_000,
) -> DataFrame:
    """Pack rows of `doc_id` and `n_tokens`, assigning every token to exactly one sequence.

    `costs` maps each allowed length to its cost. Only documents exceeding the maximum length are
    split, into chunks of that length plus a remainder. The result has one row per chunk: `doc_id`,
    the chunk index `piece`, its `token_start` and `n_tokens` in the document, and `sequence_id`,
    `sequence_length` and `sequence_offset`. Sequence ids are not consecutive.

    Chunks are sorted by size and distributed round-robin to shards of at most `shard_size`, so all
    shards have a similar size distribution, and each shard is packed independently. Ties are broken
    by `doc_id`. Rows with null or duplicate ids are packed like any other; rows with a zero or null
    token count produce no chunks.
    """
    costs = training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one sequence length, and only positive ones")
    chunks_df = materialize(_split_into_chunks(lengths_df, max(costs)))
    num_shards = max(1, math.ceil(chunks_df.count() / shard_size))
    ranked_df = with_row_number(
        chunks_df, "rank", [-col("n_tokens"), "doc_id", "piece", "row"]
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        placements = pack_best_fit(shard["n_tokens"].to_pylist(), costs)
        placements[:, 0] = placements[:, 0] * num_shards + shard["shard"][0].as_py()
        return pa.table(
            [*shard.select(_CHUNK_COLUMNS).columns, *placements.T],
            names=[*_CHUNK_COLUMNS, *_PLACEMENT_COLUMNS],
        )

    prepare_workers(lengths_df.sparkSession)
    sharded_df = ranked_df.withColumn("shard", (col("rank") - 1) % num_shards)
    schema = ", ".join(
        f"{name} long" for name in (*_CHUNK_COLUMNS, *_PLACEMENT_COLUMNS)
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, schema)


def pack_texts(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Count each text's tokens and pack them with `pack_lengths`.

    Counts include the end-of-text token, matching `write_token_files`, so a null or empty text
    takes up one position.
    """
    n_tokens = token_count(docs.sparkSession, "text", vocabulary) + 1
    return pack_lengths(
        materialize(docs.select("doc_id", n_tokens.alias("n_tokens"))), costs
    )


def pack_documents(
    spark: SparkSession,
    corpus_dir: str,
    sequence_lengths: Sequence[int] = SEQUENCE_LENGTHS,
    vocabulary: str | None = None,
) -> DataFrame:
    """Assign each document chunk in a corpus to a position in a training sequence."""
    docs = read_documents(spark, corpus_dir)
    return pack_texts(docs, training_costs(sequence_lengths), vocabulary)


def _split_into_chunks(lengths_df: DataFrame, max_length: int) -> DataFrame:
    total_tokens = col("n_tokens").cast("long")
    starts = posexplode(sequence(lit(0), total_tokens - 1, lit(max_length)))
    exploded_df = lengths_df.where(total_tokens > 0).select(
        "doc_id", "n_tokens", starts.alias("piece", "token_start")
    )
    return exploded_df.select(
        col("doc_id").cast("long"),
        col("piece").cast("long"),
        "token_start",
        least(total_tokens - col("token_start"), lit(max_length)).alias("n_tokens"),
        monotonically_increasing_id().alias("row"),
    )
