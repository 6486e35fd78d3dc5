"""Join documents to a selective lookup table, prefiltering to avoid shuffling unmatched text."""

import math
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    conv,
    floor,
    getbit,
    lit,
    pmod,
    substring,
    xxhash64,
)

from chargebook.session import rows_per_task
from chargebook.sources.scratch import materialize

_BITS_PER_KEY = 32
# Size of the bitmap blocks built by `bitmap_construct_agg`.
_BLOCK_BITS = 2**15
# Cap the bitmap at 64 MiB. With 50 million keys, it still filters out 90% of unmatched documents.
_MAX_BLOCKS = 2**14


def join_with_prefilter(
    docs: DataFrame,
    key: Column,
    lookup: DataFrame,
    how: Literal["inner", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join documents on `key` to a materialized lookup table whose first column is a unique key.

    A small table is broadcast. For a larger one, a bitmap of its key hashes is broadcast instead,
    and only documents whose bit is set are shuffled; an anti join reads the rest in a second scan.
    A table that would saturate the bitmap uses a regular join. All three give the same result.
    """
    n_keys = lookup.count()
    lookup_key = lookup[lookup.columns[0]]
    if n_keys <= rows_per_task(docs.sparkSession):
        return docs.join(broadcast(lookup), key == lookup_key, how)
    if n_keys > _MAX_BLOCKS * _BLOCK_BITS:
        return docs.join(lookup, key == lookup_key, how)

    n_blocks = min(_MAX_BLOCKS, math.ceil(n_keys * _BITS_PER_KEY / _BLOCK_BITS))
    bitmap = broadcast(
        _build_bitmap(lookup.select(*_bit_address(lookup_key, n_blocks)))
    )
    block, place = _bit_address(key, n_blocks)
    may_match = (block == bitmap["block"]) & _is_bit_set(bitmap["bits"], place)
    joined = docs.join(bitmap, may_match, "left_semi").join(
        lookup, key == lookup_key, how
    )
    return (
        docs.join(bitmap, may_match, how).union(joined)
        if how == "left_anti"
        else joined
    )


def _bit_address(key: Column, n_blocks: int) -> tuple[Column, Column]:
    """Return a key's block index and its bit offset within that block."""
    # Cast to string so that equal values of different integer types hash the same.
    bit = pmod(xxhash64(key.cast("string")), lit(n_blocks * _BLOCK_BITS))
    return floor(bit / _BLOCK_BITS), bit % _BLOCK_BITS


def _build_bitmap(addresses: DataFrame) -> DataFrame:
    # Repartition first: map-side aggregation would make every task shuffle a full bitmap.
    by_block = addresses.toDF("block", "place").repartition("block").groupBy("block")
    return materialize(by_block.agg(bitmap_construct_agg("place").alias("bits")))


def _is_bit_set(bits: Column, place: Column) -> Column:
    byte = substring(bits, (place / 8).cast("int") + 1, lit(1))
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
