"""Find all pairs of 64-bit fingerprints within a small Hamming distance by multi-index hashing.

Follows Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Each half of
a fingerprint is the key of one hash table. Two fingerprints that differ in at most d bits differ in
at most d // 2 bits of the first half or at most (d - 1) // 2 bits of the second. Each fingerprint
therefore probes the keys in a Hamming ball of that radius in each table, then checks the full
distance to each candidate.

Large clusters of near-duplicates create a few hot keys. Instead of fetching a hot key's entries, a
probe enumerates the fingerprints with that key that would be within the distance limit and checks
whether they exist. This bounds the work per fingerprint regardless of data skew, without missing
any pairs.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    split,
)

from chargebook.sources.scratch import materialize_lookup

MAX_DISTANCE = 4

_SEGMENT_BITS = 32


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, hot_key_threshold: int | None = None
) -> DataFrame:
    """Return the fingerprint pairs (`low` < `high`) that differ in at most `max_distance` bits.

    The input must be materialized and have distinct `fingerprint` values. A pair may be returned
    more than once. A key is hot if it has more than `hot_key_threshold` entries, which defaults to
    the number of candidates a probe would have to enumerate instead.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    hot_key_threshold = (
        len(_hamming_ball_masks(max_distance))
        if hot_key_threshold is None
        else hot_key_threshold
    )
    radii = [
        radius for radius in (max_distance // 2, (max_distance - 1) // 2) if radius >= 0
    ]
    segments = [_segment(col("fingerprint"), index) for index in range(len(radii))]
    join_keys = ["segment", "key"]
    tables = fingerprints.select(
        "fingerprint", posexplode(array(*segments)).alias(*join_keys)
    )
    key_counts = tables.groupBy(join_keys).count()
    hot_keys = materialize_lookup(
        key_counts.where(col("count") > hot_key_threshold).select(join_keys)
    )

    masks = array(
        *[_long_array_literal(_hamming_ball_masks(radius)) for radius in radii]
    )
    with_masks = tables.withColumn("flips", explode(masks[col("segment")]))
    probe_key = col("key").bitwiseXOR(col("flips"))
    # When two keys differ, only probe from the lower key to the higher one.
    probes = with_masks.where(probe_key >= col("key")).withColumn("key", probe_key)

    entries = tables.join(hot_keys, join_keys, "left_anti").withColumnRenamed(
        "fingerprint", "other"
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("other")))
    candidates = probes.join(hot_keys, join_keys, "left_anti").join(entries, join_keys)
    edges = _to_edges(candidates.where(distance <= max_distance))
    if hot_keys.isEmpty():
        return edges
    hot_candidates = _expand_candidates(
        probes.join(hot_keys, join_keys, "left_semi"), max_distance
    )
    existing = fingerprints.select(col("fingerprint").alias("other"))
    return edges.union(_to_edges(hot_candidates.join(existing, "other", "left_semi")))


def _expand_candidates(probes: DataFrame, max_distance: int) -> DataFrame:
    """Enumerate all variants of the other segment within each probe's remaining distance."""
    masks = array(
        *[
            _long_array_literal(_hamming_ball_masks(max_distance - used_bits))
            for used_bits in range(max_distance + 1)
        ]
    )
    expanded = probes.withColumn("other_flips", explode(masks[bit_count("flips")]))
    shift = col("segment") * _SEGMENT_BITS
    key_mask = call_function("shiftleft", col("flips"), shift)
    other_mask = call_function("shiftleft", col("other_flips"), _SEGMENT_BITS - shift)
    return expanded.withColumn(
        "other", col("fingerprint").bitwiseXOR(key_mask).bitwiseXOR(other_mask)
    )


def _to_edges(pairs: DataFrame) -> DataFrame:
    endpoints = col("fingerprint"), col("other")
    one_way_pairs = pairs.where((col("flips") != 0) | (endpoints[0] < endpoints[1]))
    return one_way_pairs.select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )


def _segment(fingerprint: Column, index: int) -> Column:
    return shiftright(fingerprint, index * _SEGMENT_BITS).bitwiseAND(
        2**_SEGMENT_BITS - 1
    )


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return all XOR masks that flip at most `radius` bits of a segment."""
    bits = [1 << position for position in range(_SEGMENT_BITS)]
    return [
        sum(flipped)
        for count in range(radius + 1)
        for flipped in combinations(bits, count)
    ]


def _long_array_literal(values: list[int]) -> Column:
    """Build an array from a single literal. A list would create one Spark expression per value."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
