"""Audit web archive replicas using Merkle trees.

Each record or unreadable byte range is a leaf, addressed by its file name hash followed by its
offset, in hex. An internal node covers all addresses with a given prefix and hashes its children in
order. From the leaves up, the levels are 64 KiB ranges, 16 MiB ranges, files, 4,096 file buckets
and the root, which limits the fan-out of each node.

A tree is stored as one Parquet table per level, sorted by address and written in small pages, so a
traversal reads only the pages under the branches it visits. Trees can be built next to their
replica, retained as a manifest of the archive's contents, and compared without rereading the
archive.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    lpad,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from chargebook.llm.warc import SPLIT_BYTES, read_segments
from chargebook.session import apply_required_settings, run_concurrently
from chargebook.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_lookup,
    new_scratch_path,
)

_FILE_DIGITS, _OFFSET_DIGITS = 32, 12
# Address prefix length at each level, from the root to the leaves.
_LEVELS = (
    0,
    3,
    _FILE_DIGITS,
    _FILE_DIGITS + 6,
    _FILE_DIGITS + 8,
    _FILE_DIGITS + _OFFSET_DIGITS,
)
_NODES_PER_PAGE = 2048
# Maximum branches to push down to the scan. Beyond this, the previous level's predicate is reused.
_LISTED_BRANCHES = 256


def build_tree(
    spark: SparkSession, archive_dir: str, tree_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Write a Merkle tree of the WARC files in `archive_dir` to a new directory and return its root.

    An empty archive has no root. Trees to be compared should use the same `split_bytes`, since an
    archive nested inside a record may otherwise be parsed differently.
    """
    address = concat(
        substring(sha2("file", 256), 1, _FILE_DIGITS),
        lpad(F.hex("offset"), _OFFSET_DIGITS, "0"),
    )
    leaves = read_segments(spark, archive_dir, split_bytes).withColumn(
        "address", address
    )
    _write_level(leaves, tree_dir, _LEVELS[-1])
    children = sort_array(collect_list(concat("address", "digest")))
    for child_digits, digits in pairwise(reversed(_LEVELS)):
        nodes = spark.read.parquet(_level_dir(tree_dir, child_digits))
        with_parent = nodes.withColumn("parent", _address_prefix(digits))
        # Range-partition levels that grow with archive size so each file covers one address range.
        with_parent = (
            with_parent.repartitionByRange("parent")
            if digits > _FILE_DIGITS
            else with_parent
        )
        parents = with_parent.groupBy("parent").agg(
            sha2(array_join(children, ","), 256)
        )
        _write_level(parents.toDF("address", "digest"), tree_dir, digits)
    return spark.read.parquet(_level_dir(tree_dir, 0)).select(
        col("digest").alias("root")
    )


def compare_trees(spark: SparkSession, tree_dirs: Sequence[str]) -> DataFrame:
    """Find the records that differ between replicas, traversing only mismatched branches.

    The expected content at each file offset is chosen by vote among the replicas. Unreadable bytes
    and records that fail their block digest check always rank last. In a tie, a present record
    beats a missing one, and a verified record beats an unverifiable one.

    Returns one row per `replica` (zero-based) that deviates from the expected content, with a
    `finding` of 'unreadable', 'altered' (a different record), 'missing' or 'unexpected'. `file`,
    `offset`, `length`, `record_id` and `url` describe the expected record, falling back to the one
    found, and `intact_replica` identifies a replica with a good copy. If different records remain
    tied, each is reported as a 'conflict' and `intact_replica` is null.

    Inserted or deleted bytes shift the rest of the file. A record that appears exactly once in that
    file in every replica is therefore compared by offset only: it is reported as 'moved' to
    `found_offset`, and the other findings locate the corruption.
    """
    if len(tree_dirs) < 2:
        raise ValueError("An audit needs at least two replicas")
    return _build_audit_findings(
        materialize(find_differing_leaves(spark, tree_dirs)), len(tree_dirs)
    )


def find_differing_leaves(spark: SparkSession, tree_dirs: Sequence[str]) -> DataFrame:
    """Traverse the trees top-down and return each `replica`'s leaves in mismatched 64 KiB ranges."""
    apply_required_settings(spark)

    def read_level(digits: int) -> DataFrame:
        tables = (
            spark.read.parquet(_level_dir(tree_dir, digits)) for tree_dir in tree_dirs
        )
        replica_tables = (
            table.withColumn("replica", lit(i)) for i, table in enumerate(tables)
        )
        return reduce(DataFrame.unionByName, replica_tables)

    differs = (count("*") < len(tree_dirs)) | (F.min("digest") != F.max("digest"))
    nodes, branch_filter = read_level(0), lit(True)
    for digits, child_digits in pairwise(_LEVELS):
        compared = nodes.groupBy(col("address").alias("suspect")).agg(
            differs.alias("differs")
        )
        mismatches = materialize_lookup(compared.where("differs").select("suspect"))
        prefixes = [row["suspect"] for row in mismatches.take(_LISTED_BRANCHES + 1)]
        if not prefixes:
            return read_level(_LEVELS[-1]).where(lit(False))
        if len(prefixes) <= _LISTED_BRANCHES:
            ranges = (
                f"address >= '{prefix}' AND address < '{prefix}~'"
                for prefix in prefixes
            )
            branch_filter = expr(" OR ".join(ranges))
        candidates = read_level(child_digits).where(branch_filter)
        nodes = candidates.join(
            mismatches, _address_prefix(digits) == col("suspect"), "left_semi"
        )
    return nodes


def audit_replicas(
    spark: SparkSession, archive_dirs: Sequence[str], split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Build a temporary Merkle tree for each archive replica and compare the trees."""
    tree_dirs = [new_scratch_path(spark) for _ in archive_dirs]
    build_tasks = [
        partial(build_tree, spark, *pair, split_bytes)
        for pair in zip(archive_dirs, tree_dirs)
    ]
    run_concurrently(spark, build_tasks)
    return compare_trees(spark, tree_dirs)


def _align_replica_leaves(leaves: DataFrame, num_replicas: int) -> DataFrame:
    """Align the leaves of each `file` into `copies` arrays with one leaf or null per replica."""
    leaf = struct(
        "digest", "offset", "is_record", "length", "record_id", "url", "is_verified"
    )
    by_replica = [F.max(when(col("replica") == i, leaf)) for i in range(num_replicas)]
    copies = array(*by_replica).alias("copies")
    occurs_once_per_replica = (count("*") == num_replicas) & forall(
        array(*by_replica), isnotnull
    )
    has_moved = (occurs_once_per_replica & (F.min("offset") < F.max("offset"))).alias(
        "has_moved"
    )
    by_content = (
        leaves.where("is_record").groupBy("file", "digest").agg(copies, has_moved)
    )
    moved = materialize(by_content.where("has_moved"))
    moved_keys = broadcast_if_small(moved.select("file", "digest"))
    unmoved = leaves.join(moved_keys, ["file", "digest"], "left_anti")
    by_offset = unmoved.groupBy("file", "offset").agg(copies)
    return by_offset.select("file", "copies").union(moved.select("file", "copies"))


def _build_audit_findings(leaves: DataFrame, num_replicas: int) -> DataFrame:
    def copies_match(left: Column, right: Column) -> Column:
        return left["digest"].eqNullSafe(right["digest"]) & left["offset"].eqNullSafe(
            right["offset"]
        )

    def is_corrupt(copy: Column) -> Column:
        return copy["is_record"].eqNullSafe(False) | copy["is_verified"].eqNullSafe(
            False
        )

    def rank_key(copy: Column) -> Column:
        votes = size(F.filter("copies", lambda other: copies_match(copy, other)))
        criteria = is_corrupt(copy), -votes, copy.isNull(), copy["is_verified"].isNull()
        return array([criterion.cast("int") for criterion in criteria])

    def is_top_candidate(copy: Column) -> Column:
        return (
            (rank_key(copy) == rank_key(expected))
            & ~is_corrupt(copy)
            & copy.isNotNull()
        )

    rank_keys = transform("copies", rank_key)
    winner_index = array_position(rank_keys, array_min(rank_keys)).cast("int") - 1
    with_winner = _align_replica_leaves(leaves, num_replicas).withColumn(
        "winner", winner_index
    )
    copies = with_winner.select("*", posexplode("copies").alias("replica", "found"))
    expected = col("copies")[col("winner")]
    found = col("found")
    has_conflict = exists(
        "copies", lambda c: is_top_candidate(c) & (c["digest"] != expected["digest"])
    )
    finding = (
        when(found.isNull(), "missing")
        .when(~found["is_record"], "unreadable")
        .when(has_conflict & is_top_candidate(found), "conflict")
        .when(expected.isNull(), "unexpected")
        .when((found["digest"] == expected["digest"]) & ~is_corrupt(found), "moved")
        .otherwise("altered")
    )
    is_intact = expected.isNotNull() & ~is_corrupt(expected) & ~has_conflict
    reported_leaf = coalesce(expected, found)
    return copies.where(
        ~copies_match(found, expected) | is_corrupt(found) | has_conflict
    ).select(
        "replica",
        "file",
        *[
            reported_leaf[name].alias(name)
            for name in ("offset", "length", "record_id", "url")
        ],
        finding.alias("finding"),
        when(~has_conflict, expected["digest"]).alias("expected_digest"),
        found["digest"].alias("found_digest"),
        found["offset"].alias("found_offset"),
        when(is_intact, col("winner")).alias("intact_replica"),
    )


def _write_level(nodes: DataFrame, tree_dir: str, digits: int) -> None:
    writer = nodes.sortWithinPartitions("address").write
    paged_writer = writer.option("parquet.page.row.count.limit", _NODES_PER_PAGE)
    paged_writer.parquet(_level_dir(tree_dir, digits))


def _address_prefix(digits: int) -> Column:
    return substring("address", 1, digits)


def _level_dir(tree_dir: str, digits: int) -> str:
    return f"{tree_dir}/level-{_LEVELS.index(digits)}"
