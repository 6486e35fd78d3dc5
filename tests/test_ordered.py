import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc, greatest, lit

from chargebook.operators import ordered
from chargebook.operators.ordered import OrderedGroups, get_top_n, with_row_number
from tests.compare import collect_sorted_rows
from tests.conditions import override_split_threshold

SCHEMA = "position long, key long, value long"


def generate_skewed_rows():
    """Generate rows with hot keys 1 and null, and values so sparse that some blocks are all null."""
    rng = random.Random(3)
    keys = [rng.choice([1, None, rng.randrange(2, 40)]) for _ in range(600)]
    values = [rng.randrange(-9, 9) if rng.random() < 0.03 else None for _ in keys]
    return rng.sample(list(zip(range(600), keys, values)), 600)


def reference_scan(rows, key_func):
    result = []
    for _, group in groupby(sorted(sorted(rows), key=key_func), key=key_func):
        positions, _, values = zip(*group)
        for index, position in enumerate(positions):
            before = [value for value in values[:index] if value is not None]
            after = [value for value in values[index + 1 :] if value is not None]
            running_sum = sum(before) + (values[index] or 0)
            result.append(
                (
                    position,
                    index + 1,
                    running_sum,
                    [None, *before][-1],
                    [*after, None][0],
                )
            )
    return sorted(result)


def get_block_sizes(groups):
    return [size for _, size in groups.split.groupBy("_block").count().collect()]


def collect_scan_results(groups):
    value = col("value")
    with_sums = groups.with_running_sums(number=lit(1), so_far=value)
    result = with_sums.with_previous(before=value).with_next(after=value).rows()
    return collect_sorted_rows(
        result, "position", "number", "so_far", "before", "after"
    )


@pytest.mark.parametrize(("threshold", "is_split"), [(100_000, False), (100, True)])
def test_ordered_groups_match_reference_scan(spark, threshold, is_split):
    rows = generate_skewed_rows()
    with override_split_threshold(spark, threshold):
        groups = OrderedGroups.of(
            spark.createDataFrame(rows, SCHEMA), ["key"], ["position"]
        )
    assert (groups.has_large_group and len(get_block_sizes(groups)) > 4) == is_split
    assert collect_scan_results(groups) == reference_scan(rows, lambda row: row[1] or 0)


def test_table_without_partition_keys_is_one_group(spark, as_on_a_cluster):
    rows = generate_skewed_rows()
    groups = OrderedGroups.of(spark.createDataFrame(rows, SCHEMA), [], ["position"])
    assert len(get_block_sizes(groups)) > 4
    assert collect_scan_results(groups) == reference_scan(rows, lambda row: 0)


def test_splits_all_groups_when_hot_keys_exceed_limit(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(ordered, "_MAX_LISTED_GROUPS", 1)
    rows = generate_skewed_rows()
    groups = OrderedGroups.of(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["position"]
    )
    assert groups.whole is None
    assert collect_scan_results(groups) == reference_scan(rows, lambda row: row[1] or 0)


def test_hot_key_is_detected_by_sampling_and_split_evenly(spark):
    df = spark.range(600_000).withColumn("key", greatest("id", lit(199_999)))
    with override_split_threshold(spark, 100_000):
        sizes = get_block_sizes(OrderedGroups.of(df, ["key"], ["id"]))
    assert sum(sizes) == 200_000
    assert max(sizes) < 2 * 200_000 / 8


def test_row_number_orders_descending_by_negated_column(spark, as_on_a_cluster):
    numbered_df = with_row_number(spark.range(100), "place", [-col("id")])
    assert collect_sorted_rows(numbered_df) == [
        (value, 100 - value) for value in range(100)
    ]


def test_get_top_n_returns_all_rows_when_fewer_than_n(spark):
    assert collect_sorted_rows(get_top_n(spark.range(3), 5, [desc("id")])) == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]
