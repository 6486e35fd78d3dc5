"""Change point detection for level shifts in monthly time series, using an exact penalized search.

Implements optimal partitioning (Jackson et al., 2005): the optimal segmentation of the first t
values is a final segment appended to the optimal segmentation of the preceding prefix. A series has
one row per month, which bounds the array sizes, and Spark distributes the series across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    first,
    get,
    lag,
    least,
    lit,
    log,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def segment_series(
    series_df: DataFrame, keys: Sequence[str], value_col: str, min_length: int = 3
) -> DataFrame:
    """Add `segment_no`, `segment_mean` and `series_cost` from each series' optimal segmentation.

    The cost is the sum of squared deviations from the segment means, plus a penalty per change
    point of 2 ln n times the series' mean squared first difference, to avoid splitting on noise.
    Segments have at least `min_length` values, and a constant series is not split. Ties are broken
    in favor of the earliest change points.
    """
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy("month")
    segment_window = Window.partitionBy(*keys, "segment_no")
    row_index = col("_place")
    offset = col("_offset")
    # Subtract the first value to avoid losing precision when squaring large values.
    indexed_df = series_df.withColumns(
        {
            "_place": row_number().over(ordered_window) - 1,
            "_offset": col(value_col) - first(value_col).over(ordered_window),
            "_step": col(value_col) - lag(value_col).over(ordered_window),
        }
    )
    prefix_sums = struct(
        row_index,
        *[F.sum(offset**n).over(ordered_window).alias(f"sum{n}") for n in (1, 2)],
    )
    penalty = (
        2
        * log(count("*").over(series_window))
        * avg(col("_step") ** 2).over(series_window)
    )
    prefix_sums_df = indexed_df.withColumns(
        {"_so_far": prefix_sums, "_penalty": coalesce(penalty, lit(0.0))}
    )
    sum_arrays_df = prefix_sums_df.withColumn(
        "_sums", sort_array(collect_list("_so_far").over(series_window))
    )
    change_points_df = sum_arrays_df.withColumn(
        "_cuts", when(row_index == 0, _find_optimal_change_points(min_length))
    )

    filled_df = change_points_df.withColumn(
        "_cuts", first("_cuts").over(ordered_window)
    )
    segmented_df = filled_df.withColumn(
        "segment_no", size(F.filter("_cuts", lambda start: start <= row_index)) + 1
    )
    squared_error_df = segmented_df.withColumn(
        "_error", (offset - avg(offset).over(segment_window)) ** 2
    )
    cost = F.sum("_error").over(series_window) + size("_cuts") * col("_penalty")
    mean = avg(value_col).over(segment_window).alias("segment_mean")
    return squared_error_df.select(
        *series_df.columns, "segment_no", mean, cost.alias("series_cost")
    )


def _find_optimal_change_points(min_length: int) -> Column:
    """Return the indices where new segments start, given a series' prefix `_sums` and `_penalty`."""
    no_change_points = array().cast("array<int>")

    def build_segmentation(cost: Column, change_points: Column) -> Column:
        return struct(cost.alias("cost"), change_points.alias("cuts"))

    def compute_segment_cost(start: Column, end: Column) -> Column:
        def sum_segment(name: str) -> Column:
            preceding_sum = coalesce(get("_sums", start - 1)[name], lit(0.0))
            return get("_sums", end - 1)[name] - preceding_sum

        return sum_segment("sum2") - sum_segment("sum1") ** 2 / (end - start)

    def append_best_segmentation(best: Column, end: Column) -> Column:
        """Extend `best`, where `best[t - 1]` is the optimal segmentation of the first t values."""

        def build_candidate(prefix: Column, index: Column) -> Column:
            start = index + 1
            cost = prefix["cost"] + col("_penalty") + compute_segment_cost(start, end)
            meets_min_length = (start >= min_length) & (end - start >= min_length)
            return when(
                meets_min_length,
                build_segmentation(cost, concat(prefix["cuts"], array(start))),
            )

        single_segment = build_segmentation(
            compute_segment_cost(lit(0), end), no_change_points
        )
        return concat(
            best,
            array(least(single_segment, array_min(transform(best, build_candidate)))),
        )

    initial_state = array().cast("array<struct<cost: double, cuts: array<int>>>")
    best = aggregate(
        sequence(lit(1), size("_sums")), initial_state, append_best_segmentation
    )
    return element_at(best, -1)["cuts"]
