"""Seasonal decomposition of monthly time series into trend, seasonal and remainder components.

All three are based on medians, so they are robust to a single outlier month. A series has one row
per month, so every window partition is bounded by the number of months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    get,
    lag,
    month,
    sequence,
    sort_array,
    when,
)

from chargebook.functions.dates import month_index
from chargebook.functions.money import coalesce_zero
from chargebook.sources.scratch import materialize

_MONTHS_PER_YEAR = 12
# Three medians divide by 2 and two means divide by 12. Scaling by this factor keeps those divisions
# exact, so a zero component evaluates to zero regardless of the magnitude of the amounts.
_SCALE_FACTOR = 2**3 * _MONTHS_PER_YEAR**2
_EXACT_DECIMAL_TYPE = "decimal(33,4)"
_ZERO_TOLERANCE = 1e-5


def fill_missing_months(
    monthly_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Fill gaps between each series' first and last `month`, defaulting `value_col` to 0."""
    monthly_df = materialize(monthly_df)
    month_range = sequence(
        F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")
    ).alias("span")
    calendar_df = (
        monthly_df.groupBy(*keys)
        .agg(month_range)
        .select(*keys, explode("span").alias("month"))
    )
    return calendar_df.join(monthly_df, [*keys, "month"], "left").withColumn(
        value_col, coalesce_zero(value_col)
    )


def decompose_series(
    series_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the `trend`, `seasonal` and `remainder` components of a decimal `value_col`.

    Series must have no gaps. Growth is the median year-over-year change. After detrending, the
    seasonal component is each calendar month's median minus the mean of all twelve medians. The
    trend is the growth plus a centered rolling median (six months each side) of the detrended,
    deseasonalized values. Components are null for series shorter than two years.
    """
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy("month")
    month_offset = col("_age")
    scaled = col("_scaled")
    detrended = col("_base")
    column_exprs = {
        "_age": month_index("month") - F.min(month_index("month")).over(series_window),
        "_scaled": (col(value_col) * _SCALE_FACTOR).cast(_EXACT_DECIMAL_TYPE),
        "_change": scaled - lag(scaled, _MONTHS_PER_YEAR).over(ordered_window),
        "_grown": (_median("_change", series_window) / _MONTHS_PER_YEAR).cast(
            _EXACT_DECIMAL_TYPE
        )
        * month_offset,
        "_base": (scaled - col("_grown")).cast(_EXACT_DECIMAL_TYPE),
        "_typical": _median("_base", Window.partitionBy(*keys, month("month"))),
        "_year_total": F.sum(
            when(month_offset < _MONTHS_PER_YEAR, col("_typical"))
        ).over(series_window),
        "seasonal": (col("_typical") - col("_year_total") / _MONTHS_PER_YEAR).cast(
            _EXACT_DECIMAL_TYPE
        ),
        "_level": detrended - col("seasonal"),
        "trend": col("_grown")
        + _median(
            "_level",
            ordered_window.rowsBetween(-_MONTHS_PER_YEAR // 2, _MONTHS_PER_YEAR // 2),
        ),
        "remainder": scaled - col("trend") - col("seasonal"),
    }
    decomposed_df = series_df
    for name, expr in column_exprs.items():
        decomposed_df = decomposed_df.withColumn(name, expr)

    def finalize_component(name: str) -> Column:
        component = col(name).cast("double") / _SCALE_FACTOR
        thresholded = when(F.abs(component) < _ZERO_TOLERANCE, 0.0).otherwise(component)
        return when(
            F.count("*").over(series_window) >= 2 * _MONTHS_PER_YEAR, thresholded
        ).alias(name)

    return decomposed_df.select(
        *series_df.columns, *map(finalize_component, ("trend", "seasonal", "remainder"))
    )


def _median(column: str, window: WindowSpec) -> Column:
    """Compute an exact decimal median over a window. Spark's built-in median casts to double."""
    values = sort_array(collect_list(column).over(window))
    count = F.count(column).over(window)
    lower, upper = (
        get(values, floor((count - offset) / 2).cast("int")) for offset in (1, 0)
    )
    return ((lower + upper) / 2).cast(_EXACT_DECIMAL_TYPE)
