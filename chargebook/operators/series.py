"""Daily time series of payments."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    to_date,
    trunc,
)

from chargebook.functions.dates import truncate_to_month
from chargebook.functions.money import coalesce_zero
from chargebook.sources.scratch import materialize


def daily_payments(
    payments_df: DataFrame, include_range: tuple[date, date] | None = None
) -> DataFrame:
    """Return `payment_count` and `total_payments` per `day` from the first payment to the last.

    Days without payments are zero-filled, but months without payments are omitted, so an outlier
    date adds one month rather than the years in between. Every day in `include_range` is included.
    """
    daily_totals_df = materialize(
        payments_df.where(col("payment_dt").isNotNull())
        .groupBy(to_date("payment_dt").alias("day"))
        .agg(
            count("*").alias("payment_count"),
            F.sum("payment_amt").alias("total_payments"),
        )
    )
    required_days_df = daily_totals_df.select("day")
    if include_range:
        range_days = explode(sequence(*map(lit, include_range)))
        required_days_df = required_days_df.union(
            payments_df.sparkSession.range(0, 1, numPartitions=1).select(range_days)
        )
    # The unpartitioned window is safe because its input has only one row per month.
    global_window = Window.partitionBy()
    first_day = greatest(
        trunc(F.min("day"), "month"), F.min(F.min("day")).over(global_window)
    )
    last_day = least(F.last_day(F.max("day")), F.max(F.max("day")).over(global_window))
    months_df = required_days_df.groupBy(truncate_to_month("day")).agg(
        sequence(first_day, last_day).alias("days")
    )
    days_df = months_df.select(explode("days").alias("day")).join(
        daily_totals_df, "day", "left"
    )
    return days_df.withColumns(
        {name: coalesce_zero(name) for name in daily_totals_df.columns[1:]}
    )
