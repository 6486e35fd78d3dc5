"""Reports on payments over time.

Each report aggregates payments by day or month first, so the unpartitioned windows process at most
one row per day, regardless of payment volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    dayofmonth,
    explode,
    last_day,
    lit,
    map_from_arrays,
    month,
    rank,
    regr_sxx,
    regr_sxy,
    sqrt,
    to_date,
    unix_date,
    weekday,
    when,
)

from chargebook.functions.dates import truncate_to_month, lag_months
from chargebook.functions.money import correlation, coalesce_zero, safe_divide, total
from chargebook.operators.series import daily_payments
from chargebook.schemas import AMOUNT_TYPE, DAILY_FACTORS
from chargebook.sources import files
from chargebook.sources.ledger import Ledger, read_table


def monthly_payment_trends(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return the monthly payment count, total and mean, with the mean's month-over-month change."""
    monthly = _aggregate_payments_by_period(
        spark, ledger_dir, truncate_to_month("payment_dt").alias("month")
    )
    change = col("avg_payment_amt") - lag_months("avg_payment_amt", 1, per=[])
    return monthly.drop("amount_count").withColumn("avg_change", change)


def payment_seasonality(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Aggregate payments by month of year, with each month's mean relative to the overall mean."""
    monthly = _aggregate_payments_by_period(
        spark, ledger_dir, month("payment_dt").alias("month_of_year")
    )
    window = Window.partitionBy()
    overall_mean = safe_divide(
        F.sum("total_payments").over(window), F.sum("amount_count").over(window)
    )
    indexed = monthly.withColumn(
        "seasonal_index", safe_divide(col("avg_payment_amt"), overall_mean)
    )
    return indexed.drop("amount_count")


def peak_payment_days(
    spark: SparkSession, ledger_dir: str, prior_days: int = 28
) -> DataFrame:
    """Return daily payments, flagging counts at least twice the mean of the last `prior_days`."""
    daily = _aggregate_payments_by_period(
        spark, ledger_dir, to_date("payment_dt").alias("day")
    )
    count = col("payment_count")
    trailing_window = Window.orderBy(unix_date("day")).rangeBetween(-prior_days, -1)
    prior_count = coalesce_zero(F.sum(count).over(trailing_window))
    rank_window = Window.partitionBy(truncate_to_month("day")).orderBy(count.desc())
    return daily.select(
        "day",
        "payment_count",
        "total_payments",
        prior_count.alias("prior_count"),
        ((prior_count > 0) & (count * prior_days >= 2 * prior_count)).alias("is_peak"),
        rank().over(rank_window).alias("month_rank"),
    )


def payment_external_factors(
    spark: SparkSession, ledger_dir: str, factors_dir: str | None = None
) -> DataFrame:
    """Correlate daily payment counts and amounts with each series in `daily_factors`.

    Each daily `measure` is normalized by its monthly mean to remove trend and seasonality, then
    paired with the factor's value for that day, if finite. `effect` is the linear regression
    slope. Both statistics require at least three pairs and a non-constant factor.
    """
    month_window = Window.partitionBy(truncate_to_month("day"))
    measures = []
    # Scale amounts to whole numbers so that equal ratios produce identical doubles.
    for measure in (
        col("payment_count"),
        col("total_payments") * 10**AMOUNT_TYPE.scale,
    ):
        month_total = F.sum(measure).over(month_window)
        measures.append(
            when(
                month_total > 0,
                safe_divide(measure * F.count("*").over(month_window), month_total),
            )
        )
    daily = daily_payments(Ledger.open(spark, ledger_dir).payments)
    normalized = daily.select("day", *measures).toDF("day", "count", "amount")

    factors = read_table(spark, factors_dir or ledger_dir, DAILY_FACTORS)
    joined = factors.select(*DAILY_FACTORS.columns).join(normalized, "day", "left")
    pairs = joined.unpivot(
        ["factor", "value"], ["count", "amount"], "measure", "relative"
    )
    is_valid_pair = col("relative").isNotNull() & (F.abs("value") < float("inf"))
    x, y = (when(is_valid_pair, col(name)) for name in ("value", "relative"))
    can_fit = (F.count(x) >= 3) & (F.min(x) < F.max(x))
    y_varies = F.min(y) < F.max(y)
    slope = when(y_varies, safe_divide(regr_sxy(y, x), regr_sxx(y, x))).otherwise(0.0)
    return pairs.groupBy("factor", "measure").agg(
        F.count(x).alias("pair_count"),
        when(can_fit & y_varies, correlation(x, y)).alias("correlation"),
        when(can_fit, slope).alias("effect"),
    )


def payment_calendar_effects(
    spark: SparkSession, ledger_dir: str, factors_dir: str | None = None
) -> DataFrame:
    """Estimate within-month effects of banking calendar and external factors on daily payments.

    Each day is normalized by its month's daily mean to remove trend and seasonality, and months are
    weighted by payment count. An effect is the change in that ratio per unit of the factor, so 0.5
    for a binary factor means payments are higher by 50% of the daily mean when it is set.
    `day_count` is the number of days with a factor value in months with at least one payment.

    Banking calendar factors are always included. Others, such as interest rates or weather, are
    read from `daily_factors.parquet` in `factors_dir`, or by default from `ledger_dir` if present.
    """
    daily = daily_payments(Ledger.open(spark, ledger_dir).payments)
    factors = daily.select("day", explode(_calendar_factors()).alias("factor", "value"))
    if factors_dir or files.exists(spark, f"{ledger_dir}/{DAILY_FACTORS.name}.parquet"):
        external_factors = read_table(spark, factors_dir or ledger_dir, DAILY_FACTORS)
        factors = factors.unionByName(
            external_factors.select(*factors.columns).dropna()
        )

    month_window = Window.partitionBy(truncate_to_month("day"))
    measures = {"count": col("payment_count"), "amount": col("total_payments")}
    normalized = daily.select(
        "day",
        F.sum("payment_count").over(month_window).alias("weight"),
        *[
            (
                safe_divide(measure, F.sum(measure).over(month_window))
                * F.count("*").over(month_window)
            ).alias(name)
            for name, measure in measures.items()
        ],
    )
    deviations = {
        name: _deviation_from_monthly_mean(name) for name in ("value", *measures)
    }
    pairs = normalized.join(factors, "day").withColumns(deviations)

    metrics = [F.count("*").alias("day_count")]
    for name in measures:
        y = col(name)
        x = when(y.isNotNull(), col("value"))
        xy, xx, yy = (F.sum(col("weight") * a * b) for a, b in [(x, y), (x, x), (y, y)])
        metrics.append(safe_divide(xy, sqrt(xx * yy)).alias(f"{name}_correlation"))
        metrics.append(safe_divide(xy, xx).alias(f"{name}_effect"))
    return pairs.groupBy("factor").agg(*metrics)


def _deviation_from_monthly_mean(name: str) -> Column:
    """Mean-center a column per factor and month, returning exactly 0 if it is constant."""
    window = Window.partitionBy("factor", truncate_to_month("day"))
    is_constant = F.min(name).over(window) == F.max(name).over(window)
    return when(is_constant, 0.0).otherwise(col(name) - avg(name).over(window))


def _calendar_factors() -> Column:
    """Return a map from each banking calendar factor to 1.0 or 0.0 for the row's `day`."""
    day_of_month = dayofmonth("day")
    factors = {
        "weekend": weekday("day") >= 5,
        "day_after_weekend": weekday("day") == 0,
        "start_of_month": day_of_month <= 3,
        "mid_month_payday": day_of_month == 15,
        "end_of_month": datediff(last_day("day"), "day") < 3,
        "year_end_holidays": (month("day") == 12) & (day_of_month >= 24),
    }
    return map_from_arrays(
        lit(list(factors)), array(*factors.values()).cast("array<double>")
    )


def _aggregate_payments_by_period(
    spark: SparkSession, ledger_dir: str, span: Column
) -> DataFrame:
    payments = Ledger.open(spark, ledger_dir).payments.where(
        col("payment_dt").isNotNull()
    )
    totals = payments.groupBy(span).agg(
        F.count("*").alias("payment_count"),
        total("payment_amt").alias("total_payments"),
        F.count("payment_amt").alias("amount_count"),
    )
    average = safe_divide(col("total_payments"), col("amount_count"))
    return totals.withColumn("avg_payment_amt", average)
