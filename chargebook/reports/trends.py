"""Payment trend reports: seasonal decomposition by region and level shifts by corporation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chargebook.functions.dates import truncate_to_month
from chargebook.functions.money import safe_divide, total
from chargebook.operators.decomposition import decompose_series, fill_missing_months
from chargebook.operators.level_shifts import segment_series
from chargebook.schemas import CORPORATIONS, REGIONS, Table
from chargebook.sources.ledger import Ledger


def decompose_payment_trends(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Decompose each region's monthly payments into trend, seasonal and remainder components.

    The seasonal component is robust to growth and single-month outliers. Each region has a row for
    every month from its first payment to its last. The components require at least 24 months.
    """
    monthly_df = _aggregate_monthly_payments(
        Ledger.open(spark, ledger_dir), REGIONS
    ).drop("payment_count")
    series_df = fill_missing_months(monthly_df, ["region_no"], "total_payments")
    return decompose_series(series_df, ["region_no"], "total_payments")


def payment_level_shifts(
    spark: SparkSession, ledger_dir: str, min_months: int = 3
) -> DataFrame:
    """Detect level shifts in each corporation's monthly mean payment.

    Each change point starts a new `segment_no`. Payments with a null amount and months with no
    payments are excluded.
    """
    monthly_df = _aggregate_monthly_payments(
        Ledger.open(spark, ledger_dir), CORPORATIONS
    )
    amount = col("total_payments")
    count = col("payment_count")
    series_keys = ["corp_no"]
    # Compare as decimals: equal means over different counts can differ in a double's last digit.
    series_window = Window.partitionBy(*series_keys)
    mean = safe_divide(amount, count)
    is_constant = F.min(amount / count).over(series_window) == F.max(
        amount / count
    ).over(series_window)
    level = (
        when(is_constant, F.min(mean).over(series_window))
        .otherwise(mean)
        .alias("avg_payment_amt")
    )
    levels_df = monthly_df.where(count > 0).select(*series_keys, "month", count, level)
    return segment_series(levels_df, series_keys, "avg_payment_amt", min_months)


def _aggregate_monthly_payments(ledger: Ledger, dimension: Table) -> DataFrame:
    """Return the monthly sum and count of payment amounts per region or corporation.

    Payments are pre-aggregated by member so that high-volume accounts do not skew the join.
    """
    dated_df = ledger.payments.where(col("payment_dt").isNotNull())
    member_totals_df = dated_df.groupBy(
        "member_no", truncate_to_month("payment_dt").alias("month")
    ).agg(F.sum("payment_amt").alias("amount"), F.count("payment_amt").alias("amounts"))
    grouped = member_totals_df.join(ledger.members, "member_no").groupBy(
        dimension.key, "month"
    )
    agg_exprs = total("amount").alias("total_payments"), F.sum("amounts").alias(
        "payment_count"
    )
    return grouped.agg(*agg_exprs).join(
        ledger.table(dimension.name), dimension.key, "left_semi"
    )
