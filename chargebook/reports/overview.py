"""Reports that build the denormalized table and standard views from a ledger directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chargebook import defaults
from chargebook.functions.money import safe_divide
from chargebook.operators import views
from chargebook.operators.wide import wide_rows
from chargebook.sources.ledger import Ledger


def denormalized_payment_info(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return every charge, payment and statement combination per member, with dimension names."""
    return wide_rows(Ledger.open(spark, ledger_dir))


def category_analysis(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return the charge count, total and mean per category, including unused categories."""
    return views.category_analysis(Ledger.open(spark, ledger_dir))


def member_balance(
    spark: SparkSession, ledger_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Compare member charges month over month, including the wide table's join fan-out."""
    return views.member_balance(Ledger.open(spark, ledger_dir), as_of)


def member_balance_true_totals(
    spark: SparkSession, ledger_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Compare member charges month over month, counting each charge once."""
    return views.member_balance(Ledger.open(spark, ledger_dir), as_of, over_count=False)


def region_summary(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Summarize members, charges and payments per region, including join fan-out.

    Each charge is counted once per payment by the same member, and vice versa.
    """
    return views.region_summary(Ledger.open(spark, ledger_dir))


def region_summary_true_totals(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return member count and share, charges and payments per region, counting each amount once."""
    regions = views.region_summary(Ledger.open(spark, ledger_dir), over_count=False)
    # An unpartitioned window is safe here: the summary has one row per region.
    total_members = F.sum("active_members").over(Window.partitionBy())
    return regions.select(
        "region_no",
        "region_name",
        "active_members",
        safe_divide(col("active_members"), total_members).alias("member_share"),
        "total_charges",
        "total_payments",
    ).orderBy("region_no")
