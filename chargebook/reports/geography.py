"""Reports that attribute charges and payments to their member's region and corporation."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    grouping,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)

from chargebook.functions.dates import truncate_to_month, lag_months
from chargebook.functions.money import correlation, coalesce_zero, safe_divide, total
from chargebook.operators.accounts import members_with_totals
from chargebook.operators.ordered import OrderedGroups, with_row_number
from chargebook.operators.totals import (
    union_ledger_entries,
    member_months,
    with_member_totals,
)
from chargebook.session import rows_per_task, shuffle_partitions
from chargebook.sources.ledger import Ledger, publish_table
from chargebook.sources.scratch import materialize

# Approximate number of aggregated key pairs that fit in the task memory budgeted for one row.
_PAIRS_PER_ROW = 5


def geographical_summary(
    spark: SparkSession, ledger_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish member counts, charges and payments by region and corporation, with subtotals.

    `group_level` distinguishes subtotal rows from groups whose region or corporation is null.
    """
    ledger = Ledger.open(spark, ledger_dir)
    grouping_sets = [["region_no", "corp_no"], ["region_no"], ["corp_no"]]
    group_level = (
        when(grouping("corp_no") == 1, "region")
        .when(grouping("region_no") == 1, "corporation")
        .otherwise("region_corporation")
    )
    aggregated = (
        members_with_totals(ledger)
        .groupingSets(grouping_sets, "region_no", "corp_no")
        .agg(
            group_level.alias("group_level"),
            count("*").alias("member_count"),
            total("total_charges").alias("total_charges"),
            total("total_payments").alias("total_payments"),
        )
    )
    summary = aggregated.select(
        "group_level",
        "region_no",
        "corp_no",
        "member_count",
        "total_charges",
        "total_payments",
    )
    return publish_table("geographical_summary", summary, output_dir)


def corporation_performance(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Build a scorecard for each corporation, ranked by total charges within its home region."""
    ledger = Ledger.open(spark, ledger_dir)
    amount_columns = ["total_charges", "total_payments", "outstanding_balance"]
    corporate_members = ledger.members.where(col("corp_no").isNotNull())
    members = materialize(
        with_member_totals(corporate_members, ledger.charges, ledger.payments).select(
            "member_no", "corp_no", "charge_count", *amount_columns
        )
    )
    totals = members.groupBy("corp_no").agg(
        count("*").alias("member_count"),
        count_if(col("charge_count") > 0).alias("charging_members"),
        *[total(name).alias(name) for name in amount_columns],
    )
    scorecards = materialize(
        ledger.corporations.select("corp_no", "corp_name", "region_no")
        .join(totals, "corp_no", "left")
        .withColumns({name: coalesce_zero(name) for name in totals.columns[1:]})
        .join(_median_charges(members), "corp_no", "left")
    )

    # As with SQL RANK(), tied corporations share the position of the first tied row.
    starts_new_rank = ~col("total_charges").eqNullSafe(col("total_ahead"))
    new_rank = when(starts_new_rank, col("position"))
    ranked = (
        OrderedGroups.of(scorecards, ["region_no"], [-col("total_charges"), "corp_no"])
        .with_running_sums(position=lit(1))
        .with_previous(total_ahead=col("total_charges"))
        .with_previous(rank_ahead=new_rank)
        .rows()
    )
    region_rank = coalesce(new_rank, "rank_ahead").cast("int").alias("region_rank")
    return ranked.select(*scorecards.columns, region_rank)


def region_monthly_ranking(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Rank regions by total charges in each month, with year-over-year growth."""
    ledger = Ledger.open(spark, ledger_dir)
    monthly_totals = (
        member_months(ledger.charges, ledger.payments)
        .where(col("month").isNotNull())
        .join(ledger.members, "member_no")
        .groupBy("region_no", "month")
        .agg(*[total(name).alias(name) for name in ("total_charges", "total_payments")])
        .join(ledger.regions.select("region_no"), "region_no")
    )
    rank = F.rank().over(Window.partitionBy("month").orderBy(desc("total_charges")))
    last_year = lag_months("total_charges", 12, per=["region_no"])
    growth = when(
        last_year > 0, safe_divide(col("total_charges") - last_year, last_year)
    )
    return monthly_totals.withColumns({"month_rank": rank, "yearly_growth": growth})


def cross_region_charges(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Aggregate charges by member region and provider region.

    There are nearly as many member-provider pairs as charges, and they take far more space in a
    hash table than in a shuffle, so each stage's partition count is derived from the row count.
    """
    ledger = Ledger.open(spark, ledger_dir)
    min_partitions = math.ceil(
        ledger.charges.count() / (_PAIRS_PER_ROW * rows_per_task(spark))
    )
    num_partitions = max(shuffle_partitions(spark), min_partitions)
    member_regions = ledger.members.select(
        "member_no", col("region_no").alias("member_region_no")
    )
    provider_regions = ledger.providers.select(
        "provider_no", col("region_no").alias("provider_region_no")
    )
    region_keys = ["member_region_no", "provider_region_no"]
    pair_keys = ["member_no", "provider_no"]
    member_region_window = Window.partitionBy("member_no", *region_keys).orderBy(
        "provider_no"
    )
    region_totals = (
        ledger.charges.repartition(num_partitions, *pair_keys)
        .groupBy(pair_keys)
        .agg(count("*").alias("charges"), F.sum("charge_amt").alias("amount"))
        .repartition(num_partitions, "provider_no")
        .join(provider_regions, "provider_no")
        .repartition(num_partitions, "member_no")
        .join(member_regions.dropna(), "member_no")
        # Count each member once per provider region by flagging only their first provider there.
        .withColumn(
            "members", (row_number().over(member_region_window) == 1).cast("int")
        )
        .repartition(num_partitions, *region_keys, "provider_no")
        .groupBy(*region_keys, "provider_no")
        .agg(*[F.sum(name).alias(name) for name in ("charges", "members", "amount")])
        .groupBy(region_keys)
        .agg(
            F.sum("charges").alias("charge_count"),
            coalesce_zero(F.sum("members")).alias("member_count"),
            count("*").alias("provider_count"),
            total("amount").alias("total_charges"),
        )
    )
    region_charge_count = F.sum("charge_count").over(
        Window.partitionBy("member_region_no")
    )
    return region_totals.withColumn(
        "count_share", safe_divide(col("charge_count"), region_charge_count)
    )


def payment_charge_correlation(
    spark: SparkSession, ledger_dir: str, max_lag: int = 3
) -> DataFrame:
    """Correlate each region's monthly payments with its charges from 0 to `max_lag` months earlier.

    Months without an amount are treated as missing, not zero. The correlation is null with fewer
    than three pairs of months.
    """
    ledger = Ledger.open(spark, ledger_dir)
    sums = [F.sum(name).alias(name) for name in ("charge_amt", "payment_amt")]
    lagged_charges = [
        lag_months("charge_amt", n, ["region_no"]) for n in range(max_lag + 1)
    ]
    pairs = (
        union_ledger_entries(ledger.charges, ledger.payments)
        .where(col("entry_dt").isNotNull())
        .groupBy("member_no", truncate_to_month("entry_dt").alias("month"))
        .agg(*sums)
        .join(ledger.members, "member_no")
        .groupBy("region_no", "month")
        .agg(*sums)
        .withColumn("by_lag", array(*lagged_charges))
        .select(
            "region_no",
            "payment_amt",
            posexplode("by_lag").alias("lag_months", "charged"),
        )
        .dropna()
    )
    correlations = pairs.groupBy("region_no", "lag_months").agg(
        count("*").alias("pair_count"),
        when(count("*") >= 3, correlation("charged", "payment_amt")).alias(
            "correlation"
        ),
    )
    lags = explode(sequence(lit(0), lit(max_lag))).alias("lag_months")
    region_lags = ledger.regions.select("region_no", lags)
    return region_lags.join(correlations, region_lags.columns, "left").fillna(
        {"pair_count": 0}
    )


def _median_charges(members: DataFrame) -> DataFrame:
    """Compute the exact median of member charge totals for each corporation.

    Selects the middle rows by row number to avoid collecting a whole corporation in one task.
    """
    middle_positions = expr("array((count + 1) div 2, count div 2 + 1)")
    median_keys = (
        members.groupBy("corp_no")
        .count()
        .withColumn("position", explode(middle_positions))
    )
    ranked = with_row_number(
        members, "position", ["total_charges", "member_no"], ["corp_no"]
    )
    return (
        ranked.join(median_keys, ["corp_no", "position"])
        .groupBy("corp_no")
        .agg(avg("total_charges").cast("double").alias("median_member_charges"))
    )
