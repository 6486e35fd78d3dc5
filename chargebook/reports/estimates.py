"""Approximate reports that shuffle compact sketches instead of rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from chargebook.functions.dates import truncate_to_month
from chargebook.sources.ledger import Ledger
from chargebook.sources.scratch import materialize_lookup

# Sketches of 2^14 entries have a standard error of about 0.8%.
_SKETCH_BITS = 14
# Quantile sketches of this size have a standard error of about 0.02% by rank.
_QUANTILE_SKETCH_SIZE = 6000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Per-partition sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 1024


def approx_active_members(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Estimate distinct members with charges by region and month, with subtotals, to within 5%.

    A theta sketch depends only on its set of input values, and subtotals are unions of sketches.
    """
    ledger = Ledger.open(spark, ledger_dir)
    sketches = (
        ledger.charges.where(col("charge_dt").isNotNull())
        .groupBy("member_no", truncate_to_month("charge_dt").alias("month"))
        .count()
        .join(
            ledger.members.join(ledger.regions, "region_no", "left_semi"), "member_no"
        )
        .groupBy("region_no", "month")
        .agg(
            F.sum("count").alias("charges"),
            theta_sketch_agg("member_no", _SKETCH_BITS).alias("members"),
        )
    )
    group_level = lit(["region_month", "region", "month", "all"])[
        grouping_id().cast("int")
    ]
    member_count = theta_sketch_estimate(theta_union_agg("members", _SKETCH_BITS))
    aggregated = sketches.cube("region_no", "month").agg(
        group_level.alias("group_level"),
        F.sum("charges").alias("charge_count"),
        member_count.alias("active_members"),
    )
    return aggregated.select(
        "group_level", "region_no", "month", "charge_count", "active_members"
    )


def approx_provider_reach(
    spark: SparkSession, ledger_dir: str, months: int = 3
) -> DataFrame:
    """Estimate distinct members per provider over a rolling window of months, to within 8%."""
    ledger = Ledger.open(spark, ledger_dir)
    monthly_sketches = (
        ledger.charges.where(
            col("charge_dt").isNotNull() & col("member_no").isNotNull()
        )
        .groupBy("provider_no", truncate_to_month("charge_dt").alias("charged_in"))
        .agg(
            count("*").alias("charges"),
            hll_sketch_agg("member_no", _SKETCH_BITS).alias("members"),
        )
        .join(ledger.providers.select("provider_no"), "provider_no")
    )
    month_offset = col("age")
    rolling_windows = (
        monthly_sketches.withColumn("age", explode(sequence(lit(0), lit(months - 1))))
        .groupBy("provider_no", add_months("charged_in", month_offset).alias("month"))
        .agg(
            F.sum(when(month_offset == 0, col("charges"))).alias("charge_count"),
            hll_sketch_estimate(hll_union_agg("members")).alias("reach"),
        )
    )
    return rolling_windows.where(col("charge_count").isNotNull())


def approx_charge_quantiles(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 charge amounts per category, to within 0.1% rank error.

    Amounts have more possible values than a 64-bit sketch can distinguish, so the sketch finds a
    bucket of two adjacent amounts and a second pass selects the one at the target rank.
    """
    ledger = Ledger.open(spark, ledger_dir)
    amount = col("charge_amt")
    charges = ledger.charges.where(amount.isNotNull()).select("category_no", amount)
    bucket = floor(amount * 5000).cast("bigint")
    merged = kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    quantile_buckets = (
        charges.groupBy("category_no", _merge_group())
        .agg(kll_sketch_agg_bigint(bucket, _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("category_no")
        .agg(
            kll_sketch_get_quantile_bigint(merged, lit([*_QUANTILES.values()])).alias(
                "pairs"
            )
        )
        .join(ledger.categories.select("category_no"), "category_no")
    )

    def estimate_quantile(index: int, quantile: float) -> Column:
        target_bucket = col("pairs")[index]
        amount_in_bucket = when(bucket == target_bucket, amount)
        lower_reaches_rank = count_if(
            amount * 5000 <= target_bucket
        ) >= quantile * count("*")
        return when(lower_reaches_rank, F.min(amount_in_bucket)).otherwise(
            F.max(amount_in_bucket)
        )

    return (
        charges.join(materialize_lookup(quantile_buckets), "category_no")
        .groupBy("category_no")
        .agg(
            count("*").alias("amount_count"),
            F.min(amount).alias("min_amt"),
            *[
                estimate_quantile(i, _QUANTILES[name]).alias(name)
                for i, name in enumerate(_QUANTILES)
            ],
            F.max(amount).alias("max_amt"),
        )
    )


def approx_busiest_providers(
    spark: SparkSession, ledger_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return providers with at least `min_share` of all charges, with estimated counts.

    The sketch tracks enough providers to keep its error below 10% of `min_share`, and the threshold
    is lowered by 10% to compensate. There are therefore no false negatives, and no provider below
    80% of `min_share` is reported.
    """
    threshold = 0.9 * min_share
    max_items_tracked = int(50 / min_share)
    sketch = expr(f"approx_top_k_accumulate(provider_no, {max_items_tracked})")
    merged = f"approx_top_k_combine(sketch, {max_items_tracked})"
    top_providers = expr(f"approx_top_k_estimate({merged}, {int(1 / threshold) + 1})")
    return (
        Ledger.open(spark, ledger_dir)
        .charges.where(col("provider_no").isNotNull())
        .groupBy(_merge_group())
        .agg(sketch.alias("sketch"), count("*").alias("charges"))
        # Group by a constant: on an empty ledger, a global aggregate would combine zero sketches.
        .groupBy(lit("all"))
        .agg(top_providers.alias("busiest"), F.sum("charges").alias("all_charges"))
        .select(inline("busiest").alias("provider_no", "charge_count"), "all_charges")
        .where(col("charge_count") >= threshold * col("all_charges"))
    )


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
