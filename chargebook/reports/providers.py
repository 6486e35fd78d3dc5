"""Reports on providers, keyed by `provider_no` because names are truncated and not unique."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, least, lit, when

from chargebook.functions.money import mean, safe_divide, total
from chargebook.operators.ordered import OrderedGroups, get_top_n, with_row_number
from chargebook.schemas import TOTAL_TYPE
from chargebook.sources.ledger import Ledger, publish_table
from chargebook.sources.scratch import materialize, materialize_lookup


def provider_charge_summary(
    spark: SparkSession, ledger_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish charge count, total and mean per provider and category, including unmatched keys."""
    ledger = Ledger.open(spark, ledger_dir)
    totals = ledger.charges.groupBy("provider_no", "category_no").agg(
        F.count("*").alias("charge_count"),
        total("charge_amt").alias("total_charges"),
        mean("charge_amt").alias("avg_charge_amt"),
    )
    with_categories = totals.join(ledger.categories, "category_no", "left")
    summary = with_categories.join(ledger.providers, "provider_no", "left").select(
        "provider_no",
        "category_no",
        "provider_name",
        "category_desc",
        "charge_count",
        "total_charges",
        "avg_charge_amt",
    )
    return publish_table("provider_charge_summary", summary, output_dir)


def top_providers(spark: SparkSession, ledger_dir: str, count: int = 20) -> DataFrame:
    """Return the top providers by total charges."""
    totals = _aggregate_provider_totals(Ledger.open(spark, ledger_dir))
    return get_top_n(totals, count, [desc("total_charges"), "provider_no"])


def top_providers_per_category(
    spark: SparkSession, ledger_dir: str, count: int = 5
) -> DataFrame:
    """Return the top providers per category by charge amount or frequency, with both ranks."""
    ledger = Ledger.open(spark, ledger_dir)
    join_keys = ["category_no", "provider_no"]
    ranked = _aggregate_provider_totals(ledger, "category_no").join(
        ledger.categories.select("category_no"), "category_no"
    )
    for rank_col, measure in [
        ("amount_place", "total_charges"),
        ("frequency_place", "charge_count"),
    ]:
        order_by = [-col(measure), "provider_no"]
        ranked = with_row_number(
            materialize(ranked), rank_col, order_by, ["category_no"]
        )
    top_ranked = materialize_lookup(
        ranked.where(least("amount_place", "frequency_place") <= count)
    )

    # Counting distinct members shuffles about one row per charge, so filter to top providers first.
    member_counts = (
        ledger.charges.join(top_ranked, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(count_distinct("member_no").alias("member_count"))
    )
    return top_ranked.join(member_counts, join_keys).select(
        *join_keys,
        "provider_name",
        "charge_count",
        "total_charges",
        "member_count",
        col("amount_place").cast("int"),
        col("frequency_place").cast("int"),
    )


def provider_concentration(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Assign providers to ABC tiers by cumulative share of charges, with cutoffs at 80% and 95%."""
    totals = _aggregate_provider_totals(Ledger.open(spark, ledger_dir))
    provider_total = col("total_charges")
    positive_totals = materialize(
        totals.where(provider_total > 0).select("provider_no", provider_total)
    )
    ranked = (
        OrderedGroups.of(positive_totals, [], [-provider_total, "provider_no"])
        .with_running_sums(place=lit(1), cumulative_charges=provider_total)
        .rows()
        .withColumn("grand_total", positive_totals.agg(total("total_charges")).scalar())
    )
    cumulative = col("cumulative_charges").cast(TOTAL_TYPE)
    grand_total = col("grand_total")
    scaled_prior_total = (cumulative - provider_total) * 100
    tier = when(scaled_prior_total < grand_total * 80, "A").when(
        scaled_prior_total < grand_total * 95, "B"
    )
    return ranked.select(
        "provider_no",
        "total_charges",
        "place",
        cumulative,
        safe_divide(cumulative, grand_total).alias("cumulative_share"),
        tier.otherwise("C").alias("tier"),
    )


def _aggregate_provider_totals(ledger: Ledger, *extra_group_cols: str) -> DataFrame:
    totals = ledger.charges.groupBy("provider_no", *extra_group_cols).agg(
        F.count("*").alias("charge_count"), total("charge_amt").alias("total_charges")
    )
    return ledger.providers.select("provider_no", "provider_name").join(
        totals, "provider_no"
    )
