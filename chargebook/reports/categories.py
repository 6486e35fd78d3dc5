"""Reports on purchase categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, sort_array

from chargebook.functions.dates import truncate_to_month, lag_months
from chargebook.functions.money import safe_divide, total
from chargebook.schemas import TOTAL_TYPE
from chargebook.sources.ledger import Ledger
from chargebook.sources.scratch import materialize


def category_monthly_trend(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Aggregate charges by category and month, with the change from the previous calendar month."""
    ledger = Ledger.open(spark, ledger_dir)
    monthly_totals = (
        ledger.charges.where(col("charge_dt").isNotNull())
        .groupBy("category_no", truncate_to_month("charge_dt").alias("month"))
        .agg(
            count("*").alias("charge_count"), total("charge_amt").alias("total_charges")
        )
    )
    change = col("total_charges") - lag_months("total_charges", 1, per=["category_no"])
    enriched = ledger.categories.select("category_no", "category_desc").join(
        monthly_totals, "category_no"
    )
    return enriched.withColumn("total_change", change.cast(TOTAL_TYPE))


def category_affinity(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Compute confidence and lift for each pair of categories used by the same members.

    Members are pre-aggregated by basket (the set of categories they use), so pairs are generated
    once per distinct basket rather than per member or charge. The number of distinct baskets is
    bounded by the possible category combinations.
    """
    ledger = Ledger.open(spark, ledger_dir)
    baskets = materialize(
        ledger.charges.where(col("charge_amt") > 0)
        .join(ledger.categories, "category_no", "left_semi")
        .groupBy("member_no")
        .agg(sort_array(collect_set("category_no")).alias("basket"))
        .join(ledger.members.select("member_no"), "member_no")
        .groupBy("basket")
        .agg(count("*").alias("members"))
    )
    basket_items = baskets.withColumn("category_a", explode("basket"))
    member_counts = basket_items.groupBy("category_a").agg(
        F.sum("members").alias("members_a")
    )
    higher_categories = F.filter(
        "basket", lambda category: category > col("category_a")
    )
    pair_counts = (
        basket_items.withColumn("category_b", explode(higher_categories))
        .groupBy("category_a", "category_b")
        .agg(F.sum("members").alias("members_both"))
        .join(member_counts, "category_a")
        .join(member_counts.toDF("category_b", "members_b"), "category_b")
    )
    confidence = safe_divide(col("members_both"), col("members_a"))
    base_rate = safe_divide(col("members_b"), baskets.agg(F.sum("members")).scalar())
    return pair_counts.select(
        "category_a",
        "category_b",
        "members_a",
        "members_b",
        "members_both",
        confidence.alias("confidence"),
        safe_divide(confidence, base_rate).alias("lift"),
    )
