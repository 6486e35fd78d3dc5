"""Anomaly scores for charge amounts relative to their member, provider and category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
)

from chargebook.sources.ledger import Ledger
from chargebook.sources.scratch import materialize_lookup

# Smooth each baseline with this many pseudo-observations from the global distribution, so that a
# member with two charges is not scored against a single observation.
_PRIOR_CHARGES = 5
# Minimum standard deviation of a baseline on the log scale. It would be zero for a fixed fee.
_MIN_SPREAD = 0.1


def score_unusual_charges(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Score each charge against the other charges of its member, provider and category.

    Each deviation is a z-score of the log absolute amount, and is null if the amount is null or the
    member, provider or category is unknown. `unusual_score` is the root mean square of the non-null
    deviations; scores above about 3 are worth reviewing.
    """
    ledger = Ledger.open(spark, ledger_dir)
    log_amt = col("size")
    charges = ledger.charges.withColumn(
        "size", log1p(F.abs("charge_amt").cast("double"))
    )
    prior = charges.agg(
        avg(log_amt).alias("mean"), avg(log_amt * log_amt).alias("square")
    ).first()

    def compute_z_score(stats: Column) -> Column:
        # Leave the charge out of its own baseline, since an outlier would inflate the variance.
        count = stats["count"] - 1 + _PRIOR_CHARGES
        mean = (stats["sum"] - log_amt + lit(prior["mean"]) * _PRIOR_CHARGES) / count
        sum_squares = (
            stats["squares"] - log_amt * log_amt + lit(prior["square"]) * _PRIOR_CHARGES
        )
        variance = greatest(sum_squares / count - mean * mean, lit(_MIN_SPREAD**2))
        return (log_amt - mean) / sqrt(variance)

    dimensions = {
        "member": ledger.members,
        "provider": ledger.providers,
        "category": ledger.categories,
    }
    moments = struct(
        F.count(log_amt).alias("count"),
        F.sum(log_amt).alias("sum"),
        F.sum(log_amt * log_amt).alias("squares"),
    )
    enriched, deviations = charges, {}
    for dim_name, dim_df in dimensions.items():
        key = f"{dim_name}_no"
        baselines = (
            charges.groupBy(key)
            .agg(moments.alias(dim_name))
            .join(dim_df.select(key), key)
        )
        enriched = enriched.join(materialize_lookup(baselines), key, "left")
        deviations[f"{dim_name}_deviation"] = compute_z_score(col(dim_name))

    sum_squares = sum(coalesce(col(name) ** 2, lit(0.0)) for name in deviations)
    non_null_count = sum(col(name).isNotNull().cast("int") for name in deviations)
    return enriched.withColumns(deviations).select(
        "charge_no",
        "member_no",
        "provider_no",
        "category_no",
        "charge_amt",
        *deviations,
        sqrt(try_divide(sum_squares, non_null_count)).alias("unusual_score"),
    )
