"""Predict a member's remaining first-year charges from their first 60 days of activity."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    log2,
    percentile,
    to_date,
    when,
)

from chargebook import defaults
from chargebook.functions.dates import start_of_day, month_start, month_range
from chargebook.functions.money import coalesce_zero, signed_log, total
from chargebook.models.fitting import fit_regression, load_model, save_model, traits
from chargebook.sources.ledger import Ledger
from chargebook.sources.scratch import materialize

MODEL = "member_value_model"
EARLY_DAYS = 60

_MEASURES = ["early_size", "early_frequency", "recent_frequency", "last_active"]
# Training labels are clipped at this quantile so that a single outlier does not skew the model.
_CLIP_QUANTILE = 0.995


def predict_member_value(
    spark: SparkSession,
    ledger_dir: str,
    learn_from: date = defaults.HISTORY_START,
    predict_from: date = defaults.NEW_MEMBER_HOLDOUT_START,
    predict_until: date = month_start(defaults.HISTORY_END, -12),
    output_dir: str | None = None,
) -> DataFrame:
    """Train on members with an issue date before `predict_from` and score the later ones.

    Each prediction is returned with the member's actual charges. The model, a linear regression on
    card tier and early activity, is saved for `score_new_members`.
    """
    ledger = Ledger.open(spark, ledger_dir)
    members = materialize(_build_first_year_features(ledger, learn_from, predict_until))
    is_train = col("issue_dt") < start_of_day(predict_from)
    label = greatest(col("later_charges").cast("double"), lit(0.0))
    train_df = members.where(is_train).withColumn("label", label)
    clipped = train_df.withColumn(
        "label", least("label", lit(_clipping_threshold(train_df)))
    )
    model = fit_regression(clipped, _MEASURES, LinearRegression(regParam=1e-3))
    save_model(spark, model, MODEL, output_dir)
    return _predict(model, members.where(~is_train))


def score_new_members(
    spark: SparkSession, ledger_dir: str, model_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Apply a saved model to members who are past their first 60 days but in their first year."""
    issue_range = (as_of - timedelta(364), as_of - timedelta(EARLY_DAYS - 1))
    members = _build_first_year_features(Ledger.open(spark, ledger_dir), *issue_range)
    return _predict(load_model(spark, MODEL, model_dir), members).drop("later_charges")


def _predict(model: PipelineModel, members: DataFrame) -> DataFrame:
    predicted = greatest("prediction", lit(0.0)).alias("predicted_charges")
    return model.transform(members).select(
        "member_no", "early_charges", "later_charges", predicted
    )


def _clipping_threshold(train_df: DataFrame) -> float | None:
    """Compute the clipping quantile, rounding up to powers of two to keep it exact and cheap."""
    magnitude = ceil(log2(col("label") + 1))
    return train_df.agg(F.pow(2, percentile(magnitude, _CLIP_QUANTILE))).first()[0]


def _build_first_year_features(
    ledger: Ledger, issued_from: date, issued_until: date
) -> DataFrame:
    """Build early-activity features and later charge totals for members in an issue date range."""
    issue_dt = col("issue_dt")
    members = ledger.members.where(
        (issue_dt >= start_of_day(issued_from))
        & (issue_dt < start_of_day(issued_until))
    )
    charge_cutoff = issued_until + timedelta(364)
    charge_dt = col("charge_dt")
    charges = ledger.table("charges", month_range(issued_from, charge_cutoff)).where(
        (charge_dt >= start_of_day(issued_from))
        & (charge_dt < start_of_day(charge_cutoff))
    )
    daily_charges = charges.groupBy("member_no", to_date("charge_dt").alias("day")).agg(
        count("*").alias("charges"), F.sum("charge_amt").alias("amount")
    )
    tenure = datediff("day", to_date(issue_dt))
    is_early = tenure.between(0, EARLY_DAYS - 1)
    is_recent = tenure.between(EARLY_DAYS // 2, EARLY_DAYS - 1)
    return (
        members.join(daily_charges, "member_no", "left")
        .groupBy("member_no", "issue_dt", "member_code")
        .agg(
            total(when(is_early, col("amount"))).alias("early_charges"),
            total(when(tenure.between(EARLY_DAYS, 364), col("amount"))).alias(
                "later_charges"
            ),
            log1p(coalesce_zero(F.sum(when(is_early, col("charges"))))).alias(
                "early_frequency"
            ),
            log1p(coalesce_zero(F.sum(when(is_recent, col("charges"))))).alias(
                "recent_frequency"
            ),
            (coalesce_zero(F.max(when(is_early, tenure + 1))) / EARLY_DAYS).alias(
                "last_active"
            ),
        )
        .withColumn("early_size", signed_log(col("early_charges")))
        .withColumn("traits", traits(tier=col("member_code")))
    )
