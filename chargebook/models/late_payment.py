"""Predict at billing time which statements will not be paid in full by their due date."""

from datetime import date
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, to_date

from chargebook import defaults
from chargebook.functions.dates import start_of_day
from chargebook.functions.money import coalesce_zero, signed_log
from chargebook.models.fitting import fit_regression, load_model, save_model, traits
from chargebook.operators.settlement import with_payment_totals
from chargebook.sources.ledger import Ledger
from chargebook.sources.scratch import materialize

MODEL = "late_payment_model"

# Point-in-time member features: late and on-time statement counts, and the unpaid amount.
_HISTORY = ["late", "in_time", "unpaid"]
_MEASURES = ["size", *_HISTORY]


def predict_late_payment(
    spark: SparkSession,
    ledger_dir: str,
    predict_from: date = defaults.HOLDOUT_START,
    due_before: date = defaults.HISTORY_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on statements due before `predict_from` and score those dated on or after it.

    Each probability is returned with the actual outcome, so only statements due before `due_before`
    are used. The logistic regression model is saved for `score_new_statements`.
    """
    statement_dt = col("statement_dt")
    due_dt = col("due_dt")
    features = _build_statement_features(Ledger.open(spark, ledger_dir))
    statements = materialize(features.where(due_dt < start_of_day(due_before)))
    train_df = statements.where(
        greatest(statement_dt, due_dt) < start_of_day(predict_from)
    )
    labelled = train_df.withColumn("label", col("is_late").cast("double"))
    model = fit_regression(labelled, _MEASURES, LogisticRegression(regParam=1e-2))
    save_model(spark, model, MODEL, output_dir)
    scored = model.transform(
        statements.where(statement_dt >= start_of_day(predict_from))
    )
    return scored.select("statement_no", "member_no", "is_late", _late_probability())


def score_new_statements(
    spark: SparkSession,
    ledger_dir: str,
    model_dir: str,
    dated_from: date = defaults.STATEMENT_DATE,
) -> DataFrame:
    """Score statements dated on or after `dated_from` with a saved model."""
    features = _build_statement_features(Ledger.open(spark, ledger_dir))
    new_statements = features.where(col("statement_dt") >= start_of_day(dated_from))
    scored = load_model(spark, MODEL, model_dir).transform(new_statements)
    return scored.select("statement_no", "member_no", _late_probability())


def _late_probability() -> Column:
    return vector_to_array(col("probability"))[1].alias("late_probability")


def _build_statement_features(ledger: Ledger) -> DataFrame:
    """Build features and `is_late` for known members' dated statements with a positive amount."""
    billed = ledger.statements.where(
        (col("statement_amt") > 0) & isnotnull("statement_dt")
    )
    statements = materialize(
        with_payment_totals(billed, ledger.payments)
        .withColumn("is_late", col("paid_by_due") < col("statement_amt"))
        .withColumn("day", to_date("statement_dt"))
    )
    history = materialize(_build_daily_history(statements, ledger.payments))
    enriched = statements.join(history, ["member_no", "day"]).join(
        ledger.members, "member_no"
    )
    return enriched.select(
        "statement_no",
        "member_no",
        "statement_dt",
        "due_dt",
        "is_late",
        traits(tier=col("member_code"), region=col("region_no")).alias("traits"),
        signed_log(col("statement_amt")).alias("size"),
        *[signed_log(coalesce_zero(name)).alias(name) for name in _HISTORY],
    )


def _build_daily_history(statements: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each member's payment history as of the start of each of their billing days.

    Events take effect the next day, and a statement's outcome the day after it was due. This
    prevents data from the billing day or later from leaking into a score.
    """

    def to_events(df: DataFrame, day: Column, **metrics: Column) -> DataFrame:
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        return df.select("member_no", day.alias("day"), *metric_cols)

    billing_day = col("day")
    late = col("is_late").cast("int")
    outcome_day = greatest(billing_day, to_date("due_dt"))
    event_dfs = [
        to_events(statements, billing_day, is_billed=lit(True)),
        to_events(statements, billing_day + 1, unpaid=col("statement_amt")),
        to_events(payments, to_date("payment_dt") + 1, unpaid=-col("payment_amt")),
        to_events(
            statements.dropna(subset="due_dt"),
            outcome_day + 1,
            late=late,
            in_time=1 - late,
        ),
    ]
    cumulative_window = Window.partitionBy("member_no").orderBy("day")
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs)
        .dropna(subset=["member_no", "day"])
        .groupBy("member_no", "day")
        .agg(
            F.max("is_billed").alias("is_billed"),
            *[
                F.sum(F.sum(name)).over(cumulative_window).alias(name)
                for name in _HISTORY
            ],
        )
        .where("is_billed")
    )
