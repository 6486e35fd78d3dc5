"""Toxicity scoring with a convolutional text classifier and per-language thresholds.

The score depends only on the text. A document's `lang` just selects the rejection threshold,
because the classifier's confidence varies by language.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, min_by, pmod, struct

from chargebook.llm.convolution import (
    BUCKET_BITS,
    TextNetwork,
    buckets_present,
    fit_network,
    word_buckets,
)
from chargebook.llm.corpus import in_fold, join_labels, read_documents, read_table
from chargebook.llm.learning import balanced_sample, count_features_by_class
from chargebook.llm.workers import make_text_udf
from chargebook.sources.scratch import materialize, materialize_lookup

DEFAULT_THRESHOLD = 0.3

# One in this many texts is held out from training for threshold calibration.
_CALIBRATION_PARTS = 8
_THRESHOLD_STEPS = 50
# Shifting a threshold by 0.2 must remove more than one error, to avoid overfitting a few examples.
_THRESHOLD_SHIFT_PENALTY = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size (16 MiB) broadcast network and a lookup table of `lang` and `threshold`."""

    network: Broadcast
    thresholds: DataFrame


def train_toxicity_model(
    examples: DataFrame, max_rows: int = 6000, max_bytes: int = 2**24, steps: int = 400
) -> ToxicityModel:
    """Train on rows with `text`, an optional `lang`, and a `label` (1 for toxic, 0 for clean).

    The network is initialized from word counts over the full training split, then trained for
    `steps` gradient steps on a sample capped at `max_rows` rows and `max_bytes` of text. Thresholds
    are fitted on the full calibration split. With no examples, the model flags nothing as toxic.
    """
    lang = (
        "lang" if "lang" in examples.columns else lit(None).cast("string").alias("lang")
    )
    examples = materialize(
        examples.select("text", lang, "label").where(col("label").isin(0, 1))
    )
    is_calibration = pmod(F.hash("text"), lit(_CALIBRATION_PARTS)) == 0
    training = examples.where(~is_calibration)
    network = TextNetwork.initial(
        count_features_by_class(training, buckets_present, 2, BUCKET_BITS)
    )
    texts, labels = balanced_sample(training, word_buckets, max_rows, max_bytes)
    if texts:
        fit_network(network, texts, labels, steps)
    broadcast_network = examples.sparkSession.sparkContext.broadcast(network)
    scored = examples.where(is_calibration).withColumn(
        "score", _score(examples, broadcast_network)
    )
    return ToxicityModel(
        broadcast_network, materialize_lookup(calibrate_thresholds(scored))
    )


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the `threshold` with the lowest penalized error count per `lang`, including null."""
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = (
        scored.select("lang", "label", score_bin)
        .groupBy("lang", "label", "step")
        .count()
    )
    candidates = histogram.withColumn(
        "cut", explode(lit(list(range(1, _THRESHOLD_STEPS))))
    )
    is_misclassified = (col("step") >= col("cut")) != (col("label") == 1)
    errors = candidates.groupBy(
        "lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(F.sum(is_misclassified.cast("long") * col("count")).alias("errors"))
    loss = col("errors") + _THRESHOLD_SHIFT_PENALTY * F.abs(
        col("threshold") - DEFAULT_THRESHOLD
    )
    best_threshold = min_by("threshold", struct(loss, "threshold"))
    return errors.groupBy("lang").agg(best_threshold.alias("threshold"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), the language's `threshold` and `rejected` for each row.

    Null text is scored as text with no words. The default threshold applies to languages with no
    examples and to input without a `lang` column. Scores at or above the threshold are rejected.
    Null and duplicate ids are passed through.
    """
    return _score_and_flag(docs, model, col("doc_id"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` rejects, preserving all columns."""
    scored = _score_and_flag(docs, model, struct("*").alias("document"))
    # With a plain negation, Spark infers a null check that scores every text a second time.
    return scored.where(col("rejected").eqNullSafe(False)).select("document.*")


def train_corpus_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a model on a corpus's `toxic` labels, excluding the 25% holdout split."""
    labels = read_table(spark, corpus_dir, "labels").where(~_is_holdout())
    return train_toxicity_model(
        join_labels(read_documents(spark, corpus_dir), labels, "toxic")
    )


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document. `predicted` uses the default threshold, `rejected` its language's."""
    model = train_corpus_toxicity_model(spark, corpus_dir)
    return score_toxicity(read_documents(spark, corpus_dir), model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def _is_holdout() -> Column:
    return in_fold(2, 4)


def _score(docs: DataFrame, network: Broadcast) -> Column:
    score_udf = make_text_udf(
        docs.sparkSession, lambda t: pa.array(network.value.score(t)), "double"
    )
    return score_udf("text")


def _score_and_flag(
    docs: DataFrame, model: ToxicityModel, passthrough_col: Column
) -> DataFrame:
    score = _score(docs, model.network).alias("score")
    if "lang" in docs.columns:
        thresholds = model.thresholds.withColumnRenamed("lang", "calibrated")
        join_condition = col("lang").eqNullSafe(col("calibrated"))
        joined = docs.select(passthrough_col, "lang", score).join(
            thresholds, join_condition, "left"
        )
        scored = joined.drop("lang", "calibrated").fillna(
            DEFAULT_THRESHOLD, "threshold"
        )
    else:
        scored = docs.select(
            passthrough_col, score, lit(DEFAULT_THRESHOLD).alias("threshold")
        )
    return scored.withColumn("rejected", col("score") >= col("threshold"))
