"""Fit, save and load regression models."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, explode, lit

from chargebook.sources.ledger import Draft, Ledger


def traits(**features: Column) -> Column:
    """Encode categorical features as an array of 'name=value'. Null is a separate category."""
    return array(
        *[concat_ws("=", lit(name), value) for name, value in features.items()]
    )


def fit_regression(
    train_df: DataFrame, numeric_cols: Sequence[str], estimator: Predictor
) -> PipelineModel:
    """Regress `label` on the `traits` column and `numeric_cols`, weighted by `weight` if present.

    Every categorical value gets a coefficient, however rare. Each iteration is a distributed pass
    over `train_df`, so it should be materialized. Two dummy rows with opposite labels and
    negligible weight are added so that fitting succeeds on a ledger with no history.
    """
    dummy_df = train_df.sparkSession.range(0, 2, numPartitions=1).select(
        array(lit("neutral")).alias("traits"),
        col("id").cast("double").alias("label"),
        lit(5e-4).alias("weight"),
        *[lit(0.0).alias(name) for name in numeric_cols],
    )
    if "weight" not in train_df.columns:
        train_df = train_df.withColumn("weight", lit(1.0))
    train_df = train_df.select(*dummy_df.columns).unionByName(dummy_df)
    vocab_size = train_df.select(explode("traits")).distinct().count()
    stages = [
        CountVectorizer(
            inputCol="traits", outputCol="has_traits", vocabSize=vocab_size
        ),
        VectorAssembler(inputCols=["has_traits", *numeric_cols], outputCol="features"),
        estimator.setWeightCol("weight"),
    ]
    return Pipeline(stages=stages).fit(train_df)


def save_model(
    spark: SparkSession, model: PipelineModel, name: str, output_dir: str | None
) -> None:
    """Publish a model under `name`. The previous version stays usable until publishing succeeds."""
    draft = Draft.of_folder(spark, output_dir)
    draft.notes[name] = f"{draft.folder}/models/{name}/{uuid4().hex}"
    model.save(draft.notes[name])
    draft.publish()


def load_model(spark: SparkSession, name: str, model_dir: str) -> PipelineModel:
    metadata = Ledger.open(spark, model_dir).notes
    if name not in metadata:
        raise FileNotFoundError(f"No {name} has been saved in {model_dir}")
    return PipelineModel.load(metadata[name])
