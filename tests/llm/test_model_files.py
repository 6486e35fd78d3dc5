"""Tests for saving and loading models. Weights are random and contact details are fictitious."""

import numpy as np
import pytest

from chargebook.llm.convolution import BUCKET_BITS, TextNetwork
from chargebook.llm.language import LanguageModel
from chargebook.llm.model_files import load_model, save_model
from chargebook.llm.personal_data import SpanModel
from chargebook.llm.quality import QualityModel
from chargebook.llm.toxicity import ToxicityModel, score_toxicity
from chargebook.llm.whitening import fit_whitening, whiten
from tests.compare import collect_sorted_rows
from tests.llm.corpora import generate_text

TEXTS = ["", generate_text(1, 50), "write to ann@example.com or call 555-010-4477"]


def weights(*shape):
    return np.random.default_rng(0).integers(1, 9, shape).astype(np.float32) / 64


def make_language_model(*languages):
    indices = np.arange(0, 256 * len(languages), 3)
    matrix_args = (
        weights(len(languages)),
        indices,
        weights(len(indices)),
        weights(256) > 0.05,
        8,
    )
    return LanguageModel(list(languages), weights(len(languages)), *matrix_args)


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (make_language_model("dé", ""), lambda m: m.predict(TEXTS)),
        (make_language_model(), lambda m: m.predict(TEXTS)),
        (
            QualityModel(weights(2**20), weights(2**20), -0.5),
            lambda m: list(m.score(TEXTS)),
        ),
        (SpanModel({"regex": 0.9}, weights(2**18), 0.6), lambda m: m.spans(TEXTS[2])),
    ],
    ids=["language", "untrained", "quality", "spans"],
)
def test_model_round_trip_preserves_predictions(spark, output, model, outcome):
    save_model(spark, model, output)
    assert outcome(load_model(spark, output)) == outcome(model)
    with pytest.raises(FileExistsError):
        save_model(spark, model, output)


def test_toxicity_model_round_trip_preserves_thresholds(spark, odd_docs, output):
    network = spark.sparkContext.broadcast(
        TextNetwork.initial(64 * weights(2, 2**BUCKET_BITS))
    )
    thresholds = spark.sql("VALUES ('de', 0.02d), (NULL, 0.9d) AS t(lang, threshold)")
    model = ToxicityModel(network, thresholds)
    save_model(spark, model, output)
    loaded = load_model(spark, output)
    assert collect_sorted_rows(score_toxicity(odd_docs, loaded)) == collect_sorted_rows(
        score_toxicity(odd_docs, model)
    )


def test_whitening_model_round_trip_preserves_projections(spark, output):
    vectors = spark.range(40).selectExpr(
        "id", "array(id % 3, id * id, id % 7 - id) AS embedding"
    )
    model = fit_whitening(vectors.where("id < 30"), components=2)
    save_model(spark, model, output)
    projected = collect_sorted_rows(whiten(vectors, load_model(spark, output)))
    assert len(projected) == 40 and projected == collect_sorted_rows(
        whiten(vectors, model)
    )
