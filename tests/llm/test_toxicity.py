"""Tests for the toxicity classifier, using made-up words in place of real insults."""

import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from chargebook.llm import convolution
from chargebook.llm.convolution import (
    BUCKET_BITS,
    TextNetwork,
    fit_network,
    word_buckets,
)
from chargebook.llm.toxicity import (
    calibrate_thresholds,
    document_toxicity,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted_ids,
    generate_text,
)


def test_classifies_held_out_documents_in_every_language(spark, data_dir):
    corpus = data_dir / "sf0.1"
    languages = pd.read_parquet(
        corpus / "documents.parquet", columns=["doc_id", "lang"]
    )
    scores = document_toxicity(spark, corpus).toPandas().merge(languages, how="outer")
    assert list(scores.predicted) == list(scores.score >= 0.3)
    held_out = scores.merge(pd.read_parquet(corpus / "labels.parquet")).query(
        "held_out"
    )
    rates = held_out.groupby(["toxic", "lang"])[["predicted", "rejected"]].mean()
    assert (rates.loc[1] > 0.7).all(axis=None) and (rates.loc[0] < 0.05).all(axis=None)


def test_held_out_labels_and_languages_do_not_leak_into_scores(
    spark, data_dir, tmp_path
):
    corpus = data_dir / "sf0.001"
    labels = pd.read_parquet(corpus / "labels.parquet")
    is_held_out = labels.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2)
    labels.assign(toxic=(labels.toxic + is_held_out) % 2).to_parquet(
        tmp_path / "labels.parquet"
    )
    docs = pd.read_parquet(corpus / "documents.parquet")
    docs.assign(lang="xx", source="other").to_parquet(tmp_path / "documents.parquet")
    baseline, modified = (
        document_toxicity(spark, corpus_dir) for corpus_dir in (corpus, tmp_path)
    )
    assert collect_sorted_rows(modified, "doc_id", "score") == collect_sorted_rows(
        baseline, "doc_id", "score"
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial = TextNetwork.initial(np.zeros((2, 2**BUCKET_BITS)))
    filters = [bank.astype(float) for bank in initial.filters]
    embeddings = rng.normal(0, 0.3, initial.embeddings.shape)
    network = TextNetwork(
        embeddings, filters, initial.filter_biases, initial.weights, initial.bias
    )
    words = word_buckets([generate_text(1, 9), "", "two words", generate_text(2, 5)])
    labels = np.array([1, 0, 0, 1])

    def estimate_gradient(parameter, index):
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            parameter[index] += step
            losses.append(
                -np.log(abs(1 - labels - network.probabilities(words))).mean()
            )
        return pytest.approx((losses[0] - losses[1]) / 2e-6, abs=1e-6)

    dense_grads, used_buckets, embedding_grads = network.gradients(words, labels)
    for parameter, gradient in zip(network.dense_parameters, dense_grads):
        assert all(
            gradient[index] == estimate_gradient(parameter, index)
            for index in np.ndindex(parameter.shape)
        )
    assert all(
        row[3] == estimate_gradient(embeddings, (bucket, 3))
        for bucket, row in zip(used_buckets, embedding_grads)
    )


def test_wide_filters_learn_word_order():
    def make_text(i):
        phrase = "utter zorp" if i % 2 else "zorp utter"
        return f"{generate_text(i % 7, i % 5)} {phrase} {generate_text(i % 11, 3)}"

    network = TextNetwork.initial(np.full((2, 2**BUCKET_BITS), 2))
    words = word_buckets([make_text(i) for i in range(200)]).split()
    fit_network(network, words, np.arange(200) % 2, steps=400)
    scores = network.score([make_text(i) for i in range(200, 240)])
    assert scores[::2].max() < 0.3 < scores[1::2].min()


def test_calibration_adjusts_thresholds_only_with_sufficient_evidence(spark):
    rows = [("jumpy", 0, 0.51), ("jumpy", 1, 0.9), (None, 1, 0.13), (None, 0, 0.01)] * 9
    rows += [("clear", 0, 0.0), ("clear", 1, 1.0), ("rare", 0, 0.7)]
    scored = spark.createDataFrame(rows, "lang string, label int, score double")
    thresholds = dict(collect_sorted_rows(calibrate_thresholds(scored)))
    assert thresholds == {"jumpy": 0.52, None: 0.12, "clear": 0.3, "rare": 0.3}


def test_retains_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, no_docs):
    training_rows = [
        (n, generate_text(n, 40) + " zorpish" * (n % 4 == 0), "en") for n in range(400)
    ]
    label = (col("doc_id") % 4 == 0).cast("int")
    model = train_toxicity_model(
        documents(spark, training_rows).withColumn("label", label)
    )
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (20, generate_text(999, 50_000) + " ZORPISH!", "unseen")],
    )
    scores = score_toxicity(docs, model).where(
        "score BETWEEN 0 AND 1 AND threshold IS NOT NULL"
    )
    assert collect_sorted_ids(scores.where("NOT rejected")) == collect_sorted_ids(
        EDGE_CASE_ROWS
    )

    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns and collect_sorted_ids(
        filtered
    ) == collect_sorted_ids(EDGE_CASE_ROWS)
    assert get_physical_plan(filtered).count(") ArrowEvalPython") == 1
    assert drop_toxic(no_docs, model).isEmpty()
    untrained = train_toxicity_model(no_docs.withColumn("label", label))
    assert drop_toxic(docs, untrained).count() == docs.count()


@pytest.mark.parametrize("windows", [1, 2, 7, 64])
def test_chunked_pooling_matches_single_pass(monkeypatch, windows):
    counts = np.random.default_rng(0).integers(9, size=(2, 2**convolution.BUCKET_BITS))
    network = TextNetwork.initial(counts)
    texts = [
        "",
        generate_text(1, 300),
        "one",
        "",
        *(generate_text(n, n) for n in range(2, 12)),
        "",
    ]
    single_pass_scores = network.score(texts)
    monkeypatch.setattr(convolution, "_WINDOWS_PER_PASS", windows)
    np.testing.assert_allclose(network.score(texts), single_pass_scores, rtol=1e-6)


def make_random_network():
    return TextNetwork.initial(
        np.random.default_rng(0).integers(9, size=(2, 2**BUCKET_BITS))
    )


def test_scores_match_naive_forward_pass():
    network = make_random_network()
    texts = ["", "one", "two words", generate_text(1, 40)]
    network.embeddings[1:] += np.random.default_rng(1).normal(
        0, 0.3, network.embeddings[1:].shape
    )
    filters = [bank[:, i] for bank in network.filters for i in range(bank.shape[1])]
    for text, score in zip(texts, network.score(texts)):
        words = [
            network.embeddings[row].sum(axis=0) for row in word_buckets([text]).values
        ]
        logit = network.bias[0]
        for kernel, bias, weight in zip(
            filters, network.filter_biases, network.weights
        ):
            windows = (
                zip(kernel, words[start:]) for start in range(max(len(words), 1))
            )
            max_activation = max(
                sum(tap @ word for tap, word in window) for window in windows
            )
            logit += weight * max(max_activation + bias, 0)
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), rel=1e-5)


def test_chunked_weighted_gradients_match_duplicated_samples(monkeypatch):
    network = make_random_network()
    texts = [generate_text(1, 300), "", generate_text(2, 9)]
    labels = np.array([1, 0, 0])
    duplicated_grads = network.gradients(
        word_buckets([*texts, texts[0]]), np.append(labels, 1)
    )
    monkeypatch.setattr(convolution, "_WINDOWS_PER_PASS", 7)
    weighted_grads = network.gradients(word_buckets(texts), labels, np.array([2, 1, 1]))
    for expected, actual in zip(
        [*duplicated_grads[0], *duplicated_grads[1:]],
        [*weighted_grads[0], *weighted_grads[1:]],
    ):
        np.testing.assert_allclose(expected, actual, atol=1e-7)


def test_training_on_long_texts_uses_bounded_memory():
    network = make_random_network()
    texts = word_buckets([generate_text(n, 143_000) for n in range(8)]).split()
    tracemalloc.start()
    fit_network(network, texts, np.arange(8) % 2, steps=2)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 100 * 2**20


def test_uses_default_threshold_when_lang_column_is_missing(spark):
    docs = documents(spark, [(n, generate_text(n, 9)) for n in range(40)]).drop("lang")
    model = train_toxicity_model(docs.withColumn("label", col("doc_id") % 2), steps=5)
    assert set(collect_sorted_rows(score_toxicity(docs, model), "threshold")) == {
        (0.3,)
    }
