import math
import random
import zlib
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql.functions import col

from chargebook.llm.language import (
    document_languages,
    identify_languages,
    train_language_model,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, collect_sorted_ids


def test_predicts_language_of_held_out_documents(spark, corpus):
    predictions = document_languages(spark, corpus).toPandas()
    docs = predictions.merge(
        pd.read_parquet(f"{corpus}/documents.parquet"), how="outer"
    )
    assert list(docs.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in docs.doc_id
    ]
    assert (docs.lang_pred == docs.lang)[docs.held_out].mean() > 0.98
    assert docs.score.between(0.25, 1).all()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, "abc", "held" if zlib.crc32(b"%d" % n) % 3 == 1 else "seen")
        for n in range(30)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert set(
        collect_sorted_rows(document_languages(spark, tmp_path), "lang_pred", "score")
    ) == {("seen", 1)}


def test_score_matches_naive_bayes_posterior(spark):
    def get_ngrams(word):
        padded = f" {word} "
        offsets = [(0, 1), (-1, 1), (-1, 2)]
        return [
            padded[i + a : i + b] for i in range(1, len(word) + 1) for a, b in offsets
        ]

    train_rows = [(1, "abba", "x"), (2, "aab", "x"), (3, "bbc", "y")]
    counts = {
        "x": Counter(get_ngrams("abba") + get_ngrams("aab")),
        "y": Counter(get_ngrams("bbc")),
    }
    vocab = counts["x"] | counts["y"]
    features = [ngram for ngram in get_ngrams("bbq") if ngram in vocab]
    x, y = (
        prior
        * math.prod(
            (c[ngram] + 0.1) / (c.total() + 0.1 * len(vocab)) for ngram in features
        )
        for prior, c in zip((2 / 3, 1 / 3), counts.values())
    )
    predicted = (
        train_language_model(documents(spark, train_rows)).predict(["BBQ!"])[0].as_py()
    )
    assert predicted == {
        "lang_pred": "y",
        "score": pytest.approx(y / (x + y), rel=1e-5),
    }


def test_predict_breaks_ties_alphabetically_and_scores_full_text(spark):
    model = train_language_model(documents(spark, [(1, "bbb", "y"), (2, "aaa", "x")]))
    tie_pred, long_pred = model.predict(
        ["q", "aaa " * 50_000 + "bbb " * 60_000]
    ).to_pylist()
    assert (tie_pred["lang_pred"], tie_pred["score"], long_pred["lang_pred"]) == (
        "x",
        0.5,
        "y",
    )


def test_edge_case_rows(odd_docs, no_docs):
    model = train_language_model(odd_docs)
    result_df = identify_languages(odd_docs, model)
    assert collect_sorted_ids(
        result_df.where(col("score").between(0, 1))
    ) == collect_sorted_ids(EDGE_CASE_ROWS)
    assert collect_sorted_ids(result_df.where("lang_pred = 'und'")) == [
        1,
        2,
        3,
        4,
        None,
    ]
    assert identify_languages(no_docs, model).isEmpty()
    untrained_df = identify_languages(odd_docs, train_language_model(no_docs))
    assert set(collect_sorted_rows(untrained_df, "lang_pred", "score")) == {("und", 0)}


def test_predictions_match_reference_naive_bayes_for_many_languages(spark, tmp_path):
    def get_ngrams(text):
        padded = f" {text} "
        positions = [i for i, character in enumerate(padded) if character != " "]
        return [
            padded[i + a : i + b]
            for i in positions
            for a, b in [(0, 1), (-1, 1), (-1, 2)]
        ]

    rng = random.Random(0)
    rows = [
        (n, "a" + "".join(rng.choices("abc ", k=30)), f"l{n % 300}") for n in range(900)
    ]
    train_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 3 != 1]
    doc_counts = Counter(lang for *_, lang in train_rows)
    ngram_counts = defaultdict(Counter)
    for _, text, lang in train_rows:
        ngram_counts[lang].update(get_ngrams(text))
    vocab = set().union(*ngram_counts.values())
    totals = {
        lang: counts.total() + 0.1 * len(vocab) for lang, counts in ngram_counts.items()
    }

    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_rows(
        document_languages(spark, tmp_path), "doc_id", "lang_pred", "score"
    )
    for (_, text, _), (_, predicted, score) in zip(rows, actual, strict=True):
        features = [ngram for ngram in get_ngrams(text) if ngram in vocab]
        joint = {
            lang: doc_counts[lang]
            * math.prod((counts[ngram] + 0.1) / totals[lang] for ngram in features)
            for lang, counts in ngram_counts.items()
        }
        assert predicted == max(joint, key=joint.get)
        assert score == pytest.approx(joint[predicted] / sum(joint.values()), rel=1e-3)


def test_model_exceeding_max_cells_raises_instead_of_truncating(odd_docs):
    with pytest.raises(ValueError, match="max_cells"):
        train_language_model(odd_docs, max_cells=10)
