"""Document quality scoring with a support vector machine on naive Bayes features (NBSVM).

The features follow Wang and Manning, "Baselines and Bigrams" (2012), and the solver follows
Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chargebook.llm.corpus import in_fold, join_labels, read_documents, read_table
from chargebook.llm.hashing import (
    RaggedArray,
    bucket_indices,
    character_table,
    code_points,
    mix64,
    piecewise,
    hash_shingles,
    make_span_hasher,
)
from chargebook.llm.learning import (
    balanced_sample,
    count_features_by_class,
    sigmoid,
    distinct_features,
)
from chargebook.llm.workers import make_text_udf
from chargebook.sources.scratch import materialize

_BUCKET_BITS = 20
_SPACE, _WORD, _SYMBOL = range(3)
# A text on the SVM margin scores 0.05 or 0.95.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """Linear model over binary n-gram features, scaled by `ratios` and then L2-normalized."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        features = indicators(texts)
        vectors = ((row, _l2_normalize(self.ratios[row])) for row in features.split())
        margins = [self.weights[row] @ values + self.bias for row, values in vectors]
        return sigmoid(_SCORE_SLOPE * np.array(margins))


def indicators(texts: list[str]) -> RaggedArray:
    """Return the distinct hash buckets of each text's unigrams, bigrams and token shape n-grams.

    A token is a run of alphanumeric characters or of symbols. Its shape encodes whether it starts
    and ends in uppercase and whether it repeats the previous token, which generalizes to unseen
    words.
    """
    tokenized = _tokenize(texts)
    hashes, casings = tokenized.values.T
    tokens = RaggedArray(hashes, tokenized.bounds)
    is_repeat = hashes == np.roll(hashes, 1)
    is_repeat[tokens.bounds[:-1][tokens.sizes > 0]] = False
    word_shapes = mix64(np.where(is_repeat, casings + 4, casings))
    shapes = RaggedArray(np.where(casings > 0, word_shapes, hashes), tokens.bounds)

    ngrams = (
        tokens,
        hash_shingles(tokens, 2),
        hash_shingles(shapes, 3),
        hash_shingles(shapes, 6),
    )
    bucketed = (
        RaggedArray(bucket_indices(ngram.values, _BUCKET_BITS), ngram.bounds)
        for ngram in ngrams
    )
    return distinct_features(*bucketed, bits=_BUCKET_BITS)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency in class 1 to that in class 0.

    Both classes use the same additive smoothing, so a feature absent from both gets 0.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + 1 / totals.min()
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def fit_hinge_loss(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    dimensions: int,
    cost: float,
    max_epochs: int = 30,
    tolerance: float = 0.02,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to sparse (indices, values) vectors by dual coordinate descent.

    The objective is half their squared L2 norm plus `cost` times the total hinge loss.
    """
    weights = np.zeros(dimensions)
    bias = 0.0
    duals = np.zeros(len(vectors))
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(vectors)):
            indices, values = vectors[i]
            gradient = signs[i] * (weights.take(indices) @ values + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[indices] += step * signs[i] * values
                bias += step * signs[i]
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
        if max_violation < tolerance:
            break
    return weights, float(bias)


def train_quality_model(
    examples: DataFrame, max_rows: int = 6000, max_bytes: int = 2**24, cost: float = 4.0
) -> QualityModel:
    """Train a model on rows with `text` and `label` (1 for high quality, 0 for low).

    Log-count ratios are computed from all examples. The weights are fitted on a sample of at most
    `max_rows` texts and `max_bytes` of text. With no examples, every text scores 0.5.
    """
    examples = materialize(
        examples.select("text", "label").where(col("label").isin(0, 1))
    )
    counts = count_features_by_class(examples, indicators, 2, _BUCKET_BITS)
    rows, labels = balanced_sample(examples, indicators, max_rows, max_bytes)

    # Use leave-one-out ratios; otherwise a sampled text's rare n-grams would leak its label.
    loo_ratios = [
        log_count_ratios(np.maximum(counts - one_hot[:, None], 0))
        for one_hot in np.eye(2)
    ]
    vectors = [
        (row, _l2_normalize(loo_ratios[label][row])) for row, label in zip(rows, labels)
    ]
    weights, bias = fit_hinge_loss(vectors, 2.0 * labels - 1, 2**_BUCKET_BITS, cost)
    return QualityModel(log_count_ratios(counts), weights.astype(np.float32), bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1] and `predicted` (1 if the score is >= 0.5).

    The score depends only on the text. Null or empty text is scored by the bias alone. Null and
    duplicate ids are passed through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession, lambda t: pa.array(broadcast_model.value.score(t)), "double"
    )
    scored = docs.select("doc_id", score_udf("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the `held_out` third."""
    docs = read_documents(spark, corpus_dir)
    held_out = in_fold(1, 3)
    labels = read_table(spark, corpus_dir, "labels").where(~held_out)
    scores = score_quality(
        docs, train_quality_model(join_labels(docs, labels, "quality"))
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


@piecewise
def _tokenize(texts: list[str]) -> RaggedArray:
    """Return each token's hash and casing code: 1 to 4 for words, 0 for symbols."""
    characters = code_points(texts)
    classes = _character_classes().take(characters.values)
    edges = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    starts = edges[classes[edges] != _SPACE]
    ends = edges[classes[edges - 1] != _SPACE]
    is_upper = character_table(np.strings.isupper)
    case_bits = (
        2 * is_upper[characters.values[starts]] + is_upper[characters.values[ends - 1]]
    )
    casings = np.where(classes[starts] == _WORD, 1 + case_bits, 0).astype(np.uint64)
    hashes = make_span_hasher(characters.values)(starts, ends)
    return characters.at(starts, np.column_stack([hashes, casings]))


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / (np.sqrt(values @ values) or 1)


@cache
def _character_classes() -> np.ndarray:
    conditions = [
        character_table(np.strings.isspace),
        character_table(np.strings.isalnum),
    ]
    return np.select(conditions, [_SPACE, _WORD], _SYMBOL).astype(np.uint8)
