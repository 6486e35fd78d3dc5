"""Personal data (PII) detection using weak supervision.

The labeling functions in `span_labelers` vote on every candidate span in the corpus. Their per-kind
reliabilities are estimated from all the votes and used to convert a span's votes to a probability.
A classifier makes the final prediction. It uses that probability as its prior, so kinds that are
rare in the corpus fall back to the votes. It learns from the span's characters and context words,
and is also trained on every span with its votes masked, so that it can accept spans on which all
labelers abstain.

Base spans (well-formed email addresses, IP addresses, card numbers and international phone numbers)
are always reported, regardless of the classifier's score.
"""

import zlib
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    count,
    inline,
    lower,
    pmod,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from chargebook.llm.corpus import read_documents, read_table
from chargebook.llm.learning import sigmoid
from chargebook.llm.span_labelers import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    Candidate,
    WordLists,
    candidates,
)
from chargebook.llm.weak_labels import estimate_reliabilities, fit_soft_labels
from chargebook.llm.workers import make_text_udf
from chargebook.sources import files
from chargebook.sources.scratch import materialize

_PRIOR_RELIABILITIES = (0.9, 0.75, 0.8)
_NUM_BUCKETS = 2**18
_NUM_FEATURES = 7
# Each (kind, votes) stratum has a dedicated weight. The other features are hashed.
_VOTE_COMBINATIONS = list(product((-1, 0, 1), repeat=len(LABELERS)))
_STRATA = {
    stratum: idx for idx, stratum in enumerate(product(KINDS, _VOTE_COMBINATIONS))
}
# Spans without votes are treated as unlikely, but down-weighted as there is no negative evidence.
_UNVOTED_LOG_ODDS, _UNVOTED_WEIGHT = -3.0, 0.5
_SHAPE_PATTERNS = [
    (regex.compile(pattern), symbol)
    for pattern, symbol in [(r"\pL+", "a"), (r"[0-9]+", "9")]
]
_SPAN_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int64",
        "end": "int64",
        "is_base": "bool",
        "score": "double",
    }
)
_EXAMPLE_TYPE = pa.struct(
    {"kind": pa.string()}
    | dict.fromkeys(["votes", "features", "blind"], pa.list_(pa.int32()))
)


@dataclass(frozen=True)
class SpanModel:
    """A span classifier with per-kind labeler reliabilities, fixed-size weights and extra words."""

    reliabilities: dict[str, float]
    weights: np.ndarray
    threshold: float
    word_lists: WordLists = field(default_factory=dict)

    def spans(self, text: str) -> list[tuple[str, int, int, bool, float]]:
        """Return all base spans, plus accepted spans overlapping no base or higher-scoring span."""
        scored = [
            (span, self._score(span)) for span in candidates(text, self.word_lists)
        ]
        covered, selected = bytearray(len(text)), []
        for span, score in sorted(
            scored, key=lambda pair: (not pair[0].is_base, -pair[1])
        ):
            if (
                span.is_base
                or score >= self.threshold
                and not any(covered[span.start : span.end])
            ):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                selected.append((span.kind, span.start, span.end, span.is_base, score))
        return sorted(selected, key=lambda span: (KINDS.index(span[0]), span[1]))

    def redact(self, text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end, *_ in sorted(self.spans(text), key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _score(self, span: Candidate) -> float:
        return float(sigmoid(self.weights.take(_extract_features(span)).sum()))


def train_span_model(
    docs: DataFrame,
    max_spans: int = 50_000,
    threshold: float = 0.6,
    gazetteer: DataFrame | None = None,
    max_words: int = 1_000_000,
) -> SpanModel:
    """Train a span model on the unlabeled texts in `docs`.

    Reliabilities are estimated from the votes on all spans. The classifier is fitted on a
    stratified sample of at most `max_spans` distinct spans, roughly balanced across (kind, votes)
    strata. If there are no spans to train on, predictions depend only on the votes.

    Each `gazetteer` row has a `kind` and a `word` that indicates it, such as a surname. The entries
    are broadcast with the model, so more than `max_words` of them raises a ValueError.
    """
    word_lists = {} if gazetteer is None else _collect_word_lists(gazetteer, max_words)
    broadcast_word_lists = docs.sparkSession.sparkContext.broadcast(word_lists)
    strata_cols = ["kind", "votes"]
    example_type = from_arrow_type(pa.list_(_EXAMPLE_TYPE))
    examples_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _extract_examples(texts, broadcast_word_lists.value),
        example_type,
    )
    spans_df = docs.select(inline(examples_udf("text")))
    distinct_df = materialize(spans_df.groupBy(spans_df.columns).count())
    # There are at most 27 vote combinations per kind.
    strata_df = materialize(
        distinct_df.groupBy(strata_cols).agg(
            F.sum("count").alias("spans"), count("*").alias("distinct")
        )
    )
    strata_counts = strata_df.toArrow()
    vote_patterns = _to_matrix(strata_counts["votes"], len(LABELERS))
    counts = strata_counts["spans"].to_numpy()
    counts_by_kind = (
        counts * (_kind_indices(strata_counts) == kind_idx)
        for kind_idx in range(len(KINDS))
    )
    reliabilities = np.array(
        [
            estimate_reliabilities(vote_patterns, kind_counts, _PRIOR_RELIABILITIES)
            for kind_counts in counts_by_kind
        ]
    )

    sample_key = pmod(xxhash64("features"), col("distinct"))
    sampled_df = distinct_df.join(broadcast(strata_df), strata_cols).where(
        sample_key * len(strata_counts) < max_spans
    )
    sample = sampled_df.orderBy(sample_key, "features").limit(max_spans).toArrow()
    names = (f"{kind} {labeler}" for kind in KINDS for labeler in LABELERS)
    reliability_by_name = dict(zip(names, reliabilities.ravel().tolist()))
    return SpanModel(
        reliability_by_name, _fit_weights(sample, reliabilities), threshold, word_lists
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and the detected `spans` for each row, with spans sorted by kind and start.

    Each span has a `kind`, a `start` and exclusive `end` in code points, an `is_base` flag and the
    classifier's `score`. Only base spans of different kinds can overlap. When two non-base spans
    overlap, the higher-scoring one is kept, with ties broken by kind order. Null or empty texts
    have no spans. Null and duplicate ids are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def detect_spans(texts: list[str]) -> pa.Array:
        return pa.array(
            [broadcast_model.value.spans(text) for text in texts], pa.list_(_SPAN_TYPE)
        )

    detect_udf = make_text_udf(
        docs.sparkSession, detect_spans, from_arrow_type(pa.list_(_SPAN_TYPE))
    )
    return docs.select("doc_id", detect_udf("text").alias("spans"))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each detected span in `text` with a placeholder such as [EMAIL], preserving nulls."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def redact_texts(texts: list[str]) -> pa.Array:
        return pa.array(
            [broadcast_model.value.redact(text) for text in texts], pa.string()
        )

    redact_udf = make_text_udf(docs.sparkSession, redact_texts, "string")
    return docs.withColumn("text", when(col("text").isNotNull(), redact_udf("text")))


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's base span counts by kind, base span hash, and all spans as a string.

    If the corpus has a `gazetteer` table, its words are added to the built-in lists.
    """
    docs = read_documents(spark, corpus_dir)
    gazetteer = None
    if files.exists(spark, f"{corpus_dir}/gazetteer.parquet"):
        gazetteer = read_table(spark, corpus_dir, "gazetteer")
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(docs, train_span_model(docs, gazetteer=gazetteer)).select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def _collect_word_lists(gazetteer: DataFrame, max_words: int) -> WordLists:
    entries = (
        gazetteer.select("kind", lower("word")).dropna().distinct().take(max_words + 1)
    )
    if len(entries) > max_words:
        raise ValueError(f"The gazetteer has over {max_words} words")
    if unknown := {kind for kind, _ in entries}.difference(KINDS):
        raise ValueError(f"{min(unknown)} is none of the kinds {', '.join(KINDS)}")
    return {
        kind: sorted(word for word_kind, word in entries if word_kind == kind)
        for kind in KINDS
    }


def _fit_weights(sample: pa.Table, reliabilities: np.ndarray) -> np.ndarray:
    prior = np.zeros(_NUM_BUCKETS)
    log_odds = np.log(reliabilities / (1 - reliabilities))
    for (kind, votes), idx in _STRATA.items():
        prior[idx] = (
            log_odds[KINDS.index(kind)] @ votes if any(votes) else _UNVOTED_LOG_ODDS
        )
    features, masked_features = (
        _to_matrix(sample[name], _NUM_FEATURES) for name in ("features", "blind")
    )
    targets = sigmoid(prior[features[:, 0]])
    has_votes = features[:, 0] != masked_features[:, 0]

    # Reweight each kind's masked examples to match the corpus distribution instead of the sample's.
    _, strata, sample_counts = np.unique(
        features[:, 0], return_inverse=True, return_counts=True
    )
    sample_weights = (
        sample["spans"].to_numpy()
        / sample_counts[strata]
        * np.where(has_votes, 1, _UNVOTED_WEIGHT)
    )
    kinds = _kind_indices(sample)
    sample_weights *= (
        np.bincount(kinds)[kinds] / np.bincount(kinds, sample_weights)[kinds]
    )
    unmasked_examples = (
        features[has_votes],
        targets[has_votes],
        np.ones(has_votes.sum()),
    )
    masked_targets = np.minimum(
        targets, np.where(targets > 0.5, 1, sigmoid(_UNVOTED_LOG_ODDS))
    )
    return fit_soft_labels(
        *map(
            np.concatenate,
            zip(unmasked_examples, (masked_features, masked_targets, sample_weights)),
        ),
        prior,
    )


def _extract_examples(texts: list[str], word_lists: WordLists) -> pa.Array:
    def build_example(span: Candidate) -> tuple:
        features = _extract_features(span)
        masked_features = (
            _extract_features(span._replace(votes=(0, 0, 0)))
            if any(span.votes)
            else features
        )
        return span.kind, span.votes, features, masked_features

    examples = [[*map(build_example, candidates(text, word_lists))] for text in texts]
    return pa.array(examples, pa.list_(_EXAMPLE_TYPE))


def _extract_features(span: Candidate) -> list[int]:
    """Return a span's feature indices.

    These cover its (kind, votes) stratum, the stratum crossed with its word shape, and five affix
    and context features shared by all kinds.
    """
    shape = span.value
    for pattern, symbol in _SHAPE_PATTERNS:
        shape = pattern.sub(symbol, shape)
    shared_features = (
        span.value[:4],
        span.value[-4:],
        span.before[-2:-1],
        span.before[-1:],
        span.after[:1],
    )
    features = enumerate([(span.kind, span.votes, shape), *shared_features])
    hashes = (zlib.crc32(f"{idx} {feature}".encode()) for idx, feature in features)
    buckets = (len(_STRATA) + h % (_NUM_BUCKETS - len(_STRATA)) for h in hashes)
    return [_STRATA[span.kind, span.votes], *buckets]


def _kind_indices(table: pa.Table) -> np.ndarray:
    return np.array([*map(KINDS.index, table["kind"].to_pylist())], np.int64)


def _to_matrix(list_column: pa.ChunkedArray, width: int) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy().reshape(-1, width)
