"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from chargebook.llm.corpus import in_fold, read_documents
from chargebook.llm.hashing import (
    RaggedArray,
    bucket_indices,
    character_table,
    code_points,
    piecewise,
)
from chargebook.llm.workers import (
    to_strings,
    iter_chunk_slices,
    prepare_workers,
    make_text_udf,
)

UNDETERMINED = "und"

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_MAX_LANGUAGES = 2**14


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes log priors and n-gram log probabilities for each language.

    The matrix of languages by `2 ** bits` buckets is sparse: `cells` holds the sorted flat indices
    of the observed entries and `log_probabilities` their values. A bucket seen in training
    (`is_known`), but only in other languages, defaults to the language's `log_unseen`.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_unseen: np.ndarray
    cells: np.ndarray
    log_probabilities: np.ndarray
    is_known: np.ndarray
    bits: int

    def predict(self, texts: list[str]) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            ngrams = character_grams(texts, bits=self.bits)
            log_likelihoods = np.column_stack(
                [ngrams.sums(row) for row in self._rows()]
            )
            has_letter = ngrams.sizes > 0
            log_joint = log_likelihoods[has_letter] + self.log_priors
            predictions[has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        columns = [pa.array(predictions, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _rows(self) -> Iterator[np.ndarray]:
        row_offsets = self.cells.searchsorted(
            np.arange(len(self.languages) + 1) << self.bits
        )
        for log_unseen, (start, end) in zip(self.log_unseen, pairwise(row_offsets)):
            # Ignore out-of-vocabulary n-grams, which would favor the language with the least text.
            row = self.is_known * log_unseen
            row[self.cells[start:end] & (len(row) - 1)] = self.log_probabilities[
                start:end
            ]
            yield row


@piecewise
def character_grams(texts: list[str], bits: int) -> RaggedArray:
    """Return the unigram, bigram and trigram hash buckets for each letter.

    The bigram includes the preceding character, and the trigram includes both adjacent characters.
    Text is lowercased, and non-letters are treated as spaces.
    """
    characters = code_points(map(str.lower, texts))
    is_letter = character_table(np.strings.isalpha).take(characters.values)
    codes = np.where(is_letter, characters.values, _SPACE).astype(np.uint64)
    letter_indices = np.flatnonzero(is_letter)
    ngrams = np.empty((len(letter_indices), 3), np.uint64)
    ngrams[:, 0] = codes[letter_indices]
    ngrams[:, 1] = ngrams[:, 0] | codes[letter_indices - 1] << _CODE_POINT_BITS
    ngrams[:, 2] = ngrams[:, 1] | codes[letter_indices + 1] << 2 * _CODE_POINT_BITS
    return RaggedArray(
        bucket_indices(ngrams.ravel(), bits),
        3 * np.searchsorted(letter_indices, characters.bounds),
    )


def train_language_model(
    docs: DataFrame, smoothing: float = 0.1, bits: int = 18, max_cells: int = 2**25
) -> LanguageModel:
    """Train on the n-gram counts of documents with a non-null `lang`. Rows are not deduplicated.

    Each language has `2 ** bits` buckets, regardless of the number of languages. The broadcast
    model takes 12 bytes per nonzero (language, bucket) cell, and training fails if there are more
    than `max_cells` of them.
    """
    labeled_df = docs.where(col("lang").isNotNull())
    lang_counts = (
        labeled_df.groupBy("lang").count().orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values, more than there are languages"
        )
    languages = [lang for lang, _ in lang_counts]
    doc_counts = np.array([count for _, count in lang_counts])
    label = array_position(lit(languages), col("lang")) - 1
    examples = labeled_df.select(label.alias("label"), "text")
    ngram_counts = (
        _count_ngrams(examples, bits).limit(max_cells + 1).toArrow().sort_by("cell")
    )
    if len(ngram_counts) > max_cells:
        raise ValueError(
            f"The model has over {max_cells} cells; raise max_cells or lower bits"
        )

    cells, counts = (column.to_numpy() for column in ngram_counts.columns)
    labels, buckets = np.divmod(cells, 2**bits)
    is_known = np.bincount(buckets, minlength=2**bits) > 0
    totals = np.bincount(labels, counts, len(languages)) + smoothing * max(
        is_known.sum(), 1
    )
    log_unseen = np.log(smoothing / totals).astype(np.float32)
    log_probabilities = np.log((counts + smoothing) / totals[labels]).astype(np.float32)
    log_priors = np.log(doc_counts / doc_counts.sum())
    matrix_fields = log_unseen, cells, log_probabilities, is_known, bits
    return LanguageModel(languages, log_priors, *matrix_fields)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and its probability `score` for each row, using only the text.

    Null texts and texts without letters get 'und' and 0, as do all texts if the model was trained
    on no documents. Ties are broken by language sort order. Null and duplicate ids are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_schema = "lang_pred string, score double"
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        result_schema,
    )
    return docs.select("doc_id", predict_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict every document's language, excluding the `held_out` third from training."""
    docs = read_documents(spark, corpus_dir)
    is_held_out = in_fold(1, 3)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _count_ngrams(examples: DataFrame, bits: int) -> DataFrame:
    """Count n-grams per (label, bucket) `cell`. Each task aggregates one language at a time."""

    def iter_labeled_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.Array]]:
        for batch in batches:
            labels, starts = np.unique(batch["label"].to_numpy(), return_index=True)
            for label, (start, end) in zip(labels, pairwise([*starts, len(batch)])):
                texts = batch["text"][start:end]
                yield from ((label, texts[chunk]) for chunk in iter_chunk_slices(texts))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, chunks in groupby(iter_labeled_chunks(batches), itemgetter(0)):
            counts = np.zeros(2**bits, np.int64)
            for _, texts in chunks:
                np.add.at(
                    counts, character_grams(to_strings(texts), bits=bits).values, 1
                )
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": buckets + (label << bits), "count": counts[buckets]}
            )

    prepare_workers(examples.sparkSession)
    partial_counts = examples.sortWithinPartitions("label").mapInArrow(
        count_partition, "cell long, count long"
    )
    return partial_counts.groupBy("cell").agg(F.sum("count").alias("count"))
