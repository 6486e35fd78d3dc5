"""Convert text to token ids using a `tokenizers` vocabulary file."""

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from chargebook.llm.workers import to_strings, iter_chunk_slices, prepare_workers

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Bound worker memory by limiting the text chunk size and the number of cached words.
_SPLIT_BYTES = 2**22
_REMEMBERED_WORDS = 750_000

_WORDS_PER_LINE = 100
_MARK = "\x01"
_CLOSING_PUNCTUATION = "([A-Za-zß-öø-ÿ])([.,;:!?]+)$"
_PROBE = "  It's\tone,  two?!\r\n3 4\x0b. .\x0cÉté. \u0301a 'll\n\n"


class Encoder:
    """Encodes full texts, ignoring the vocabulary file's truncation and padding settings.

    If the tokenizer drops whitespace and encodes words and punctuation separately, token ids are
    cached per word. The output is identical, and most words are cache hits.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([""], pa.large_string())
        self._word_ids = self._encode_directly(self._words)
        probe = pa.array([_PROBE])
        self._goes_by_word = self._encode_by_word(probe) == self._encode_directly(probe)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encode = self._encode_by_word if self._goes_by_word else self._encode_directly
        encoded_chunks = []
        for chunk in iter_chunk_slices(texts, _SPLIT_BYTES):
            encoded_chunks.append(encode(texts[chunk]))
            # Arrow's pool retains freed memory, and workers are reused across tasks.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(encoded_chunks)

    def _encode_directly(self, texts: pa.Array) -> pa.ListArray:
        def encode_batch(strings: list[str]) -> pa.ListArray:
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

        return pa.concat_arrays(
            [
                encode_batch(to_strings(texts[chunk]))
                for chunk in iter_chunk_slices(texts, 2**13)
            ]
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        dict_encoded = words.flatten().dictionary_encode()
        spaced = pc.replace_substring_regex(
            dict_encoded.dictionary, _CLOSING_PUNCTUATION, r"\1 \2"
        )
        parts = pc.split_pattern(spaced, " ")
        return _concat_token_ids(
            words,
            _concat_token_ids(parts, self._recall(parts.flatten())).take(
                dict_encoded.indices
            ),
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        # Frequent words tend to appear early, so keep the oldest entries when the cache is full.
        n_cached = min(len(self._words), _REMEMBERED_WORDS)
        dict_encoded = pa.concat_arrays(
            [self._words[:n_cached], words]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[n_cached:]
        new_ids = [self._encode_words(new_words)] if len(new_words) else []
        self._word_ids = pa.concat_arrays([self._word_ids[:n_cached], *new_ids])
        self._words = dict_encoded.dictionary
        return self._word_ids.take(dict_encoded.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in delimited lines for speed, then split the ids on the delimiter."""
        delimited = pc.binary_join_element_wise(words.cast(pa.string()), _MARK, " ")
        bounds = [*range(0, len(words), _WORDS_PER_LINE), len(words)]
        lines = pc.binary_join(pa.ListArray.from_arrays(bounds, delimited), " ")
        ids = self._encode_directly(lines).flatten().to_numpy()
        delimiter_ids = self._tokenizer.encode(_MARK, add_special_tokens=False).ids
        word_ends = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(word_ends) != len(words):
            return self._encode_directly(words)
        offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))


def token_ids(
    spark: SparkSession, text: Column | str, vocabulary: str | None = None
) -> Column:
    """Return the token ids of `text` without adding special tokens. Null text gives an empty array.

    `vocabulary` is a file path on the driver and defaults to a file in `$TOKENIZER_DIR`.
    """
    return _make_tokenizer_udf(spark, vocabulary, lambda ids: ids, "array<int>")(text)


def token_count(
    spark: SparkSession, text: Column | str, vocabulary: str | None = None
) -> Column:
    """Return the length of `token_ids` without transferring the ids from Python to the JVM."""
    return _make_tokenizer_udf(spark, vocabulary, pc.list_value_length, "int")(
        text
    ).cast("long")


def _make_tokenizer_udf(
    spark: SparkSession,
    vocabulary: str | None,
    finish: Callable[[pa.ListArray], pa.Array],
    result_type: str,
) -> Callable[[Column | str], Column]:
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    definition = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))
    prepare_workers(spark)

    def tokenize(texts: pa.Array) -> pa.Array:
        return finish(_get_encoder(definition.value).encode(texts))

    return arrow_udf(tokenize, result_type)


def _concat_token_ids(parts: pa.ListArray, ids_per_part: pa.ListArray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        ids_per_part.offsets.take(parts.offsets), ids_per_part.values
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)
