"""Byte-level BPE encoding and decoding with a rank file in `tiktoken` format.

`pre_tokens` splits text with a regex, and `rank_queue` merges the bytes of each pre-token. Encoding
and decoding are column functions and need no shuffle. Each task holds the vocabulary and a few MiB
of text, and merges each distinct pre-token in that chunk only once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    make_valid_utf8,
    sha2,
    size,
)

from chargebook.llm.corpus import read_documents
from chargebook.llm.hashing import RaggedArray
from chargebook.llm.pre_tokens import (
    DEFAULT_PATTERN,
    ClassSplitter,
    PatternSplitter,
    make_splitter,
)
from chargebook.llm.rank_queue import MergeTable
from chargebook.llm.workers import iter_chunk_slices, prepare_workers

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Text chunk size in bytes. All pre-tokens in a chunk share one merge queue.
_QUEUE_BYTES = 2**23


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id (null for unused ids), merge table and pre-tokenizer."""

    spellings: pa.Array
    merges: MergeTable
    splitter: ClassSplitter | PatternSplitter

    @staticmethod
    def of(ranks: Mapping[bytes, int], pattern: str = DEFAULT_PATTERN) -> Vocabulary:
        merges = MergeTable.of(ranks)
        splitter = make_splitter(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        if len(id_to_token) < len(ranks):
            raise ValueError("Two tokens have the same rank")
        token_bytes = pa.array(
            map(id_to_token.get, range(merges.rank_count)), pa.large_binary()
        )
        return Vocabulary(token_bytes, merges, splitter)

    @staticmethod
    def read(
        path: str | Path | None = None, pattern: str = DEFAULT_PATTERN
    ) -> Vocabulary:
        """Load a file with one Base64 token and rank per line, by default from `$TOKENIZER_DIR`."""
        fields = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
            .read_bytes()
            .split()
        )
        tokens = map(base64.b64decode, fields[::2])
        ranks = map(int, fields[1::2])
        return Vocabulary.of(dict(zip(tokens, ranks, strict=True)), pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        parts = [
            self._encode(texts[chunk])
            for chunk in iter_chunk_slices(texts, _QUEUE_BYTES)
        ]
        return pa.chunked_array(parts, pa.list_(pa.int32())).combine_chunks()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
        )
        tokens = self.spellings.take(pc.if_else(in_range, flat_ids, None))
        bounds = np.append(
            0, pc.list_value_length(ids).fill_null(0).to_numpy().cumsum()
        )
        token_lists = pa.LargeListArray.from_arrays(bounds, tokens, mask=ids.is_null())
        return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )

    def offsets(self, ids: pa.ListArray) -> pa.ListArray:
        is_invalid = self.decode(ids).is_null()
        valid_ids = pc.if_else(is_invalid, None, ids)
        sizes = pc.list_value_length(valid_ids).fill_null(0).to_numpy()
        bounds = np.append(0, sizes.cumsum())
        dict_encoded = valid_ids.flatten().dictionary_encode()
        tokens = _to_utf8_bytes(self.spellings.take(dict_encoded.dictionary))
        indices = dict_encoded.indices.to_numpy()
        is_continuation = tokens.values >> 6 == 0b10
        char_counts = np.diff(np.append(0, np.cumsum(~is_continuation))[tokens.bounds])
        char_offsets = np.append(0, char_counts[indices].cumsum())
        starts = char_offsets[:-1] - char_offsets[bounds[:-1]].repeat(sizes)
        starts = np.maximum(starts - is_continuation[tokens.bounds[:-1]][indices], 0)
        return pa.ListArray.from_arrays(
            bounds, starts.astype(np.int32), mask=is_invalid
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens = pa.concat_arrays(
            [self.splitter.split(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )
        dict_encoded = pre_tokens.flatten().dictionary_encode()
        # A pre-token already in the vocabulary uses that id, even if merging would give other ids.
        vocab_ids = pc.index_in(dict_encoded.dictionary, self.spellings)
        unmatched = dict_encoded.dictionary.filter(vocab_ids.is_null())
        merged = self.merges.merge(_to_utf8_bytes(unmatched))

        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        sizes = np.ones(len(in_vocab), np.int64)
        sizes[~in_vocab] = merged.sizes
        ids = np.repeat(vocab_ids.fill_null(0).to_numpy(), sizes)
        ids[np.repeat(~in_vocab, sizes)] = merged.values
        id_lists = pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), ids).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(pre_tokens.offsets), id_lists.values
        )


@dataclass(frozen=True)
class BytePairCodec:
    """BPE column functions backed by a broadcast vocabulary whose size is independent of the data."""

    vocabulary: Broadcast

    @staticmethod
    def of(spark: SparkSession, vocabulary: Vocabulary) -> BytePairCodec:
        prepare_workers(spark)
        return BytePairCodec(spark.sparkContext.broadcast(vocabulary))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null text yields an empty array.

        Special tokens are never emitted, and invalid UTF-8 is read as U+FFFD. The default pattern
        uses the same Unicode letter and number classes as `tiktoken`; other patterns use those of
        the `regex` package.
        """
        broadcast_vocab = self.vocabulary

        def encode(texts: pa.Array) -> pa.Array:
            return broadcast_vocab.value.encode(texts)

        return arrow_udf(encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A slice of a token sequence may not decode to valid UTF-8.

        The result is null if the array is null or contains a null or unknown id.
        """
        broadcast_vocab = self.vocabulary

        def decode(id_lists: pa.Array) -> pa.Array:
            return broadcast_vocab.value.decode(id_lists)

        # Without the cast, Spark would chain this UDF with `encode` and encode each text twice.
        ids_col = col(ids) if isinstance(ids, str) else ids
        return arrow_udf(decode, "binary")(ids_col.cast("array<long>"))

    def offsets(self, ids: Column | str) -> Column:
        """Return the zero-based offset of the code point containing each token's first byte.

        Use this to map text spans, such as personal data, to tokens. The result is null whenever
        `decode` returns null.
        """
        broadcast_vocab = self.vocabulary

        def offsets(id_lists: pa.Array) -> pa.Array:
            return broadcast_vocab.value.offsets(id_lists)

        ids_col = col(ids) if isinstance(ids, str) else ids
        return arrow_udf(offsets, "array<int>")(ids_col.cast("array<long>"))


def encode_documents(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row. Null and duplicate doc ids pass through."""
    return docs_df.select("doc_id", codec.encode("text").alias("token_ids"))


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return `doc_id` and decoded `text` for each row, replacing partial characters with U+FFFD."""
    text = make_valid_utf8(codec.decode("token_ids").cast("string"))
    return encoded_df.select("doc_id", text.alias("text"))


def byte_pair_round_trip(
    spark: SparkSession,
    corpus_dir: str,
    ranks: str | None = None,
    pattern: str = DEFAULT_PATTERN,
) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and decoded bytes.

    `ranks` is the path to a rank file on the driver, by default one in `$TOKENIZER_DIR`.
    """
    codec = BytePairCodec.of(spark, Vocabulary.read(ranks, pattern))
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_documents(read_documents(spark, corpus_dir), codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def _to_utf8_bytes(pre_tokens: pa.Array) -> RaggedArray:
    token_bytes = pre_tokens.to_numpy(zero_copy_only=False)
    return RaggedArray.of_sizes(
        np.frombuffer(b"".join(token_bytes), np.uint8), map(len, token_bytes)
    )
