"""Pre-tokenization: splitting texts into the pre-tokens within which BPE merges are applied.

The default pattern's boundaries depend only on the character classes around each position, so it is
vectorized over the bytes of a whole batch of texts, without allocating a string per pre-token.
Other patterns fall back to the `regex` package.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from chargebook.llm.workers import to_strings

# The pattern used to train the default merge ranks, and the contraction suffixes it matches.
DEFAULT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_SURROGATES = range(0xD800, 0xE000)


def make_splitter(pattern: str) -> ClassSplitter | PatternSplitter:
    if pattern == DEFAULT_PATTERN:
        return ClassSplitter(_character_classes())
    compiled = regex.compile(pattern)
    if compiled.groups:
        raise ValueError(
            "Groups in the pattern must not capture; write them as (?:...)"
        )
    return PatternSplitter(compiled)


@dataclass(frozen=True)
class PatternSplitter:
    """A pre-tokenizer for any pattern, using the installed `regex` package's Unicode version."""

    pattern: regex.Pattern

    def split(self, texts: pa.Array) -> pa.ListArray:
        matches = [self.pattern.findall(text) for text in to_strings(texts)]
        return pa.array(matches, pa.list_(pa.large_binary()))


@dataclass(frozen=True)
class ClassSplitter:
    """A vectorized pre-tokenizer for the default pattern, using a character class lookup table."""

    classes: np.ndarray

    def split(self, texts: pa.Array) -> pa.ListArray:
        encoded = [text.encode() for text in to_strings(texts)]
        text_offsets = np.cumsum([0, *map(len, encoded)])
        # Pad the buffer so that lookahead from the last character stays in bounds.
        padded = np.frombuffer(b"".join([*encoded, bytes(4)]), np.uint8)
        token_offsets = np.flatnonzero(
            self._starts(padded, text_offsets)[: text_offsets[-1] + 1]
        )
        buffers = [None, pa.py_buffer(token_offsets), pa.py_buffer(padded)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(token_offsets) - 1, buffers
        )
        return pa.ListArray.from_arrays(
            token_offsets.searchsorted(text_offsets), pre_tokens
        )

    def _starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a pre-token."""
        classes = self._of_bytes(data)
        is_text_start = np.zeros(len(data), bool)
        is_text_start[text_offsets] = True
        is_token_start = is_text_start | np.append(True, classes[1:] != classes[:-1])

        # Split off the last whitespace before non-whitespace; a plain space joins the next token.
        is_space = classes == _SPACE
        last_space_indices = np.flatnonzero(
            is_space[:-1] & ~(is_space | is_text_start)[1:]
        )
        is_token_start[last_space_indices + 1] = data[last_space_indices] != ord(" ")
        while (
            is_continuation := _is_continuation_byte(data[last_space_indices])
        ).any():
            last_space_indices -= is_continuation
        is_token_start[last_space_indices] = True

        apostrophe_indices = np.flatnonzero(is_token_start & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophe_indices
            for offset, byte in enumerate(suffix, start=1):
                matches = matches[
                    (data[matches + offset] == byte) & ~is_text_start[matches + offset]
                ]
            is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_token_start

    def _of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Map each byte of valid UTF-8 to the class of the character it belongs to."""
        classes = self.classes.take(data)
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii_indices]
        char_indices = np.cumsum(~_is_continuation_byte(non_ascii_bytes)) - 1
        classes[non_ascii_indices] = self.classes[
            _code_points(non_ascii_bytes.tobytes())
        ][char_indices]
        return classes


@cache
def _character_classes() -> np.ndarray:
    """Build the class lookup table from `tiktoken`, as Unicode versions differ on what is a letter.

    With a vocabulary of only single bytes, encoding returns the UTF-8 bytes of matching characters.
    """
    all_code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    text = all_code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([b]): b for b in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for class_id, pattern in _CLASS_PATTERNS.items():
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_code_points(bytes(encoding.encode_ordinary(text)))] = class_id
    return classes


def _code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
