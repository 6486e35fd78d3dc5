"""Vectorized hashing of characters, words and n-grams for text batches, using flat NumPy arrays."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, lru_cache, wraps

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Inclusive code point ranges of scripts written without spaces: Thai and Lao, Myanmar,
# Khmer, kana, Han, compatibility ideographs, half-width kana and the supplementary Han planes.
UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)

_NO_WORD, _IN_WORD, _OWN_WORD = range(3)
_CHUNK_CHARACTERS = 2**18
_CHUNK_PATTERN = re.compile(rf"(?s).{{0,{_CHUNK_CHARACTERS}}}\S*")


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, one per text. Row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of_sizes(values: np.ndarray, sizes: Iterable[int]) -> RaggedArray:
        return RaggedArray(values, np.cumsum([0, *sizes]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def split(self) -> list[np.ndarray]:
        return np.split(self.values, self.bounds[1:-1])

    def at(self, positions: np.ndarray, values: np.ndarray) -> RaggedArray:
        """Group new `values` into rows by their `positions` in this array, which must be sorted."""
        return RaggedArray(values, np.searchsorted(positions, self.bounds))

    def where(self, mask: np.ndarray) -> RaggedArray:
        return self.at(np.flatnonzero(mask), self.values[mask])

    def take(self, texts: np.ndarray) -> RaggedArray:
        """Select the rows at the indices in `texts`."""
        starts = self.bounds[texts]
        sizes = self.bounds[texts + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, sizes)], np.append(0, np.cumsum(sizes))
        )

    def distinct(self) -> RaggedArray:
        """Deduplicate each row and sort its values in ascending order."""
        row_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        values = self.values[np.lexsort((self.values, row_ids))]
        is_first = (np.diff(row_ids, prepend=-1) > 0) | (values != np.roll(values, 1))
        return RaggedArray(values, self.bounds).where(is_first)

    def padded(self, count: int) -> RaggedArray:
        """Return a copy with `count` zeros appended to each row."""
        values = np.insert(self.values, np.repeat(self.bounds[1:], count), 0, axis=0)
        return RaggedArray.of_sizes(values, self.sizes + count)

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Sum the `table` entries indexed by each row's values (a sparse matrix product)."""
        totals = np.zeros(len(self.sizes))
        has_items = self.sizes > 0
        totals[has_items] = np.add.reduceat(
            table.take(self.values), self.bounds[:-1][has_items]
        )
        return totals


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range `i` has `counts[i]` values and begins at `starts[i]`."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - step * offsets, counts) + step * np.arange(counts.sum())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def bucket_indices(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices in a table of `2 ** bits` entries."""
    return ((hashes * GOLDEN_GAMMA) >> (64 - bits)).view(np.int64)


def piecewise(items_of: Callable[..., RaggedArray]) -> Callable[..., RaggedArray]:
    """Decorate `items_of` to process long texts in chunks. Its items must not span whitespace.

    Chunking keeps the per-character arrays small without changing the result.
    """

    @wraps(items_of)
    def wrapper(texts: list[str], **kwargs: int) -> RaggedArray:
        if all(len(text) <= _CHUNK_CHARACTERS for text in texts):
            return items_of(texts, **kwargs)
        results = [
            [items_of([m[0]], **kwargs).values for m in _CHUNK_PATTERN.finditer(t)]
            for t in texts
        ]
        values = np.concatenate([chunk for chunks in results for chunk in chunks])
        return RaggedArray.of_sizes(
            values, (sum(map(len, chunks)) for chunks in results)
        )

    return wrapper


def code_points(texts: Iterable[str]) -> RaggedArray:
    """Return the code points of each text, padded with one space on each side."""
    padded = [f" {text} " for text in texts]
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return RaggedArray.of_sizes(characters, map(len, padded))


@cache
def character_table(test: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Build a lookup table of a predicate, such as `np.strings.isalpha`, over all code points."""
    return test(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def make_span_hasher(
    characters: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that hashes character spans by start and end offset, in O(1) per span."""
    powers, inverse_powers = _power_tables(max(19, len(characters).bit_length()))
    prefix_sums = np.zeros(len(characters) + 1, np.uint64)
    np.cumsum(characters * powers[: len(characters)], out=prefix_sums[1:])
    return lambda starts, ends: mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def word_spans(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each alphanumeric run."""
    in_word = character_table(np.strings.isalnum).take(characters)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


@piecewise
def word_hashes(texts: list[str]) -> RaggedArray:
    """Hash each lowercased alphanumeric run, or each letter or digit in `UNSPACED_SCRIPT_RANGES`."""
    characters = code_points(map(str.lower, texts))
    classes = _word_character_classes().take(characters.values)
    boundaries = (
        np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _OWN_WORD)) + 1
    )
    starts = boundaries[classes[boundaries] != _NO_WORD]
    ends = boundaries[classes[boundaries - 1] != _NO_WORD]
    return characters.at(starts, make_span_hasher(characters.values)(starts, ends))


def hash_shingles(tokens: RaggedArray, width: int) -> RaggedArray:
    """Hash each window of `width` consecutive tokens. Shorter non-empty rows yield one shingle."""
    padded = tokens.padded(width)
    hashes = padded.values
    for shift in range(1, width):
        hashes = hashes[:-1] * GOLDEN_GAMMA + padded.values[shift:]
    counts = np.maximum(tokens.sizes - width + 1, tokens.sizes > 0)
    return RaggedArray.of_sizes(
        mix64(hashes[concat_ranges(padded.bounds[:-1], counts)]), counts
    )


@cache
def _word_character_classes() -> np.ndarray:
    classes = np.full(sys.maxunicode + 1, _IN_WORD, np.uint8)
    for first, last in UNSPACED_SCRIPT_RANGES:
        classes[first : last + 1] = _OWN_WORD
    return np.where(character_table(np.strings.isalnum), classes, _NO_WORD)


@lru_cache(maxsize=1)
def _power_tables(bits: int) -> tuple[np.ndarray, ...]:
    bases = int(GOLDEN_GAMMA), pow(int(GOLDEN_GAMMA), -1, 2**64)
    return tuple(np.cumprod(np.full(2**bits, base, np.uint64)) for base in bases)
