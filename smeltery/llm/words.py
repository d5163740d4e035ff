"""Vectorized, case-insensitive tokenization of text batches into word hashes."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from smeltery.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_GAMMA,
    boundaries,
    concat_ranges,
    mix64,
)

_CACHED_POWERS = 2 * CHUNK_BYTES


@cache
def _build_case_fold_table(keep_punctuation: bool) -> np.ndarray:
    """Map word separators to 0 and every other code point to its lowercase code point plus 1."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    chars = code_points.view("U1")
    is_word_char = (
        ~np.char.isspace(chars) if keep_punctuation else np.char.isalnum(chars)
    )
    for code_point in np.flatnonzero(np.char.isupper(chars)).tolist():
        code_points[code_point] = ord(chr(code_point).lower()[0])
    return (code_points + 1) * is_word_char


def case_fold_texts(
    texts: Sequence[str], keep_punctuation: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return one case-folded array with separators around each text, and the text start offsets."""
    code_points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    text_offsets = boundaries([len(text) + 1 for text in texts]) + 1
    return _build_case_fold_table(keep_punctuation).take(code_points), text_offsets


@dataclass(frozen=True)
class TokenizedTexts:
    """The hashed words of a batch of texts, stored in flat arrays.

    Text ``t`` spans word indices ``first[t]`` to ``first[t + 1]`` (exclusive). For each word,
    ``text`` is the index of its source text and ``start`` is its character offset in that text.
    """

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], *, keep_punctuation: bool) -> TokenizedTexts:
        """Tokenize texts into alphanumeric runs, or non-whitespace runs if ``keep_punctuation``."""
        char_codes, text_offsets = case_fold_texts(texts, keep_punctuation)
        is_word_char = char_codes != 0
        word_starts = np.flatnonzero(is_word_char[1:] > is_word_char[:-1]) + 1
        # Polynomial hash per word; the inverse powers make it independent of the word's offset.
        powers, inverse_powers = _get_powers(len(char_codes))
        sums = (
            np.add.reduceat(char_codes * powers, word_starts)
            if len(word_starts)
            else powers[:0]
        )
        first_word_idx = np.searchsorted(word_starts, text_offsets)
        text_idx = np.repeat(np.arange(len(texts)), np.diff(first_word_idx))
        return cls(
            mix64(sums * inverse_powers[word_starts]),
            text_idx,
            word_starts - text_offsets[text_idx],
            first_word_idx,
        )

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word shingle contained in a single text."""
        return concat_ranges(
            self.first[:-1], np.maximum(np.diff(self.first) - length + 1, 0)
        )

    def place(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert batch-level word indices to word positions within their source texts."""
        return (word_indices - self.first[self.text[word_indices]]).astype(np.int32)


def hash_shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete shingle of ``length`` consecutive words."""
    shingle_count = max(len(hashes) - length + 1, 0)
    shingle_hashes = np.zeros(shingle_count, np.uint64)
    for offset in range(length):
        shingle_hashes *= GOLDEN_GAMMA
        shingle_hashes += hashes[offset : offset + shingle_count]
    return shingle_hashes


def _get_powers(count: int) -> np.ndarray:
    """Return the first ``count`` powers of the odd hash base and its inverse, modulo 2**64."""
    return (
        _get_cached_powers()[:, :count]
        if count <= _CACHED_POWERS
        else _compute_powers(count)
    )


@cache
def _get_cached_powers() -> np.ndarray:
    return _compute_powers(_CACHED_POWERS)


def _compute_powers(count: int) -> np.ndarray:
    bases = np.array(
        [[int(GOLDEN_GAMMA)], [pow(int(GOLDEN_GAMMA), -1, 2**64)]], np.uint64
    )
    return np.cumprod(np.repeat(bases, count, axis=1), axis=1)
