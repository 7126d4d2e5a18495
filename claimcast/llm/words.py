"""Tokenize a batch of texts into words and word shingles, stored as arrays of 64-bit hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from claimcast.llm.batches import lengths_to_offsets, concat_ranges, iter_text_slices

# The increment and the two multipliers of the SplitMix64 generator.
HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

# First letters of Unicode general categories.
LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. A word's hash depends only on its lowercased characters.

    ``codes`` holds the concatenated code points of all texts, with separators set to zero. Text
    ``i`` starts at offset ``origins[i]`` in ``codes``, and its word indices run from ``bounds[i]``
    to ``bounds[i + 1]``.
    """

    codes: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], categories: str = LETTERS_AND_DIGITS) -> Words:
        """Tokenize texts into maximal runs of characters in the given Unicode categories."""
        joined = f" {' '.join(texts)}  ".encode("utf-32-le")
        code_points = np.frombuffer(joined, np.uint32).astype(np.intp)
        counts = np.bincount(code_points)
        lowercase_lookup = np.zeros(len(counts), np.uint32)
        for code_point in np.flatnonzero(counts).tolist():
            if unicodedata.category(chr(code_point))[0] in categories:
                lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
        codes = lowercase_lookup[code_points]
        starts, ends = (np.flatnonzero(np.diff(codes != 0)) + 1).reshape(-1, 2).T.copy()
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        bounds = np.searchsorted(starts, text_offsets)
        return cls(
            codes, text_offsets, bounds, starts, ends, _hash_words(codes, starts)
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all shingles of ``size`` words, and each text's offsets into them.

        A text with at least one word but fewer than ``size`` produces a single shingle.
        """
        lengths = np.diff(self.bounds)
        offsets = lengths_to_offsets(lengths + size - 1)
        padded_hashes = np.zeros(offsets[-1] + size, np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], lengths)] = self.hashes
        rolling_hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(size):
            rolling_hashes *= np.uint64(HASH_BASE)
            rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
        counts = np.maximum(lengths - size + 1, lengths > 0)
        return mix64(
            rolling_hashes[concat_ranges(offsets[:-1], counts)]
        ), lengths_to_offsets(counts)


def to_shingle_sets(shingles: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Return the distinct shingles of each text, in ascending order."""
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in pairwise(bounds.tolist())
    )
    return [
        np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
        for hashes in sorted_shingles
    ]


def iter_shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield each text's shingle set, applying :func:`to_shingle_sets` one slice at a time."""
    for text_slice in iter_text_slices(texts):
        yield from to_shingle_sets(*Words.of(text_slice).shingles(size))


def _hash_words(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each word in ``HASH_BASE`` modulo 2**64."""
    powers = np.full(len(codes), HASH_BASE, np.uint64)
    np.cumprod(powers, out=powers)
    shifts = powers[len(codes) - starts] * np.uint64(
        pow(HASH_BASE, -len(codes), 1 << 64)
    )
    powers *= codes
    return mix64(np.add.reduceat(powers, starts) * shifts)
