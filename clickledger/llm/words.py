"""Vectorised tokenisation of a batch of texts into word hashes and offsets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np

from clickledger.llm.arrays import GOLDEN_GAMMA, sizes_to_bounds, mix64

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))

# Maps a character to its normalised form, or to None if it is a word separator.
CharNormaliser = Callable[[str], str | None]


def as_written(character: str) -> str | None:
    """Treat whitespace as a separator and leave other characters unchanged."""
    return None if character.isspace() else character


def lower_case(character: str) -> str | None:
    """Treat whitespace as a separator and case-fold other characters."""
    return None if character.isspace() else _fold_case(character)


def alphanumeric(character: str) -> str | None:
    """Case-fold alphanumeric characters and treat all others as separators."""
    return _fold_case(character) if character.isalnum() else None


def _fold_case(character: str) -> str:
    folded = character.casefold()
    return folded if len(folded) == 1 else character.lower()[0]


class Words:
    """The words in a batch of texts, in order. A word's hash depends only on its normalised characters.

    Attributes:
        bounds: The words of text ``i`` have indices from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
        counts: The number of words in each text.
        owners: The index of the text that contains each word.
    """

    def __init__(self, texts: Sequence[str], normaliser: CharNormaliser) -> None:
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        char_hashes = _build_char_hash_table(code_points, normaliser).take(code_points)
        is_word_char = char_hashes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
        self._before = boundaries[0::2]
        self._last = boundaries[1::2]
        self._origins = sizes_to_bounds([len(text) + 1 for text in texts])

        # A substring's polynomial hash is the difference of two prefix sums, rescaled to cancel its start offset.
        char_hashes *= _powers(GOLDEN_GAMMA, len(code_points))
        self._sums = np.cumsum(char_hashes, out=char_hashes)
        self._scales = _powers(_GOLDEN_GAMMA_INVERSE, len(code_points))[self._before]

        self.bounds = np.searchsorted(self._before, self._origins)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.owners)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self._hash_up_to(self._last)

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each word."""
        return self._hash_up_to(np.minimum(self._last, self._before + length))

    def starts(self, word_indices: np.ndarray | int) -> np.ndarray:
        """Return the start offsets of the given words within their texts."""
        return self._before[word_indices] - self._origins[self.owners[word_indices]]

    def ends(self, word_indices: np.ndarray | int) -> np.ndarray:
        """Return the exclusive end offsets of the given words within their texts."""
        return self._last[word_indices] - self._origins[self.owners[word_indices]]

    def shingles(self, length: int) -> np.ndarray:
        """Hash the shingle of ``length`` words starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self)) + self.owners * (length - 1)
        padded = np.zeros(len(self) + (len(self.counts) + 1) * (length - 1), np.uint64)
        padded[positions] = self.hashes
        sums = np.zeros(len(padded) - length + 1, np.uint64)
        for offset in range(length):
            sums *= GOLDEN_GAMMA
            sums += padded[offset : offset + len(sums)]
        return mix64(sums[positions])

    def followed_by(self, count: int) -> np.ndarray:
        """Return a mask of the words followed by at least ``count`` more words in the same text."""
        return np.arange(len(self)) + count < self.bounds[1:][self.owners]

    def _hash_up_to(self, last_positions: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[last_positions] - self._sums[self._before]) * self._scales
        )


def _build_char_hash_table(
    code_points: np.ndarray, normaliser: CharNormaliser
) -> np.ndarray:
    """Build a lookup table from the observed code points to character hashes, with 0 for separators."""
    observed = np.flatnonzero(np.bincount(code_points))
    normalised = (normaliser(chr(code_point)) for code_point in observed.tolist())
    table = np.zeros(observed[-1] + 1, np.uint64)
    table[observed] = mix64(
        np.array(
            [0 if char is None else ord(char) + 1 for char in normalised], np.uint64
        )
    )
    return table


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """Return ``count`` consecutive powers of ``base`` modulo 2**64, starting at a fixed exponent."""
    low = np.cumprod(np.full(1024, base))
    high = np.cumprod(np.full(count // 1024 + 1, low[-1]))
    return np.outer(high, low).ravel()[:count]
