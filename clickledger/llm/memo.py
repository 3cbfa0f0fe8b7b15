"""Memoisation of an expensive function over short strings, to avoid recomputing results for frequent words."""

from collections.abc import Callable

import numpy as np

from clickledger.llm.arrays import GOLDEN_GAMMA, RaggedArray

# A cache key is two 64-bit words: a zero-padded string of up to 15 bytes, with its length plus one in the last byte.
_KEY_BYTES = 16
_HEAD_MASKS = np.array(
    [(1 << 8 * min(size, 8)) - 1 for size in range(_KEY_BYTES + 1)], np.uint64
)
_TAIL_MASKS = _HEAD_MASKS[np.clip(np.arange(_KEY_BYTES + 1) - 8, 0, 7)]


class MemoCache:
    """A cache for a function that maps strings to lists of integers. It is cleared whenever it fills up.

    Lookups compare the full string, so hash collisions never return a wrong result. Strings too long for a key are
    recomputed on every call. The cache uses about 60 bytes for each of its ``capacity`` strings.
    """

    def __init__(
        self, function: Callable[[RaggedArray], RaggedArray], capacity: int = 1 << 21
    ) -> None:
        self._function = function
        self._capacity = capacity
        self._slot_bits = capacity.bit_length() + 1
        self._clear()

    def look_up(self, strings: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return each string's index into the result table, and the table itself, computing any cache misses."""
        if (
            self._count > self._capacity
            or self._bounds[self._count] > 6 * self._capacity
        ):
            self._clear()
        heads, tails = _keys(strings)
        slots = (
            (heads * GOLDEN_GAMMA ^ tails) * GOLDEN_GAMMA >> (64 - self._slot_bits)
        ).view(np.int64)
        indices = self._numbers.take(slots).astype(np.int64)
        misses = np.flatnonzero(
            (self._heads.take(indices) != heads) | (self._tails.take(indices) != tails)
        )
        if len(misses):
            encoded = strings.as_binary().take(misses).dictionary_encode()
            new_indices = indices[misses] = (
                self._append(RaggedArray.of_bytes(encoded.dictionary))
                + encoded.indices.to_numpy()
            )
            self._heads[new_indices], self._tails[new_indices] = (
                heads[misses],
                tails[misses],
            )
            cacheable = misses[strings.sizes[misses] < _KEY_BYTES]
            self._numbers[slots[cacheable]] = indices[cacheable]
        return indices, RaggedArray(
            self._values[: self._bounds[self._count]], self._bounds[: self._count + 1]
        )

    def _clear(self) -> None:
        """Reset the cache. Empty slots point to a sentinel at index 0, whose key matches no string."""
        self._numbers = np.zeros(1 << self._slot_bits, np.int32)
        self._heads, self._tails = np.zeros(1, np.uint64), np.zeros(1, np.uint64)
        self._values, self._bounds, self._count = (
            np.zeros(0, np.int32),
            np.zeros(2, np.int64),
            1,
        )

    def _append(self, strings: RaggedArray) -> int:
        """Compute and store the results for the strings, and return the index of the first new result."""
        results = self._function(strings)
        start = self._count
        end = self._count + len(results)
        offset = self._bounds[self._count]
        self._heads, self._tails = _ensure_capacity(self._heads, end), _ensure_capacity(
            self._tails, end
        )
        self._bounds = _ensure_capacity(self._bounds, end + 1)
        self._bounds[start : end + 1] = offset + results.bounds
        self._values = _ensure_capacity(self._values, self._bounds[end])
        self._values[offset : self._bounds[end]] = results.values
        self._count = end
        return start


def _keys(strings: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    padded = np.concatenate([strings.values, np.zeros(_KEY_BYTES, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    starts = strings.bounds[:-1]
    sizes = np.minimum(strings.sizes, _KEY_BYTES)
    tails = (
        uint64_view[8:][starts] & _TAIL_MASKS.take(sizes)
        | (sizes + 1).view(np.uint64) << 56
    )
    return uint64_view[starts] & _HEAD_MASKS.take(sizes), tails


def _ensure_capacity(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    resized = np.empty(size + size // 2, array.dtype)
    resized[: len(array)] = array
    return resized
