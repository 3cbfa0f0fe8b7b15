"""NumPy utilities for vectorised processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The SplitMix64 increment. It is odd, so multiplying by it is invertible modulo 2**64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_combine(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise with non-negative integers into new hashes."""
    return mix64(
        hashes * GOLDEN_GAMMA + np.asarray(values).astype(np.uint64, copy=False)
    )


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within its list, given the list sizes."""
    list_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        list_indices,
        np.arange(len(list_indices)) - sizes_to_bounds(sizes)[list_indices],
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the end offset of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length numeric lists in a flat array: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def grouped(
        cls, values: np.ndarray, list_indices: np.ndarray, num_lists: int
    ) -> RaggedArray:
        """Group values into ``num_lists`` lists by ``list_indices``, which must be in ascending order."""
        return cls(values, np.searchsorted(list_indices, np.arange(num_lists + 1)))

    @classmethod
    def of_arrays(cls, column: pa.Array) -> RaggedArray:
        """Build from an Arrow list column, treating nulls as empty lists."""
        return cls(
            column.flatten().to_numpy(),
            sizes_to_bounds(column.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the list that contains each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def between(self, start: int, end: int) -> RaggedArray:
        """Return the lists from ``start`` (inclusive) to ``end`` (exclusive)."""
        bounds = self.bounds[start : end + 1]
        return RaggedArray(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def sorted(self) -> RaggedArray:
        """Return a copy with each list sorted in ascending order."""
        result = RaggedArray(self.values.copy(), self.bounds)
        for values in result:
            values.sort()
        return result

    def spelled_out(self, lookup_table: RaggedArray) -> RaggedArray:
        """Replace each value with the list at that index in ``lookup_table``, flattening within each row."""
        gathered = RaggedArray.of_bytes(lookup_table.as_binary().take(self.values))
        return RaggedArray(
            gathered.values.view(lookup_table.values.dtype),
            gathered.bounds[self.bounds] // lookup_table.values.itemsize,
        )

    def as_arrays(self) -> pa.Array:
        """Convert to an Arrow list column. Spark has no unsigned integers, so hashes become BIGINT."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)

    def as_binary(self) -> pa.Array:
        """Convert to an Arrow binary column containing the raw bytes of each list."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def multisets_to_sets(multisets: RaggedArray) -> RaggedArray:
    """Rehash sorted lists of hashes with each occurrence index, so plain Jaccard similarity is weighted by count."""
    _, occurrence_indices = expand(
        np.diff(run_bounds(multisets.owners, multisets.values))
    )
    return RaggedArray(
        hash_combine(multisets.values, occurrence_indices), multisets.bounds
    )
