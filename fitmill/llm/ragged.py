"""Ragged arrays: per-text numeric lists stored contiguously for vectorized NumPy operations."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# SplitMix64 constants (all odd): the increment and the two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + sizes[i])` for all i."""
    return np.arange(sizes.sum()) + np.repeat(starts - (sizes.cumsum() - sizes), sizes)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of consecutive equal rows."""
    is_run_start = mark_run_starts(*columns)
    return (
        np.arange(len(is_run_start))
        - np.flatnonzero(is_run_start)[is_run_start.cumsum() - 1]
    )


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists in a flat array, where list i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> Self:
        combined = lists.combine_chunks()
        return cls.of_sizes(
            combined.flatten().to_numpy(), combined.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array matching Spark's `array<bigint>`."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.astype(np.int64)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.bounds[number] : self.bounds[number + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def with_values(self, values: np.ndarray) -> Self:
        return type(self)(values, self.bounds)

    def take(self, indices: np.ndarray) -> Self:
        """Select the lists at the given indices."""
        sizes = self.sizes[indices]
        return self.of_sizes(
            self.values[concat_ranges(self.bounds[indices], sizes)], sizes
        )

    def followed_by(self, *others: Self) -> Self:
        """Concatenate each list with the lists at the same index in `others`."""
        arrays = (self, *others)
        bounds = sum(array.bounds for array in arrays)
        values = np.empty(bounds[-1], self.values.dtype)
        write_offsets = bounds[:-1].copy()
        for array in arrays:
            values[concat_ranges(write_offsets, array.sizes)] = array.values
            write_offsets += array.sizes
        return type(self)(values, bounds)

    def where(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> Self:
        """Sort and deduplicate each list."""
        sorted_lists = self.with_values(self.values.copy())
        for i in range(len(self)):
            sorted_lists[i].sort()
        return sorted_lists.where(mark_run_starts(sorted_lists.values, self.owners))

    def sums(self) -> np.ndarray:
        """Sum each list. Values may be the rows of a matrix."""
        totals = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return totals

    def window_starts(self, width: int) -> Self:
        """Return the start offsets in `values` of each list's sliding windows of size `width`."""
        counts = np.maximum(self.sizes - width + 1, 0)
        return self.of_sizes(concat_ranges(self.bounds[:-1], counts), counts)

    def grams(self, width: int, base: np.uint64 = GOLDEN_GAMMA) -> Self:
        """Hash each n-gram of `width` values as a polynomial in `base`, modulo 2**64."""
        hashes = np.zeros(max(len(self.values) - width + 1, 0), np.uint64)
        for offset in range(width):
            hashes *= base
            hashes += self.values[offset : offset + len(hashes)]
        starts = self.window_starts(width)
        return starts.with_values(hashes[starts.values])

    def window_minima(self, width: int) -> Self:
        """Return the minimum of each sliding window of size `width`."""
        minima = self.values[: max(len(self.values) - width + 1, 0)].copy()
        for offset in range(1, width):
            np.minimum(minima, self.values[offset : offset + len(minima)], out=minima)
        starts = self.window_starts(width)
        return starts.with_values(minima[starts.values])


class HashIndex:
    """Lookup index for 64-bit keys, backed by a sorted hash array bucketed by leading bits."""

    def __init__(self, keys: np.ndarray) -> None:
        hashes = mix64(keys.astype(np.uint64))
        order = np.argsort(hashes)
        n_bits = len(keys).bit_length() + 1
        self._shift = 64 - n_bits
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._numbers = np.append(order, -1).astype(np.int32)
        prefixes = np.arange(2**n_bits, dtype=np.uint64) << self._shift
        self._entries = np.searchsorted(self._hashes, prefixes).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the array the index was built from, or -1 if missing."""
        hashes = mix64(keys)
        positions = self._entries[(hashes >> self._shift).view(np.int64)]
        collisions = np.flatnonzero(self._hashes[positions] < hashes)
        positions[collisions] = np.searchsorted(self._hashes, hashes[collisions])
        return np.where(self._hashes[positions] == hashes, self._numbers[positions], -1)
