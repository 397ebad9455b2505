"""Ragged arrays: variable-length rows stored in one flat array, so NumPy can vectorize over a batch of texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to offsets: the start of each run, followed by the end of the last run."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every (start, length) pair."""
    bounds = bounds_of(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    values = np.sort(values)
    return values[run_starts(values)]


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by windows of ``width`` that begin at ``starts``."""
    window_counts = np.cumsum(np.bincount(starts, minlength=size))
    window_counts[width:] -= window_counts[:-width].copy()
    return window_counts > 0


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: type) -> Self:
        bounds = bounds_of(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, bounds[-1]), bounds)

    @classmethod
    def of_arrow(cls, rows: pa.ListArray | pa.ChunkedArray) -> Self:
        """Build a ragged array from an Arrow list array. Null lists become empty rows."""
        lengths = pc.list_value_length(rows).fill_null(0).to_numpy()
        return cls(
            pc.list_flatten(rows).to_numpy(zero_copy_only=False), bounds_of(lengths)
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Return a zero-copy view of the bytes of an Arrow string or binary array, which must not contain nulls."""
        if len(texts) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        is_large = texts.type in (pa.large_string(), pa.large_binary())
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(
            offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
        )
        bounds = bounds[texts.offset :].astype(np.int64)
        return cls(
            np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    def __add__(self, other: Self) -> Self:
        bounds = np.concatenate([self.bounds, other.bounds[1:] + self.bounds[-1]])
        return type(self)(np.concatenate([self.values, other.values]), bounds)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, addends: np.ndarray) -> np.ndarray:
        """Return the exact per-row sums of ``addends``, an integer or boolean array aligned with ``values``."""
        return np.diff(bounds_of(addends)[self.bounds])

    def take(self, indices: np.ndarray) -> Self:
        return self.of_arrow(self.to_arrow().take(indices))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )
