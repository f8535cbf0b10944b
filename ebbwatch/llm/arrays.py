"""Vectorised handling of bytes and words inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def run_starts(values: np.ndarray) -> np.ndarray:
    """The position of the first value of every run of equal ones."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values and their counts."""
    ordered = np.sort(values)
    starts = run_starts(ordered)
    return ordered[starts], np.diff(starts, append=len(ordered))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array, and the positions from 0 between which each value lies."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The binary array whose values are the bytes of the items of `data` between neighbouring bounds."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def hash_each(values: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every string or binary value."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array([xxhash.xxh3_64_intdigest(value, seed) for value in raw], np.uint64)


class TokenizedTexts(NamedTuple):
    """The words of several texts in reading order: word i is `distinct[codes[i]]` and stands in text `owners[i]`."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, split_texts: pa.ListArray) -> TokenizedTexts:
        """From the result of one of Arrow's splitting functions. Empty strings are no words."""
        words = split_texts.flatten()
        owners = pc.list_parent_indices(split_texts)
        present = pc.greater(pc.binary_length(words), 0)
        coded = words.filter(present).dictionary_encode()
        return cls(
            coded.dictionary,
            coded.indices.to_numpy(),
            owners.filter(present).to_numpy(),
        )
