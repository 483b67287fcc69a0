"""NumPy helpers for ragged arrays: short segments stored in one flat array, with `offsets` marking their starts."""

import numpy as np
import pandas as pd
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently of the others. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), np.result_type(values, np.int64))
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices that map each element to its unique value."""
    inverse, uniques = pd.factorize(values, sort=True)
    return uniques, inverse


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. Spans must be globally sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_new_span = changes(groups)
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)], groups[is_new_span]


def sliding_window_integers(
    data: bytes, dtype: str = "<u8", beyond: int = 0
) -> np.ndarray:
    """Read an integer at every byte offset of `data` and at `beyond` offsets past its end, padding with zeros."""
    return np.ndarray(len(data) + beyond, dtype, data + bytes(beyond + 8), strides=(1,))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert flat values and their offsets to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_list_array(
    starts: np.ndarray, ends: np.ndarray, groups: np.ndarray, group_count: int
) -> pa.ListArray:
    """Convert spans sorted by group to an Arrow array with one list of (`start`, `end`) structs per group."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(
        spans, lengths_to_offsets(np.bincount(groups, minlength=group_count))
    )
