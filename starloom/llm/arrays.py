"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Span = tuple[int, int]
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        elif start < end:
            merged.append((start, end))
    return merged


def find_gaps(spans: Sequence[Span], length: int) -> Iterator[Span]:
    """Return the parts of [0, `length`) not covered by the sorted, disjoint `spans`."""
    boundaries = [0, *chain.from_iterable(spans), length]
    return zip(boundaries[::2], boundaries[1::2], strict=True)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up each query key's value in a table sorted by key, using `default` if it is missing."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about `target_bytes` of text in `column`. Values are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // target_bytes)
        for start, rows in zip(starts, np.diff(starts, append=len(batch)), strict=True):
            yield batch.slice(start, rows)
