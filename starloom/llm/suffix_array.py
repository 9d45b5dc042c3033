"""Suffix array construction for one shard using bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from starloom.llm.arrays import find_run_starts

# A sort key packs three fields into 63 bits: the suffix's bucket, the bucket of a later suffix,
# and the suffix's position.
POSITION_BITS = 21
MAX_TEXT_BYTES = (1 << POSITION_BITS) - 1
INITIAL_PREFIX_BYTES = 5
SUFFIXES_PER_BATCH = 1 << 14


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first `depth` bytes.

    Suffixes are initially bucketed by their first INITIAL_PREFIX_BYTES bytes. A suffix's bucket
    pointer marks the start of its bucket in the array. A bucket whose suffixes share `offset` bytes
    is refined by sorting on the pointers of the suffixes `offset` bytes later. Pointers are updated
    immediately, so later buckets in the same pass use the refined values. Remaining ties are
    refined the same way at twice the offset. The text is treated as zero-padded at the end.
    """
    size = len(text)
    if size > MAX_TEXT_BYTES:
        raise ValueError(f"a shard holds at most {MAX_TEXT_BYTES} bytes, not {size}")
    suffixes = np.empty(size, np.int64)
    pointers = np.zeros(size + depth, np.int32)
    prefixes = (
        _sliding_uint64_view(text, 0)[:size] >> (64 - 8 * INITIAL_PREFIX_BYTES)
    ).astype(np.int64)
    all_indices = np.arange(size)
    tied = _refine_buckets(suffixes, pointers, all_indices, all_indices, prefixes)
    offset = INITIAL_PREFIX_BYTES
    while len(tied) and offset < depth:
        positions = suffixes[tied]
        buckets = pointers[positions].astype(np.int64)
        batch_starts = np.unique(
            np.searchsorted(buckets, buckets[::SUFFIXES_PER_BATCH])
        )
        still_tied = []
        for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
            keys = buckets[batch] << POSITION_BITS | pointers[offset:][positions[batch]]
            still_tied.append(
                _refine_buckets(suffixes, pointers, tied[batch], positions[batch], keys)
            )
        tied = np.concatenate(still_tied)
        offset = 2 * offset
    return suffixes


def shares_prefix(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return a mask of suffix array entries that share a `depth`-byte prefix with their predecessor."""
    size = len(text)
    predecessors = np.empty(size, np.int64)
    predecessors[suffixes] = np.roll(suffixes, 1)
    # If suffixes i and i + 1 have consecutive predecessors and the first byte matches, the longest
    # common prefix (LCP) needs no comparison: lcp[i] = lcp[i + 1] + 1.
    is_reducible = np.append(np.diff(predecessors) == 1, False) & (
        text == text[predecessors]
    )
    irreducible = np.flatnonzero(~is_reducible)
    ends = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible], depth
    )
    lcp_lengths = np.repeat(ends, np.diff(irreducible, prepend=-1)) - np.arange(size)
    is_shared = (lcp_lengths >= depth)[suffixes]
    is_shared[:1] = False
    return is_shared


def _refine_buckets(
    suffixes: np.ndarray,
    pointers: np.ndarray,
    indices: np.ndarray,
    positions: np.ndarray,
    keys: np.ndarray,
) -> np.ndarray:
    """Sort whole buckets by `keys`, update their pointers and return the indices still tied."""
    packed = keys << POSITION_BITS | positions
    packed.sort()
    positions = packed & MAX_TEXT_BYTES
    bucket_starts = find_run_starts(packed >> POSITION_BITS)
    sizes = np.diff(bucket_starts, append=len(packed))
    suffixes[indices] = positions
    pointers[positions] = np.repeat(
        (indices[bucket_starts] + 1).astype(np.int32), sizes
    )
    is_tied = np.ones(len(indices), bool)
    is_tied[bucket_starts[sizes == 1]] = False
    return indices[is_tied]


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length for each pair of positions. Counting may stop at `limit`."""
    words = _sliding_uint64_view(text, limit)
    lengths = np.full(len(left), limit)
    pending = np.arange(len(left))
    byte_thresholds = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    for offset in range(0, limit, 8):
        diff_bits = words[offset:][left] ^ words[offset:][right]
        differs = diff_bits != 0
        tail_bytes = np.searchsorted(byte_thresholds, diff_bits[differs], side="right")
        lengths[pending[differs]] = offset + 8 - tail_bytes
        pending = pending[~differs]
        left = left[~differs]
        right = right[~differs]
    return lengths


def _sliding_uint64_view(text: np.ndarray, padding: int) -> np.ndarray:
    """Return the big-endian uint64 at each byte offset, including `padding` offsets past the end."""
    padded = np.concatenate([text, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(text) + padding, ">u8", padded, strides=(1,)).astype(
        np.uint64
    )
