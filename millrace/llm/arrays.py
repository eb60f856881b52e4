"""NumPy and Arrow helpers for vectorized processing of texts concatenated into flat arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd base for polynomial hashing, and the two multipliers of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            change_mask(lengths_to_offsets(sizes)[:-1] // target_bytes)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list values and the parent row index of each value."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index for each position in the flat array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its positions and concatenate them in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always True."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one half-open range."""
    endpoints = np.concatenate([starts, ends])
    order = np.argsort(endpoints, kind="stable")
    depth = lengths_to_offsets(np.where(order < len(starts), 1, -1))
    return np.repeat(depth > 0, np.diff(endpoints[order], prepend=0, append=size))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of True values, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram in ``values`` using O(log n) passes."""
    if len(values) < n:
        return np.zeros(0, np.uint64)
    hashes = values.astype(np.uint64, copy=False)
    window_size = 1
    for bit in f"{n:b}"[1:]:
        hashes = (
            hashes[:-window_size] * np.uint64(pow(_HASH_BASE, window_size, 1 << 64))
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + values[window_size:]
            window_size += 1
    return mix64(hashes)
