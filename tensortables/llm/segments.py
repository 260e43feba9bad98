"""NumPy helpers for ragged arrays: flat values split into per-row segments by ``bounds`` offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort 64-bit hashes, and the sorted hashes.

    Sorting values is several times faster than ``argsort``, so indices are packed in the low bits.
    """
    if (hashes[1:] >= hashes[:-1]).all():
        return np.arange(len(hashes)), hashes.copy()
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        return order[fixup_order], sorted_hashes[fixup_order]
    return order, sorted_hashes


def search_sorted_hashes(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's leftmost insertion point in ``sorted_hashes``, clamped to the last index.

    ``sorted_hashes`` must be sorted and non-empty. Hashes are uniformly distributed, so their high
    bits give an approximate index. Only the few not found by a short scan need a binary search.
    """
    hashes = np.clip(hashes, sorted_hashes[0], sorted_hashes[-1])
    shift = max(
        0,
        int(sorted_hashes[-1] - sorted_hashes[0]).bit_length()
        - len(sorted_hashes).bit_length(),
    )
    bucket_starts = sizes_to_bounds(
        np.bincount(((sorted_hashes - sorted_hashes[0]) >> shift).view(np.int64))
    )
    indices = bucket_starts.take(((hashes - sorted_hashes[0]) >> shift).view(np.int64))
    unresolved = np.flatnonzero(sorted_hashes.take(indices) < hashes)
    for _ in range(3):
        indices[unresolved] += 1
        unresolved = unresolved[
            sorted_hashes.take(indices[unresolved]) < hashes[unresolved]
        ]
    indices[unresolved] = np.searchsorted(sorted_hashes, hashes[unresolved])
    return indices


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose total size is at most ``limit``. An oversized row gets its own."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the elements and offsets of an Arrow list column, treating null lists as empty."""
    lists = to_contiguous_array(lists)
    return lists.flatten(), sizes_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode each segment as a binary value, which Spark can transfer without deserializing."""
    values = np.ascontiguousarray(values)
    offsets = pa.array(bounds * values[:1].nbytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode non-null binary values into a flat array and its segment offsets."""
    if len(blobs) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    blobs = to_contiguous_array(blobs.cast(pa.large_binary()))
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer((data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // np.dtype(dtype).itemsize


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a record batch or table column as a single contiguous Arrow array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
