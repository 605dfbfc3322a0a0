"""NumPy and Arrow helpers for processing ragged arrays inside Spark tasks."""

from collections import Counter
from collections.abc import Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
ROW_BYTES = 64
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of rows that differ from the previous row. The first entry is always True."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def occurrence_indices(keys: Iterable[Hashable], seen: Counter) -> np.ndarray:
    """Count each key's prior occurrences, updating ``seen``. Duplicates are interchangeable, so order is irrelevant."""
    indices = []
    for key in keys:
        indices.append(seen[key])
        seen[key] += 1
    return np.array(indices, np.int64)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size may exceed the budget only by less than their last item's size."""
    for start, count in zip(*find_runs(sizes_to_offsets(sizes)[:-1] // budget)):
        yield slice(int(start), int(start + count))


def text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices that group whole texts into chunks of a few megabytes to bound task memory usage."""
    return slice_by_budget(pc.binary_length(texts).to_numpy() + ROW_BYTES, CHUNK_BYTES)


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each record batch into chunks by applying ``text_chunk_slices`` to its ``text`` column."""
    for batch in batches:
        for chunk_slice in text_chunk_slices(batch["text"]):
            yield batch[chunk_slice]


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array that has no nulls."""
    binary_values = values.cast(pa.large_binary())
    _, offsets, data = binary_values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of numbers into one binary value, which Spark transfers much more cheaply than an array."""
    parts = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, parts).cast(
        pa.binary()
    )


def unpack_arrays(column: pa.Array | pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """Decode the binary values produced by ``pack_arrays`` into one flat array."""
    return buffers(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )[0].view(dtype)


def find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine columns of 64-bit hashes into one 64-bit hash per row. The result depends on column order."""
    state = np.uint64(0)
    for column in columns:
        state = state + column.view(np.uint64)
        state *= GOLDEN_RATIO
        state ^= state >> np.uint64(29)
    return state.view(np.int64)
