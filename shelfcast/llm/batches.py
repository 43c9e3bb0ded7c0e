"""Task-side helpers for resizing Arrow batches and handling ragged arrays as NumPy vectors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def iter_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over row slices of about ``n_bytes`` of text each. A longer text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    bounds = [
        *np.flatnonzero(
            run_start_mask(lengths_to_offsets(sizes)[:-1] // n_bytes)
        ).tolist(),
        len(texts),
    ]
    return (slice(start, end) for start, end in pairwise(bounds))


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by applying ``iter_slices`` to their ``text`` column, to bound memory usage.

    Python workers are reused across tasks, so unused Arrow memory is released to the OS after each batch.
    """
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_slices(batch["text"], n_bytes)
        )
        pa.default_memory_pool().release_unused()


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], column: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches that are sorted by an integer column so that no group spans two batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        start = 0
        for end in np.flatnonzero(run_start_mask(buffer[column].to_numpy())).tolist():
            if end - start >= min_rows:
                yield buffer[start:end]
                start = end
        buffer = buffer[start:]
    if buffer is not None and len(buffer):
        yield buffer


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_padded_matrix(lists: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one row per numeric list, and the original list lengths."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix, lengths
