"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def get_positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    starts = find_run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Filter sorted pair start indices to non-overlapping pairs, greedily from left to right."""
    overlapping = np.flatnonzero(np.diff(pair_starts) == 1) + 1
    drop_mask = (
        get_positions_in_runs(overlapping - np.arange(len(overlapping))) % 2 == 0
    )
    return np.delete(pair_starts, overlapping[drop_mask])


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``; a larger row gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[slice]:
    """Yield slices of whole texts, about ``max_bytes`` per slice, to bound task memory usage."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def chunk_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split each record batch by applying :func:`chunk_texts` to ``column``."""
    for batch in batches:
        for chunk in chunk_texts(batch[column], max_bytes):
            yield batch[chunk]


def to_utf8_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Convert texts to UTF-8 bytes, treating nulls as empty strings."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def append_terminator(texts: pa.Array, terminator: bytes) -> pa.LargeBinaryArray:
    """Convert texts to UTF-8 and append ``terminator`` so that no word spans two texts."""
    suffix, separator = (
        pa.scalar(value, pa.large_binary()) for value in (terminator, b"")
    )
    return pc.binary_join_element_wise(to_utf8_bytes(texts), suffix, separator)


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` at the element ``offsets`` into a zero-copy binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(column).fill_null(0).to_numpy()


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(column).to_numpy()
