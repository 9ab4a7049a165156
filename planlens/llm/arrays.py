"""Vectorised NumPy helpers for tasks that process Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective uint64 hash with full avalanche."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[lengths_to_offsets(lengths)])


def run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, followed by the per-key sums of each integer column."""
    order = np.argsort(keys)
    unique_keys, lengths = run_length_encode(keys[order])
    return unique_keys, *(segment_sums(column[order], lengths) for column in columns)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and list lengths. Null lists have length 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialise the rows of a matrix into an Arrow binary column."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialise a non-empty column of equal-length byte strings into the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_numpy(False)), dtype).reshape(
        len(column), -1
    )


def pack_integers(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Compress each segment of integers, or of integer rows, into a byte string.

    Without ``lengths``, the input is a single segment. Bytes are grouped by significance (byte
    shuffling) so that small numbers compress well.
    """
    codec = pa.Codec("zstd")
    values = np.ascontiguousarray(values, np.int64)
    byte_matrix = (values[:, None] if values.ndim == 1 else values).view(np.uint8)
    segments = (
        [byte_matrix]
        if lengths is None
        else np.split(byte_matrix, lengths_to_offsets(lengths)[1:])[:-1]
    )
    blobs = [
        len(segment).to_bytes(4) + codec.compress(segment.T.tobytes(), asbytes=True)
        for segment in segments
    ]
    return pa.array(blobs, pa.binary())


def unpack_integers(
    column: pa.Array | pa.ChunkedArray, width: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress segments with ``width`` integers per row into flat values and segment lengths."""
    codec = pa.Codec("zstd")
    blobs = column.to_pylist()
    lengths = np.array([int.from_bytes(blob[:4]) for blob in blobs], np.int64)
    byte_matrix = np.empty((lengths.sum(), 8 * width), np.uint8)
    for blob, segment in zip(
        blobs, np.split(byte_matrix, lengths_to_offsets(lengths)[1:])
    ):
        if segment.size:
            byte_planes = np.frombuffer(
                codec.decompress(blob[4:], segment.size, asbytes=True), np.uint8
            )
            segment[:] = byte_planes.reshape(-1, len(segment)).T
    return byte_matrix.view(np.int64).ravel(), lengths


def rebatch(batches: Iterable[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables of at least ``min_rows``. The last may be smaller."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)


class Int64HashTable:
    """A linear-probing hash table with vectorised lookups of 64-bit keys."""

    def __init__(self, keys: np.ndarray, slots_per_key: int = 4):
        self.keys = keys.view(np.uint64)
        self.bits = (slots_per_key * max(len(keys), 1)).bit_length()
        initial_slots = self._homes(self.keys)
        order = np.argsort(initial_slots)
        positions = np.arange(len(keys))
        self.slots = np.full((1 << self.bits) + len(keys), -1, np.int32)
        self.slots[
            np.maximum.accumulate(initial_slots[order] - positions) + positions
        ] = order

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        initial_slots = keys * GOLDEN_GAMMA
        initial_slots >>= 64 - self.bits
        return initial_slots.view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the array the table was built from, or -1 if it is absent."""
        keys = keys.view(np.uint64)
        slots = self._homes(keys)
        indices = self.slots.take(slots)
        pending = np.flatnonzero(indices >= 0)
        while len(
            pending := pending[self.keys.take(indices[pending]) != keys[pending]]
        ):
            slots[pending] += 1
            indices[pending] = self.slots[slots[pending]]
            pending = pending[indices[pending] >= 0]
        return indices

    def find_one(self, key: int) -> int:
        """Look up a single key like :meth:`find`, without the overhead of allocating arrays."""
        slot = key * int(GOLDEN_GAMMA) % (1 << 64) >> 64 - self.bits
        while (index := self.slots.item(slot)) >= 0 and self.keys.item(index) != key % (
            1 << 64
        ):
            slot += 1
        return index
