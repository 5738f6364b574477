"""NumPy and Arrow helpers shared by the tasks of several operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per batch, which bounds task memory. A longer text gets its own batch.
BATCH_BYTES = 2 << 20
# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive numbers far apart.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data``, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to their start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group id and its index within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_bounds(counts)[group_ids]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column differs from the previous row, including the first row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``limit``. An oversized item gets its own slice."""
    bounds, start = counts_to_bounds(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield ``texts`` in slices of about ``BATCH_BYTES``."""
    return (texts[rows] for rows in slice_by_size(byte_lengths(texts), BATCH_BYTES))


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices with about ``max_bytes`` bytes in their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(byte_lengths(batch["text"]), max_bytes)
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
