"""Split a batch of texts into words without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from showledger.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_bounds,
    byte_lengths,
    sliding_uint64,
    mix64,
    expand_counts,
)

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``, a buffer of newline-terminated texts. Text i has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed from its bytes only."""
        n_lanes = (self.ends - self.starts + 7) >> 3
        word_indices, lane_indices = expand_counts(n_lanes)
        offsets = self.starts[word_indices] + 8 * lane_indices
        remaining_bytes = (self.ends[word_indices] - offsets).astype(np.uint64)
        lanes = sliding_uint64(self.data)[offsets] << (
            np.uint64(64) - 8 * np.minimum(remaining_bytes, 8)
        )
        return np.add.reduceat(
            mix64(lanes ^ remaining_bytes * GOLDEN_RATIO_64),
            counts_to_bounds(n_lanes)[:-1],
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        offsets = np.concatenate(
            ([0], np.column_stack((self.starts, self.ends)).ravel())
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        encoded = gaps_and_words.take(
            np.arange(1, len(gaps_and_words), 2)
        ).dictionary_encode()
        return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase ASCII letters and split each text on runs of ``separators``. Null texts have no words."""
    data = b"\n".join(
        [b"", *texts.cast(pa.large_binary()).fill_null(b"").to_pylist(), b""]
    ).lower()
    in_word = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data,
        starts,
        ends,
        np.searchsorted(starts, counts_to_bounds(byte_lengths(texts) + 1)),
    )
