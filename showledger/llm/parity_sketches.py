"""Shingle sets and their parity sketches, computed per batch of texts.

Each shingle flips one bit of a sketch, so shingles common to two sets cancel out, and the Hamming distance between
two sketches is at most the size of the sets' symmetric difference. The full sketch has one bit per 64-bit hash and
is never materialized. It is used in two forms: XOR-folded into ``SKETCH_WORDS`` machine words, and split into blocks,
each identified by the XOR of the positions of its set bits.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from showledger.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_bounds,
    run_starts,
    mix64,
    expand_counts,
)
from showledger.llm.words import WHITE_SPACE, split_words

SKETCH_WORDS = 16
# Extra blocks, so that even a small shingle set is very unlikely to hash into too few distinct blocks.
_SPARE_BLOCKS = 64


@dataclass(frozen=True)
class Signatures:
    """The non-empty blocks of each sketch. A set has one sketch per size band in which it could match another set.

    Sketch i belongs to set ``owners[i]`` and has ``counts[i]`` entries in ``keys``. A similar set in the same band is
    missing at most ``allowance[i]`` of those keys and always shares at least one.
    """

    owners: np.ndarray
    counts: np.ndarray
    allowance: np.ndarray
    keys: np.ndarray

    def n_telling(self, is_shared: np.ndarray) -> np.ndarray:
        """Return the prefix filter length of each sketch.

        A similar set must contain at least one of any that many shared keys. A value below 1 means no such set exists.
        """
        n_unshared = np.add.reduceat(
            ~is_shared, counts_to_bounds(self.counts)[:-1], dtype=np.int64
        )
        return np.minimum(self.allowance + 1, self.counts) - n_unshared


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle ``hashes`` of each text, concatenated in text order, and the ``sizes`` of those sets."""

    hashes: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def digests(self) -> np.ndarray:
        """Return a signed 64-bit hash of each set."""
        prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.hashes)))
        return np.diff(prefix_sums[counts_to_bounds(self.sizes)]).view(np.int64)

    def folded_sketches(self) -> np.ndarray:
        sketches = np.zeros((len(self.sizes), SKETCH_WORDS), np.uint64)
        word_idx = (self.hashes >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
        np.bitwise_xor.at(
            sketches,
            (self.owners(), word_idx),
            np.uint64(1) << (self.hashes & np.uint64(63)),
        )
        return sketches.view(np.int64)

    def signatures(self, threshold: Fraction) -> Signatures:
        """Build signatures per size band. Band b covers sizes up to 2**b; a pair matches in the larger set's band."""
        p, q = threshold.as_integer_ratio()
        max_match_size = self.sizes * q // p
        set_idx, band_offset = expand_counts(
            np.where(
                self.sizes > 0,
                _size_band(max_match_size) - _size_band(self.sizes) + 1,
                0,
            )
        )
        sizes = self.sizes[set_idx]
        bands = _size_band(sizes) + band_offset
        max_mismatches = (
            (sizes + np.minimum(max_match_size[set_idx], 1 << bands))
            * (q - p)
            // (q + p)
        )
        # Use 1.5 times as many blocks as can differ, so that each set can skip its most frequent ones.
        n_blocks = 3 * (1 << bands) * (q - p) // (q + p) + _SPARE_BLOCKS

        sketch_idx, position = expand_counts(sizes)
        hashes = self.hashes[
            counts_to_bounds(self.sizes)[set_idx][sketch_idx] + position
        ]
        sketch_bounds = counts_to_bounds(n_blocks + 1)
        blocks = np.zeros(sketch_bounds[-1], np.uint64)
        block_idx = (hashes >> np.uint64(32)).view(np.int64) * n_blocks[
            sketch_idx
        ] >> 32
        np.bitwise_xor.at(blocks, sketch_bounds[sketch_idx] + 1 + block_idx, hashes)
        # Similar sparse sketches may agree only on empty blocks, so the reserved first block gives them a common key.
        counts = np.add.reduceat(blocks != 0, sketch_bounds[:-1], dtype=np.int64)
        is_sparse = counts <= max_mismatches
        blocks[sketch_bounds[:-1]] = is_sparse
        counts += is_sparse
        return Signatures(
            set_idx,
            counts,
            max_mismatches,
            blocks[blocks != 0] ^ np.repeat(mix64(bands + 1), counts),
        )


def build_shingle_sets(texts: pa.Array, n_words: int) -> ShingleSets:
    """Build each text's set of ``n_words``-word shingles. A shorter text with at least one word is a single shingle."""
    words = split_words(texts, WHITE_SPACE)
    # Zero-pad each text so that a short one still fills a whole shingle.
    padded_bounds = words.bounds + n_words * np.arange(len(texts) + 1)
    padded_hashes = np.zeros(padded_bounds[-1] + n_words, np.uint64)
    padded_hashes[np.arange(len(words.starts)) + n_words * words.texts()] = (
        words.hashes()
    )
    rolling_hashes = np.zeros(padded_bounds[-1], np.uint64)
    for offset in range(n_words):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded_hashes[offset : offset + padded_bounds[-1]]
        )

    counts = np.maximum(words.counts - n_words + 1, words.counts > 0)
    text_idx, position = expand_counts(counts)
    hashes = mix64(rolling_hashes[padded_bounds[text_idx] + position])
    bounds = counts_to_bounds(counts)
    for start, end in zip(bounds[:-1], bounds[1:]):
        hashes[start:end].sort()
    distinct_idx = run_starts(text_idx, hashes)
    return ShingleSets(
        hashes[distinct_idx], np.bincount(text_idx[distinct_idx], minlength=len(texts))
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)
