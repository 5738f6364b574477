"""Document-level surface features that distinguish prose from lists, spam and noise in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from showledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    run_starts,
    iter_text_slices,
)
from showledger.llm.words import WHITE_SPACE, split_words

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets": b"<>[]{}",
    "dividers": b"|/\\_=~",
    "symbols": b"#$%&*+@^`",
    "controls": bytes([*range(9), *range(14, 32), 127]),
    "beyond_ascii": bytes(range(128, 256)),
}
SHARES = [
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "stutter",
    "repeated_words",
    "repeated_triples",
    "brevity",
]
N_FEATURES = 2 * len(SHARES)
# At or above this ratio, a signal counts as clearly present and its second feature saturates at 1.
_SATURATION_SHARE = 0.04


def text_features(text: Column) -> Column:
    """Return a feature vector with values in [0, 1], or null for a text with no words.

    The first half holds the square roots of the ratios in ``SHARES``. The second half holds scaled and clipped versions
    of the same values, so a linear model can weight a signal's presence separately from its magnitude.
    """

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_features(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return extract_features(text)


def _compute_features(texts: pa.Array) -> pa.Array:
    class_masks = np.array(
        [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES.values()],
        float,
    )
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in raw_texts
        ],
        float,
    )
    byte_ratios = (
        byte_counts
        @ class_masks.T
        / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    )

    words = split_words(texts, WHITE_SPACE)
    hashes = words.hashes()
    text_indices = words.texts()
    lengths = words.ends - words.starts
    in_same_text = text_indices[2:] == text_indices[:-2]
    trigrams = (
        (hashes[:-2] * GOLDEN_RATIO_64 + hashes[1:-1]) * GOLDEN_RATIO_64 + hashes[2:]
    )[in_same_text]
    matches = [
        text_indices[lengths <= 3],
        text_indices[lengths > 20],
        text_indices[1:][
            (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
        ],
        _duplicate_text_indices(hashes, text_indices),
        _duplicate_text_indices(trigrams, text_indices[2:][in_same_text]),
    ]
    word_ratios = [
        np.bincount(indices, minlength=len(texts)) / np.maximum(words.counts, 1)
        for indices in matches
    ]

    ratios = np.column_stack(
        [byte_ratios, *word_ratios, 1 / np.maximum(words.counts, 1)]
    )
    features = np.sqrt(
        np.hstack((ratios, np.minimum(ratios / _SATURATION_SHARE, 1))), dtype=np.float32
    )
    vectors = to_list_array(features.ravel(), np.arange(len(texts) + 1) * N_FEATURES)
    return vectors.take(pa.array(np.arange(len(texts)), mask=words.counts == 0))


def _duplicate_text_indices(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the text index for each occurrence of a hash after its first in that text."""
    packed_keys = np.sort(
        text_indices.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24)
    )
    return (np.delete(packed_keys, run_starts(packed_keys)) >> np.uint64(40)).astype(
        np.int64
    )
