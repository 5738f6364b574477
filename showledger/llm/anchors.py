"""Minimizer-based text segmentation: identical byte windows always fall in segments with the same anchor.

A window's anchor is the minimum hash of the short substrings inside it: the minimizer of Roberts et al. (2004). It
depends only on the window's bytes, and adjacent windows usually share it. A segment is a run of such windows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from showledger.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_bounds,
    byte_lengths,
    run_starts,
)

# Windows are processed in batches of this size, which bounds memory use and segment length.
_WINDOWS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Segments:
    """Segments as parallel arrays: source row, offset of the first window in that text, window count and anchor.

    ``echoes`` flags segments in which the anchor repeats; only those can contain duplicate windows.
    """

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    echoes: np.ndarray


def split_segments(texts: pa.Array, window: int) -> Segments:
    """Split texts into segments that together cover every window of ``window`` bytes exactly once."""
    data = b"".join(texts.cast(pa.large_binary()).to_pylist())
    bounds = counts_to_bounds(byte_lengths(texts))
    starts, anchors, has_repeat = (
        np.concatenate(parts) for parts in zip(*_iter_anchor_runs(data, bounds, window))
    )
    rows = np.searchsorted(bounds, starts, "right") - 1
    # Exclude windows that cross into the next text.
    n_windows = (
        np.minimum(
            np.append(starts[1:], len(data))[: len(starts)],
            bounds[rows + 1] - window + 1,
        )
        - starts
    )
    valid = n_windows > 0
    return Segments(
        rows[valid],
        (starts - bounds[rows])[valid],
        n_windows[valid],
        anchors[valid],
        has_repeat[valid],
    )


def _iter_anchor_runs(
    data: bytes, bounds: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the start offset, anchor and repeated-anchor flag of each run. Runs also end at text boundaries."""
    yield np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
    anchor_bytes = (window + 2) // 3
    n_candidates = window - anchor_bytes + 1
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        chunk = np.frombuffer(
            data[offset : offset + _WINDOWS_PER_BATCH + window - 1], np.uint8
        )
        hashes = _sliding_reduce(
            (chunk + np.uint64(1)) * GOLDEN_RATIO_64, anchor_bytes, _combine_hashes
        )
        anchors = _sliding_reduce(hashes, n_candidates, np.minimum)
        text_starts = (
            bounds[
                np.searchsorted(bounds, offset) : np.searchsorted(
                    bounds, offset + len(anchors)
                )
            ]
            - offset
        )
        starts = np.sort(np.concatenate((run_starts(anchors), text_starts)))
        starts = starts[run_starts(starts)]
        is_repeat = np.append(False, hashes[n_candidates:] == anchors[:-1])
        yield starts + offset, anchors[starts], np.logical_or.reduceat(
            is_repeat, starts
        )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling the span. The last two halves may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> np.uint64(29)) * GOLDEN_RATIO_64 + right
