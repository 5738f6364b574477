"""Detection of duplicate fixed-length substrings in a block of bytes, using the Burrows-Wheeler transform (BWT).

The LCP array is computed as in Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform" (2013), but only up to the requested length. The block is treated as cyclic, so
it needs no sentinel and may contain arbitrary bytes.
"""

import numpy as np

from showledger.llm.arrays import counts_to_bounds, sliding_uint64


def rank_substrings(block: bytes, length: int) -> np.ndarray:
    """Rank the substring of ``length`` bytes at each position. Ranks are equal if and only if the substrings are."""
    suffix_array = build_suffix_array(block, length)
    bwt = np.frombuffer(block, np.uint8)[suffix_array - 1]
    ranks = np.empty(len(block), np.int32)
    ranks[suffix_array] = (
        np.cumsum(build_lcp_array(bwt, length) < length, dtype=np.int32) - 1
    )
    return ranks


def build_suffix_array(block: bytes, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` bytes of each suffix."""
    n = len(block)
    keys = sliding_uint64(block + (block[:7] * 7)[:7])[:n].byteswap()
    prefix_length = 8
    while prefix_length < depth:
        order = np.argsort(keys)
        sorted_keys = keys[order]
        ranks = np.empty(n, np.int64)
        ranks[order] = counts_to_bounds(sorted_keys[1:] != sorted_keys[:-1])
        keys = ranks * n + np.roll(ranks, -prefix_length)
        prefix_length = 2 * prefix_length
    return np.argsort(keys)


def build_lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix with its predecessor, capped at ``max_length``.

    The sorted suffixes that share a prefix form an interval of rows. Starting from the empty prefix, all intervals for
    one prefix length are extended to the left by every byte that precedes them. If a new interval is the first to end
    at a row, that length is the row's LCP. Only those intervals need to be extended further.
    """
    n = len(bwt)
    order = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping = np.empty(n, np.int32)
    lf_mapping[order] = np.arange(n, dtype=np.int32)
    # For each row, find the previous and next rows with the same BWT symbol.
    same_symbol = bwt[order[1:]] == bwt[order[:-1]]
    prev_row = np.full(n, -1, np.int32)
    next_row = np.full(n, n, np.int32)
    prev_row[order[1:][same_symbol]], next_row[order[:-1][same_symbol]] = (
        order[:-1][same_symbol],
        order[1:][same_symbol],
    )

    lcp = np.full(n + 1, max_length, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    ends = np.array([n], np.int32)
    for length in range(max_length):
        widths = ends - starts
        bounds = counts_to_bounds(widths)
        rows = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], widths)
        first_rows = rows[prev_row[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_row[rows] >= np.repeat(ends, widths)]
        # Intervals for the same prefix length never overlap, so sorting pairs up their starts and ends.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_new = lcp[ends] == max_length
        starts, ends = starts[is_new], ends[is_new]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:n]
