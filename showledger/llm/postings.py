"""Phrase matching over the positional postings of one index segment."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from showledger.llm.arrays import slice_by_size, expand_counts

# Maximum number of phrase terms, and of candidate positions, held in memory at a time.
_BATCH_SIZE = 1 << 20
_TERM_STRIDE = 1 << 40


@dataclass(frozen=True)
class Phrases:
    """Phrases as slices of term ids: phrase i is ``lengths[i]`` ``terms`` from ``starts[i]``, for item ``items[i]``."""

    terms: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


class Postings:
    """Posting lists for ``n_terms`` term ids, stored as one sorted array of packed (term, position) entries."""

    def __init__(self, terms: np.ndarray, positions: np.ndarray, n_terms: int):
        self._entries = np.append(
            np.sort(terms.astype(np.int64) * _TERM_STRIDE + positions),
            (n_terms + 1) * _TERM_STRIDE,
        )
        self._firsts = np.searchsorted(
            self._entries, np.arange(n_terms + 1) * _TERM_STRIDE
        )
        self._counts = np.diff(self._firsts)

    def matches(
        self, phrases: Phrases, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as (items, starts, ends). Terms must be in order, with up to ``slop`` in between."""
        n_missing = np.concatenate(([0], np.cumsum(self._counts[phrases.terms] == 0)))
        has_all_terms = (
            n_missing[phrases.starts + phrases.lengths] == n_missing[phrases.starts]
        )
        for length in np.unique(phrases.lengths[has_all_terms]):
            phrase_idx = np.flatnonzero(has_all_terms & (phrases.lengths == length))
            for batch in (
                phrase_idx[chunk]
                for chunk in slice_by_size(phrases.lengths[phrase_idx], _BATCH_SIZE)
            ):
                terms = phrases.terms[
                    phrases.starts[batch, None] + np.arange(length)
                ].astype(np.int64)
                for chunk in slice_by_size(
                    self._counts[terms].min(axis=1) * (slop + 1), _BATCH_SIZE
                ):
                    rows, starts, ends = self._intersect(terms[chunk], slop)
                    yield phrases.items[batch[chunk][rows]], starts, ends

    def _intersect(
        self, terms: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match equal-length phrases by intersecting posting lists, from the rarest term to the most frequent."""
        frequency_order = np.argsort(self._counts[terms], axis=1)
        rarest = terms[np.arange(len(terms)), frequency_order[:, 0]]
        rows, posting_idx = expand_counts(self._counts[rarest])
        starts = (
            self._entries[self._firsts[rarest][rows] + posting_idx] % _TERM_STRIDE
            - frequency_order[rows, 0]
        )
        # Intervening words can move the start of the phrase up to slop positions earlier.
        rows = np.repeat(rows, slop + 1)
        starts = (starts[:, None] - np.arange(slop + 1)).ravel()
        rows = rows[starts >= 0]
        starts = starts[starts >= 0]
        for offsets in frequency_order.T[1:]:
            expected = starts + offsets[rows]
            within_slop = (
                self._next(terms[rows, offsets[rows]], expected) <= expected + slop
            )
            rows = rows[within_slop]
            starts = starts[within_slop]
        if not slop:
            return rows, starts, starts + terms.shape[1]
        # Each term is within slop of its expected position, but the term order still needs checking.
        ends = starts
        for offset, current_terms in enumerate(terms.T):
            ends = self._next(current_terms[rows], ends) + 1
            in_order = ends <= starts + offset + 1 + (slop if offset else 0)
            rows = rows[in_order]
            starts = starts[in_order]
            ends = ends[in_order]
        return rows, starts, ends

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value far past the segment end if none."""
        return (
            self._entries[
                np.searchsorted(self._entries, terms * _TERM_STRIDE + positions)
            ]
            - terms * _TERM_STRIDE
        )
