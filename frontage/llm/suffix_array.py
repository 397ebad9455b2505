"""Suffix array construction over tokenized pages, and detection of long substrings repeated across pages."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from frontage.llm.ragged import (
    Ragged,
    bounds_of,
    window_coverage_mask,
    distinct,
    run_starts,
)


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(tokens)
    order = np.argsort(tokens)
    rank = np.full(size + 1, -1)
    tied = np.arange(size)
    is_group_start = run_starts(tokens[order])
    prefix_length = 1
    while len(tied):
        rank[order[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = order[tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        key_order = np.argsort(keys, kind="stable")
        order[tied], is_group_start, prefix_length = (
            suffixes[key_order],
            run_starts(keys[key_order]),
            2 * prefix_length,
        )
    return order


@dataclass(frozen=True)
class RepeatedSubstrings:
    """All occurrences of repeated substrings of ``length`` tokens. Longer repeats appear as overlapping occurrences.

    Occurrence ``i`` has substring id ``substrings[i]``, starts at offset ``starts[i]`` and is on page ``pages[i]``.
    """

    length: int
    tokens: int
    starts: np.ndarray
    substrings: np.ndarray
    pages: np.ndarray

    @classmethod
    def among(cls, pages: Ragged, length: int) -> Self:
        """Find repeats by comparing the prefixes of adjacent suffix array entries. Repeats never span pages."""
        tokens, page_ids = pages.values, pages.rows()
        order = suffix_array(tokens)
        order = order[order + length <= pages.bounds[page_ids[order] + 1]]
        match_ranks = np.arange(max(len(order) - 1, 0))
        for offset in reversed(range(length)):
            match_ranks = match_ranks[
                tokens[order[match_ranks] + offset]
                == tokens[order[match_ranks + 1] + offset]
            ]
        matches_prev = np.zeros(len(order), bool)
        matches_prev[match_ranks + 1] = True
        ranks = distinct(np.concatenate([match_ranks, match_ranks + 1]))
        return cls(
            length,
            len(tokens),
            order[ranks],
            np.cumsum(~matches_prev[ranks]) - 1,
            page_ids[order[ranks]],
        )

    def page_counts(self, page_mask: np.ndarray) -> np.ndarray:
        """Count the distinct pages containing each substring, among the pages selected by ``page_mask``."""
        substrings, pages = np.divmod(
            distinct(self.substrings * len(page_mask) + self.pages), len(page_mask)
        )
        return np.bincount(substrings, page_mask[pages])

    def spread(self, page_mask: np.ndarray) -> np.ndarray:
        """Return the :meth:`page_counts` value for each occurrence's substring."""
        return self.page_counts(page_mask)[self.substrings]

    def cover(self, occurrence_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens covered by the selected occurrences."""
        return window_coverage_mask(
            self.starts[occurrence_mask], self.length, self.tokens
        )

    def covered_between(
        self, bounds: np.ndarray, occurrence_mask: np.ndarray
    ) -> np.ndarray:
        """Count the tokens in :meth:`cover` between consecutive ``bounds``, without scanning all tokens."""
        starts = np.sort(np.append(-self.length, self.starts[occurrence_mask]))
        # Truncate each occurrence at the start of the next to avoid double-counting tokens.
        widths = np.minimum(np.diff(starts, append=self.tokens), self.length)
        last = np.searchsorted(starts, bounds) - 1
        return np.diff(
            bounds_of(widths)[last] + np.minimum(bounds - starts[last], widths[last])
        )
