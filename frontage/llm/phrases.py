"""Exact matching of texts against a large set of phrases."""

from collections.abc import Iterator

import numpy as np

from frontage.llm.ragged import Ragged, ranges
from frontage.llm.words import hash_to_bucket, hash_windows


class PhraseIndex:
    """An index of ``length``-word phrases hashed by :func:`hash_windows`. ``hashes[i]`` belongs to ``owners[i]``."""

    def __init__(self, length: int, hashes: np.ndarray, owners: np.ndarray):
        order = np.argsort(hashes)
        self.length = length
        self.hashes = hashes[order]
        self.owners = owners[order]
        self.bits = len(hashes).bit_length() + 4
        self.may_be_phrase = np.zeros(1 << self.bits, bool)
        self.may_be_phrase[hash_to_bucket(hashes, self.bits)] = True

    def search(self, texts: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, word offset, owner) for the first match of each owner's phrases in each text."""
        hashes = hash_windows(texts.values, self.length)
        offsets = np.flatnonzero(
            self.may_be_phrase.take(hash_to_bucket(hashes, self.bits))
        )
        lower = np.searchsorted(self.hashes, hashes[offsets])
        rows = np.searchsorted(texts.bounds, offsets, "right") - 1
        offsets = offsets[
            (self.hashes.take(lower, mode="clip") == hashes[offsets])
            & (offsets + self.length <= texts.bounds[rows + 1])
        ]
        matches_by_text = Ragged(offsets, np.searchsorted(offsets, texts.bounds))
        for row in np.flatnonzero(matches_by_text.lengths):
            _, unique_indices = np.unique(
                hashes[matches_by_text[row]], return_index=True
            )
            starts = matches_by_text[row][np.sort(unique_indices)]
            lower, upper = (
                np.searchsorted(self.hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            owners, first_match_indices = np.unique(
                self.owners[ranges(lower, upper - lower)], return_index=True
            )
            for start, owner in zip(
                np.repeat(starts, upper - lower)[first_match_indices], owners
            ):
                yield row, start - texts.bounds[row], owner
