"""Simple-8b encoding (Anh and Moffat, 2010) of unsigned 32-bit token ids.

The top 4 bits of a 64-bit word select how the other 60 are split into equal-width slots, least significant first.
Token ids have no long runs of zeros, so the two run-length selectors are repurposed as escapes: one id per word may
overflow its slot, and the bits above the slots store its index and high bits. This prevents a single rare token from
forcing wider slots for all its neighbours.

Ids are packed in word-aligned blocks. Given the block offsets, any range of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from frontage.llm.ragged import Ragged, bounds_of

PAYLOAD_BITS = 60
BLOCK_IDS = 1024


class Layout(NamedTuple):
    count: int
    bits: int
    escape_place_bits: int = 0

    @property
    def escaped_bits(self) -> int:
        """The maximum bit width of an escaped id."""
        return PAYLOAD_BITS - (self.count - 1) * self.bits - self.escape_place_bits


# Layouts indexed by selector: two escape layouts, then the 14 standard Simple-8b layouts.
LAYOUTS = [Layout(4, 13, 2), Layout(5, 10, 3)] + [
    Layout(count, PAYLOAD_BITS // count)
    for count in (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
]
IDS_PER_SELECTOR = np.array([layout.count for layout in LAYOUTS], np.uint8)
ESCAPE_SELECTORS, SINGLE_SELECTOR = (0, 1), 15
# Inserted after each block during packing. It fits no multi-id layout, so no word can cross a block boundary.
SENTINEL_ID = np.uint32(2**32 - 1)


def pack(ids: np.ndarray, block_size: int = BLOCK_IDS) -> tuple[Ragged, np.ndarray]:
    """Greedily pack as many ids as possible into each word, and return each block's words and id count."""
    sizes = np.diff(np.arange(0, len(ids), block_size), append=len(ids))
    sentinel_positions = np.cumsum(sizes + 1) - 1
    delimited_ids = np.insert(ids.astype(np.uint32), np.cumsum(sizes), SENTINEL_ID)
    selectors = _best_selectors(delimited_ids)

    steps = IDS_PER_SELECTOR.take(selectors)
    steps[sentinel_positions] = 0
    is_word_start = np.zeros(len(delimited_ids), bool)
    cursors = sentinel_positions - sizes
    while not np.array_equal(cursors, sentinel_positions):
        is_word_start[cursors] = True
        cursors += steps[cursors]
    is_word_start[sentinel_positions] = False
    starts = np.flatnonzero(is_word_start)

    selectors = selectors[starts]
    words = np.zeros(len(starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        slots = delimited_ids.take(
            starts[word_indices] + np.arange(LAYOUTS[selector].count)[:, None]
        )
        words[word_indices] = (
            _pack_slots(slots, LAYOUTS[selector]) | selector << PAYLOAD_BITS
        )
    return (
        Ragged(words, np.append(0, np.searchsorted(starts, sentinel_positions))),
        sizes,
    )


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode complete blocks into ids. Words that share a selector are decoded in one vectorized step."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = bounds_of(IDS_PER_SELECTOR.take(selectors))
    ids = np.zeros(starts[-1], "<u4")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        ids[starts[word_indices] + np.arange(LAYOUTS[selector].count)[:, None]] = (
            _unpack_slots(words[word_indices], LAYOUTS[selector])
        )
    return ids


def _best_selectors(ids: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most ids starting at each position."""
    size = len(ids)
    ids = np.append(ids, np.full(PAYLOAD_BITS, SENTINEL_ID))
    selectors = np.full(size, SINGLE_SELECTOR, np.uint8)
    window_max = ids[:size].copy()
    window_size = 1
    # If a standard layout fits, so do all those with fewer slots, so counting the fits gives the best selector.
    for layout in reversed(LAYOUTS[len(ESCAPE_SELECTORS) : SINGLE_SELECTOR]):
        for offset in range(window_size, layout.count):
            np.maximum(window_max, ids[offset : offset + size], out=window_max)
        window_size = layout.count
        fits = window_max < 1 << layout.bits
        if not fits.any():
            break
        selectors -= fits

    standard_counts = IDS_PER_SELECTOR.take(selectors)
    for selector in ESCAPE_SELECTORS:
        layout = LAYOUTS[selector]
        overflows = (ids >= 1 << layout.bits).view(np.uint8) + (
            ids >= 1 << layout.escaped_bits
        )
        fits = (
            sum(overflows[offset : offset + size] for offset in range(layout.count))
            <= 1
        )
        selectors[fits & (standard_counts < layout.count)] = selector
    return selectors


def _shifts(layout: Layout) -> np.ndarray:
    return np.arange(layout.count, dtype=np.uint64)[:, None] * layout.bits


def _pack_slots(slots: np.ndarray, layout: Layout) -> np.ndarray:
    if not layout.escape_place_bits:
        return np.bitwise_or.reduce(slots << _shifts(layout))
    words = np.bitwise_or.reduce((slots & (1 << layout.bits) - 1) << _shifts(layout))
    escapes = (
        slots.max(axis=0) >> layout.bits
    ) << layout.escape_place_bits | slots.argmax(axis=0)
    return words | escapes.astype(np.uint64) << layout.count * layout.bits


def _unpack_slots(words: np.ndarray, layout: Layout) -> np.ndarray:
    slots = words >> _shifts(layout) & (1 << layout.bits) - 1
    if layout.escape_place_bits:
        escapes = (words & (1 << PAYLOAD_BITS) - 1) >> layout.count * layout.bits
        slot_indices = (escapes & (1 << layout.escape_place_bits) - 1).astype(np.int64)
        slots[slot_indices, np.arange(len(words))] |= (
            escapes >> layout.escape_place_bits << layout.bits
        )
    return slots.astype(np.uint32)
