"""Split texts into fragments so that equal substrings always share an anchor (minimizer).

A window is any substring of the minimum repeat length. Its anchor is the lowest-hashing substring
of about half that length (Roberts et al., "Reducing Storage Requirements for Biological Sequence
Comparison", 2004). Adjacent windows usually share an anchor, and each such run of windows forms a
fragment. Every window of a text belongs to exactly one fragment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rxveil.llm.suffix_array import DIVERSE, concat_ranges

# Texts of any length are hashed in fixed-size blocks (slabs) that fit in the CPU cache.
SLAB_BITS = 15
SLAB = 1 << SLAB_BITS
POSITION_MASK = np.uint64(2 * SLAB - 1)
# The 64-bit golden ratio constant, a standard odd multiplier for hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's first and last window offsets, anchor offset and hash."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    hashes: np.ndarray

    def where(self, mask: np.ndarray) -> "Fragments":
        """Return the fragments selected by ``mask``."""
        return Fragments(*(field[mask] for field in self))

    def window_by_window(self) -> "Fragments":
        """Explode the fragments into one fragment per window."""
        window_counts = self.last - self.first + 1
        starts = concat_ranges(self.first, window_counts)
        return Fragments(
            starts, starts, *(np.repeat(field, window_counts) for field in self[2:])
        )


@dataclass(frozen=True)
class AnchorConfig:
    """Window, anchor and fragment sizes derived from a ``window`` length."""

    window: int

    def __post_init__(self):
        if not 8 <= self.window <= 480:
            raise ValueError("the shortest repeat must be 8 to 480 bytes long")

    @property
    def anchor_bytes(self) -> int:
        """Anchor length in bytes: about half a window, in whole 8-byte words."""
        return 8 * max(self.window // 16, 1)

    @property
    def reach(self) -> int:
        """Maximum number of bytes a window can extend on either side of its anchor."""
        return self.window - self.anchor_bytes

    @property
    def width(self) -> int:
        """Maximum fragment length in bytes."""
        return self.window + self.reach

    def fragments(self, data: np.ndarray, is_window: np.ndarray) -> Iterator[Fragments]:
        """Yield fragments block by block for the windows starting where ``is_window`` is true."""
        for block_start in range(0, len(data) - self.window + 1, SLAB):
            # Blocks overlap so that each fragment is fully contained in the block where it starts.
            offset = max(block_start - 1, 0)
            hashes = self._hashes(data[offset : block_start + SLAB + self.width])
            anchors = self._lowest(hashes)
            anchors[~is_window[offset : offset + len(anchors)]] = -1
            first = np.flatnonzero(np.diff(anchors, prepend=-2))
            last = np.append(first[1:], len(anchors)) - 1
            anchor = anchors[first]
            candidates = Fragments(
                first + offset, last + offset, anchor + offset, hashes[anchor]
            )
            yield candidates.where(
                (anchor >= 0)
                & (candidates.first >> SLAB_BITS == block_start >> SLAB_BITS)
            )

    def spell(self, padded: np.ndarray, fragments: Fragments) -> np.ndarray:
        """Encode each fragment as a row of bytes, so that equal fragments have equal rows.

        The text is aligned on the anchor and zero-padded. The last two bytes hold the column
        indices of the first and last windows. ``padded`` needs ``reach`` extra bytes at each end.
        """
        origin = fragments.anchor - self.reach
        first, last = (
            (position - origin).astype(np.int16)[:, None] for position in fragments[:2]
        )
        columns = np.arange(self.width, dtype=np.int16)
        in_fragment = (columns >= first) & (columns < last + self.window)
        text = sliding_window_view(padded, self.width)[fragments.anchor] * in_fragment
        return np.hstack([text, first.astype(np.uint8), last.astype(np.uint8)])

    def anchor_hashes(self, encoded: np.ndarray) -> np.ndarray:
        """Return the anchor hash of each encoded fragment."""
        anchors = np.ascontiguousarray(encoded[:, self.reach : self.window])
        return hash_words(list(anchors.view("<u8").T))

    def possible_starts(self, encoded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fragment and column indices of windows where a maximal repeat could start.

        If all fragments sharing an anchor have the same byte before a column, no repeat starting
        there is left-maximal. Pruning these keeps most windows out of the suffix array.
        """
        columns = np.arange(self.reach + 1, dtype=np.int16)
        first, last = encoded[:, -2:-1], encoded[:, -1:]
        is_window = (columns >= first) & (columns <= last)
        preceding = np.where(
            columns > first, encoded[:, columns - 1], np.int16(DIVERSE)
        )
        _, group_ids, group_sizes = np.unique(
            self.anchor_hashes(encoded), return_inverse=True, return_counts=True
        )
        order = np.argsort(group_ids)
        starts = np.cumsum(group_sizes) - group_sizes
        min_byte = np.minimum.reduceat(
            np.where(is_window, preceding, 256)[order], starts
        )
        max_byte = np.maximum.reduceat(
            np.where(is_window, preceding, DIVERSE)[order], starts
        )
        return np.nonzero(
            is_window & ((min_byte != max_byte) | (min_byte == DIVERSE))[group_ids]
        )

    def suffixes(
        self, encoded: np.ndarray, fragment_idx: np.ndarray, column_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return zero-padded suffixes at the given indices, their lengths and preceding bytes."""
        text = np.pad(encoded[:, :-2], ((0, 0), (0, self.reach)))
        first, last = encoded[fragment_idx, -2:].astype(np.int64).T
        return (
            sliding_window_view(text, self.width, axis=1)[fragment_idx, column_idx],
            last + self.window - column_idx,
            np.where(
                column_idx > first,
                text[fragment_idx, column_idx - 1],
                np.int16(DIVERSE),
            ),
        )

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
        count = len(data) - self.anchor_bytes + 1
        return hash_words(
            [
                words[offset : offset + count]
                for offset in range(0, self.anchor_bytes, 8)
            ]
        )

    def _lowest(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each window's minimum hash, taking the leftmost on ties."""
        minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span <= self.reach:
            step = min(span, self.reach + 1 - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return (minima & POSITION_MASK).astype(np.int64)


def hash_words(words: list[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays of 64-bit words element-wise into 64-bit hashes."""
    hashes = np.full(len(words[0]), MULTIPLIER)
    for word in words:
        hashes ^= word
        hashes *= MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes
