"""Enhanced suffix array construction and LCP-interval tree traversal for one bucket of suffixes.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (2004).
"""

from collections.abc import Iterator, Sequence

import numpy as np

# Sentinel for the preceding byte when a suffix has none or an interval is left-diverse.
DIVERSE = -1


def enhanced_suffix_array(
    suffixes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array of zero-padded byte rows."""
    tie_break = lengths.astype(">u2").view(np.uint8).reshape(-1, 2)
    order = np.argsort(
        rows_to_byte_keys(np.hstack([suffixes, tie_break])), kind="stable"
    )
    rows, lengths = suffixes[order], lengths[order]
    mismatches = rows[1:] != rows[:-1]
    match_lengths = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]
    )
    lcp = np.minimum(match_lengths, np.minimum(lengths[1:], lengths[:-1]))
    return order, np.concatenate([[0], lcp])[: len(order)]


def find_maximal_intervals(
    lcp: Sequence[int], preceding_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, start, end)`` for each interval of sorted suffixes that is a maximal repeat.

    A node of the LCP-interval tree holds all suffixes that share a prefix and then diverge, so the
    prefix is right-maximal. It is also left-maximal if their ``preceding_bytes`` differ. The stack
    holds the path to the current suffix; a popped node propagates its preceding byte, or
    ``DIVERSE``, to its parent.
    """
    stack = [[0, 0, DIVERSE]]
    for end, (next_lcp, left_byte) in enumerate(
        zip([*lcp[1:], 0], preceding_bytes), start=1
    ):
        start = end - 1
        while next_lcp < stack[-1][0]:
            length, start, interval_left_byte = stack.pop()
            if left_byte != interval_left_byte:
                left_byte = DIVERSE
            if left_byte == DIVERSE:
                yield length, start, end
        if next_lcp > stack[-1][0]:
            stack.append([next_lcp, start, left_byte])
        elif left_byte != stack[-1][2]:
            stack[-1][2] = DIVERSE


def rows_to_byte_keys(rows: np.ndarray) -> np.ndarray:
    """View each row of a byte matrix as a single key that NumPy compares bytewise."""
    return np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel()


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
