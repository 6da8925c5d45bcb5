"""Naive reference implementations of the library's distributed algorithms."""

from collections import defaultdict


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance in code points."""
    current_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_row, current_row = current_row, [i]
        for j, char_b in enumerate(b):
            current_row.append(
                min(
                    previous_row[j] + (char_a != char_b),
                    previous_row[j + 1] + 1,
                    current_row[j] + 1,
                )
            )
    return current_row[-1]


def label_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for root in sorted(neighbours):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in roots:
                roots[node] = root
                frontier.extend(neighbours[node])
    return roots
