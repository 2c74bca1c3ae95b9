"""Joining sets by Jaccard similarity with a tree of signatures, inside one task."""

from __future__ import annotations

import numpy as np

LEAF = 16


def links_between(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever sets are connected by a Jaccard similarity of ``percent`` or more.

    ``sets`` holds the elements that may be shared, ``sizes`` the full sizes. Sets are sorted by size and gathered
    under a binary tree. A tree node holds the bitmap of all elements below it and its range of sizes. Two nodes
    are compared only if their sizes and common bits allow a similar pair, and if their sets are not all connected
    yet; so large groups of copies take few comparisons.
    """
    order = np.argsort(sizes, kind="stable")
    size = sizes[order]
    counts = [len(sets[k]) for k in order]
    _, dense = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    elements = np.split(dense, np.cumsum(counts)[:-1])
    universe = int(dense.max()) + 1 if len(dense) else 1
    group = np.arange(len(order))
    links: list[tuple[int, int]] = []
    bitmaps: dict[tuple[int, int], np.ndarray] = {}

    def bitmap(begin: int, end: int) -> np.ndarray:
        if (begin, end) not in bitmaps:
            if end - begin <= LEAF:
                bits = np.zeros(universe, bool)
                for k in range(begin, end):
                    bits[elements[k]] = True
                bitmaps[begin, end] = np.packbits(bits)
            else:
                middle = (begin + end) // 2
                bitmaps[begin, end] = bitmap(begin, middle) | bitmap(middle, end)
        return bitmaps[begin, end]

    def similar(common: int, x: int, y: int) -> bool:
        return (100 + percent) * common >= percent * (x + y)

    def may_match(x: tuple[int, int], y: tuple[int, int]) -> bool:
        if 100 * size[x[1] - 1] < percent * size[y[0]] or 100 * size[y[1] - 1] < percent * size[x[0]]:
            return False
        common = int(np.bitwise_count(bitmap(*x) & bitmap(*y)).sum())
        return similar(common, int(size[x[0]]), int(size[y[0]]))

    def compare(x: tuple[int, int], y: tuple[int, int]) -> None:
        for a in range(*x):
            later = [b for b in range(max(y[0], a + 1), y[1]) if group[b] != group[a]]
            if not later:
                continue
            mine = np.zeros(universe, bool)
            mine[elements[a]] = True
            for b in later:
                common = int(np.count_nonzero(mine[elements[b]]))
                if group[a] != group[b] and similar(common, int(size[a]), int(size[b])):
                    group[group == group[b]] = group[a]
                    links.append((int(order[a]), int(order[b])))

    def traverse(x: tuple[int, int], y: tuple[int, int]) -> None:
        one = group[x[0]]
        if (group[x[0] : x[1]] == one).all() and (group[y[0] : y[1]] == one).all():
            return
        if x != y and not may_match(x, y):
            return
        halves = [
            [node] if node[1] - node[0] <= LEAF else [(node[0], sum(node) // 2), (sum(node) // 2, node[1])]
            for node in (x, y)
        ]
        if len(halves[0]) == len(halves[1]) == 1:
            compare(x, y)
        elif x == y:
            left, right = halves[0]
            traverse(left, left)
            traverse(right, right)
            traverse(left, right)
        else:
            for a in halves[0]:
                for b in halves[1]:
                    traverse(a, b)

    if len(order) > 1:
        traverse((0, len(order)), (0, len(order)))
    return links
