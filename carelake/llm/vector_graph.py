"""A robust-pruned neighbour graph over unit vectors, and beam search on it; all points move in step."""

from __future__ import annotations

import numpy as np

DEGREE, BEAM, SLACK = 24, 48, 1.2
#: Searches that run together.
TOGETHER = 1000


def beam_search(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest points that a greedy walk from point 0 meets for each query, nearest first.

    Each step looks at the neighbours of every query's nearest point that has not been looked at. Returns point
    numbers (-1: none) and distances.
    """
    n = len(queries)
    row = np.arange(n)
    seen = np.zeros((n, len(vectors)), bool)
    seen[:, 0] = True
    points = np.full((n, beam), -1)
    points[:, 0] = 0
    far = np.full((n, beam), np.inf, np.float32)
    far[:, 0] = 1 - queries @ vectors[0]
    done = points < 0
    while True:
        waiting = np.where(done, np.inf, far)
        pick = waiting.argmin(1)
        live = np.isfinite(waiting[row, pick])
        if not live.any():
            return points, far
        done[row, pick] = True
        near = edges[points[row, pick]]
        new = (near >= 0) & ~seen[row[:, None], near] & live[:, None]
        seen[np.broadcast_to(row[:, None], near.shape)[new], near[new]] = True
        gap = np.where(new, 1 - np.einsum("qrd,qd->qr", vectors[near], queries), np.inf).astype(np.float32)
        points = np.concatenate([points, np.where(new, near, -1)], 1)
        far = np.concatenate([far, gap], 1)
        done = np.concatenate([done, ~new], 1)
        order = np.argsort(far, 1, kind="stable")[:, :beam]
        points, far, done = (np.take_along_axis(x, order, 1) for x in (points, far, done))


def prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, slack: float) -> np.ndarray:
    """Up to ``DEGREE`` neighbours of each point in ``own``: the nearest candidate, then the nearest one that no
    chosen neighbour is ``slack`` times closer to, and so on; so edges lead in different directions."""
    candidates = np.sort(candidates, 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    there = vectors[candidates]
    gap = 1 - np.einsum("pcd,pd->pc", there, vectors[own])
    gap[(candidates < 0) | (candidates == own[:, None])] = np.inf
    open_ = np.isfinite(gap)
    chosen = np.full((len(own), DEGREE), -1)
    row = np.arange(len(own))
    for k in range(DEGREE):
        pick = np.where(open_, gap, np.inf).argmin(1)
        live = open_[row, pick]
        if not live.any():
            break
        chosen[live, k] = candidates[row, pick][live]
        between = 1 - np.einsum("pcd,pd->pc", there, there[row, pick])
        open_ &= ~((slack * between <= gap) & live[:, None])
        open_[row, pick] = False
    return chosen


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of every point (-1: none). Starts from random edges and improves them in two rounds: a search finds
    each point's surroundings, pruning keeps the useful edges, and these are also entered backwards."""
    n = len(vectors)
    edges = np.random.default_rng(n).integers(0, n, (n, DEGREE))
    for slack in (1.0, SLACK):
        for start in range(0, n, TOGETHER):
            own = np.arange(start, min(start + TOGETHER, n))
            found, _ = beam_search(vectors, edges, vectors[own], BEAM)
            edges[own] = prune(vectors, own, np.concatenate([found, edges[own]], 1), slack)
        ends = edges.ravel()
        begins = np.repeat(np.arange(n), DEGREE)[ends >= 0]
        ends = ends[ends >= 0]
        order = np.argsort(ends, kind="stable")
        place = np.arange(len(ends)) - np.searchsorted(ends[order], ends[order])
        backwards = np.full((n, 2 * DEGREE), -1)
        fits = place < 2 * DEGREE
        backwards[ends[order][fits], place[fits]] = begins[order][fits]
        for start in range(0, n, TOGETHER):
            own = np.arange(start, min(start + TOGETHER, n))
            edges[own] = prune(vectors, own, np.concatenate([edges[own], backwards[own]], 1), slack)
    return edges
