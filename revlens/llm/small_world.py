"""Hierarchical navigable small-world graphs over unit vectors, built and searched in batches.

Vectors are in random order, and each level holds the first part of the level
below it. A search keeps, for each query, a beam of the closest nodes seen, and
looks at the neighbours of those not looked at yet. All queries of a batch take
their steps together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Links of a node, on level 0 twice as many; each level has this part of the nodes below.
LINKS = 12
BUILD_BEAM = 48
BATCH = 512
#: Nodes of the beam whose neighbours are looked at in one step.
STEP = 4


class Graph(NamedTuple):
    """Unit vectors and, for each level from 0 up, the neighbours of its nodes (-1: none)."""

    vectors: np.ndarray
    levels: list[np.ndarray]


def _ordered(ids: np.ndarray, close: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The closest of each row, in order."""
    if ids.shape[1] > most:
        part = np.argpartition(-close, most - 1, 1)[:, :most]
        ids, close = np.take_along_axis(ids, part, 1), np.take_along_axis(close, part, 1)
    order = np.argsort(-close, 1)
    return np.take_along_axis(ids, order, 1), np.take_along_axis(close, order, 1)


def _search_level(vectors: np.ndarray, links: np.ndarray, n: int, queries: np.ndarray, starts: np.ndarray,
                  beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` closest of a level's first n nodes found for each query, and their cosines; -1 fills up."""
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True
    np.put_along_axis(seen, starts, True, 1)
    close = np.where(starts == n, -2, np.einsum("bkd,bd->bk", vectors[np.minimum(starts, n - 1)], queries))
    wider = ((0, 0), (0, max(0, beam - starts.shape[1])))
    ids, close = _ordered(np.pad(starts, wider, constant_values=n), np.pad(close, wider, constant_values=-2), beam)
    fresh = ids < n
    while True:
        active = np.flatnonzero(fresh.any(1))
        if not len(active):
            return np.where(close > -2, ids, -1), close
        now_ids, now_close, now_fresh = ids[active], close[active], fresh[active]
        first = np.argsort(~now_fresh, 1, kind="stable")[:, :STEP]
        nodes = np.where(np.take_along_axis(now_fresh, first, 1), np.take_along_axis(now_ids, first, 1), n)
        np.put_along_axis(now_fresh, first, False, 1)
        near = np.where(nodes[:, :, None] < n, links[np.minimum(nodes, n - 1)], -1).reshape(len(active), -1)
        near = np.sort(np.where(near < 0, n, near), 1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = n
        near[seen[active[:, None], near]] = n
        seen[active[:, None], near] = True
        row, at = np.nonzero(near < n)
        found = np.full(near.shape, -2, np.float32)
        found[row, at] = np.einsum("kd,kd->k", vectors[near[row, at]], queries[active[row]])
        both_ids = np.concatenate([now_ids, near], 1)
        both_close = np.concatenate([now_close, found], 1)
        both_fresh = np.concatenate([now_fresh, near < n], 1)
        part = np.argsort(-both_close, 1)[:, :beam]
        ids[active], close[active], fresh[active] = (
            np.take_along_axis(a, part, 1) for a in (both_ids, both_close, both_fresh))


def _choose(vectors: np.ndarray, ids: np.ndarray, close: np.ndarray, most: int) -> np.ndarray:
    """Up to `most` neighbours from each row of ordered candidates.

    One is taken first if it is closer to the node than to any taken before it,
    so that links lead in all directions; the closest others fill the rest.
    """
    ids, close = (np.pad(a, ((0, 0), (0, max(0, most - a.shape[1]))), constant_values=-1) for a in (ids, close))
    known = ids >= 0
    spread = vectors[ids]
    between = spread @ spread.transpose(0, 2, 1)
    taken = np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        rival = np.where(taken[:, :i], between[:, i, :i], -2).max(1, initial=-2)
        taken[:, i] = known[:, i] & (close[:, i] > rival) & (taken[:, :i].sum(1) < most)
    order = np.argsort(np.where(taken, 0, np.where(known, 1, 2)), 1, kind="stable")[:, :most]
    return np.where(np.take_along_axis(known, order, 1), np.take_along_axis(ids, order, 1), -1)


def _entries(vectors: np.ndarray, upper: list[np.ndarray], queries: np.ndarray, beam: int) -> np.ndarray:
    """Where to start on the level below the `upper` ones (lowest first)."""
    starts = np.zeros((len(queries), 1), np.int64)
    for links in reversed(upper):
        ids, _ = _search_level(vectors, links, len(links), queries, starts, beam)
        starts = np.where(ids < 0, ids[:, :1], ids)
        starts = starts[:, :beam]
        starts = np.sort(starts, 1)
        starts[:, 1:][starts[:, 1:] == starts[:, :-1]] = -1
    return starts


def _build_level(vectors: np.ndarray, n: int, upper: list[np.ndarray], most: int) -> np.ndarray:
    """Neighbours of the first n vectors among each other, added in batches that search what is there."""
    links = np.full((n, most), -1, np.int32)
    done = 0
    while done < n:
        new = np.arange(done, min(n, done + min(BATCH, max(done, LINKS))))
        queries = vectors[new]
        among = queries @ queries.T
        np.fill_diagonal(among, -2)
        ids, close = np.broadcast_to(new, among.shape), among
        if done:
            starts = _entries(vectors, upper, queries, 4)
            starts = np.where((starts < 0) | (starts >= done), done, starts)
            starts = np.concatenate([starts, np.zeros((len(new), 1), np.int64)], 1)
            starts[:, :-1][starts[:, :-1] == 0] = done
            old_ids, old_close = _search_level(vectors, links[:done], done, queries, starts, BUILD_BEAM)
            ids, close = np.concatenate([old_ids, ids], 1), np.concatenate([old_close, close], 1)
        ids, close = _ordered(np.array(ids), close, BUILD_BEAM)
        links[new] = _choose(vectors, np.where(close > -2, ids, -1), close, most)
        _link_back(vectors, links, new)
        done += len(new)
    return links


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Give the neighbours of new nodes links to them; a node with too many keeps a choice."""
    row, slot = np.nonzero(links[new] >= 0)
    target, source = links[new[row], slot], new[row]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    for start in range(0, len(nodes), BATCH):
        some = slice(start, start + BATCH)
        width = counts[some].max()
        added = np.full((len(nodes[some]), width), -1)
        for i in range(width):
            has = counts[some] > i
            added[has, i] = source[first[some][has] + i]
        ids = np.sort(np.concatenate([links[nodes[some]], added], 1), 1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        close = np.where(ids < 0, -2, np.einsum("bkd,bd->bk", vectors[ids], vectors[nodes[some]]))
        ids, close = _ordered(ids, close, BUILD_BEAM)
        links[nodes[some]] = _choose(vectors, np.where(close > -2, ids, -1), close, links.shape[1])


def build(vectors: np.ndarray) -> Graph:
    """A graph over unit vectors in random order."""
    sizes = [len(vectors)]
    while sizes[-1] > LINKS * 4:
        sizes.append(-(-sizes[-1] // LINKS))
    upper: list[np.ndarray] = []
    for level in reversed(range(len(sizes))):
        upper.insert(0, _build_level(vectors, sizes[level], upper, LINKS if level else 2 * LINKS))
    return Graph(vectors, upper)


def nearest(graph: Graph, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` closest nodes found for each query, closest first, and their cosines; -1 fills up."""
    n = len(graph.vectors)
    starts = _entries(graph.vectors, graph.levels[1:], queries, 8)
    return _search_level(graph.vectors, graph.levels[0], n, queries, np.where(starts < 0, n, starts), beam)
