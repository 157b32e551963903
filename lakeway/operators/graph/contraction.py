"""Executor-side routines for ``hierarchy``: contract one cell and run batched upward searches through it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np

# Level of the original graph edges, whose ``ref`` is the edge ID.
GROUND = -1
# An arc represents ``hops`` edges. It is a shortcut over its cell's arcs ``first`` and ``second`` or, if those are
# negative, refers to arc ``ref`` of a cell at a lower ``level``. ``tail_round`` and ``head_round`` are the rounds
# in which its endpoints were contracted.
ARC_DTYPE = np.dtype(
    [("tail", "<i8"), ("head", "<i8"), ("cost", "<f8"), ("ref", "<i8")]
    + [
        (name, "<i4")
        for name in ("level", "hops", "first", "second", "tail_round", "head_round")
    ]
)
# A label records that a search reached ``vertex`` from ``parent`` via arc ``ref`` of their cell at ``level``.
LABEL_DTYPE = np.dtype(
    [
        ("vertex", "<i8"),
        ("cost", "<f8"),
        ("parent", "<i8"),
        ("ref", "<i4"),
        ("level", "<i4"),
        ("hops", "<i4"),
    ]
)
# Sentinel round for vertices that are promoted to the next level without being contracted.
UNCONTRACTED = np.iinfo(np.int32).max

# These limits bound task memory and do not affect shortest-path costs.
CHUNK_SLOTS = 1 << 21
_WITNESS_BITS = 22
# Tolerance for rounding error: a path counts as cheaper only if it costs less than this fraction of the other.
_IMPROVEMENT_FACTOR = 1 - 1e-12


def _vertex_offsets(vertex_ids: np.ndarray, size: int) -> np.ndarray:
    """Return the CSR offsets of each vertex's entries in the sorted ``vertex_ids``."""
    return np.append(0, np.cumsum(np.bincount(vertex_ids, minlength=size)))


def _expand_adjacency(
    offsets: np.ndarray, vertices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index into ``vertices`` and the CSR position of every adjacency entry of ``vertices``."""
    starts = offsets[vertices]
    degrees = offsets[vertices + 1] - starts
    vertex_idx = np.repeat(np.arange(len(vertices)), degrees)
    return (
        vertex_idx,
        np.arange(len(vertex_idx))
        + (starts - np.cumsum(degrees) + degrees)[vertex_idx],
    )


def _argmin_by_pair(pair: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Return the index of the cheapest arc for each ``pair``, sorted by pair. Ties keep the first occurrence."""
    order = np.argsort(pair, kind="stable")
    starts = np.diff(pair[order], prepend=-1) != 0
    order = order[
        cost[order]
        == np.minimum.reduceat(cost[order], np.flatnonzero(starts))[
            np.cumsum(starts) - 1
        ]
    ]
    return order[np.diff(pair[order], prepend=-1) != 0]


class _WitnessCache:
    """Cache of witness path costs, keyed by ``tail * size + head``. An eviction at worst leaves a redundant shortcut."""

    def __init__(self, size: int):
        self._size = size
        bits = min(_WITNESS_BITS, 2 * size.bit_length())
        self._pair = np.full(1 << bits, -1)
        self._cost = np.zeros(1 << bits)
        self._mask = (1 << bits) - 1

    def _known(self, pair: np.ndarray) -> np.ndarray:
        slot = pair & self._mask
        return np.where(self._pair[slot] == pair, self._cost[slot], np.inf)

    def record(self, pair: np.ndarray, cost: np.ndarray) -> np.ndarray:
        """Cache the path costs and return a mask of the paths with no known cheaper alternative."""
        slot = pair & self._mask
        cached_cost = self._known(pair)
        improved = np.flatnonzero(cost < cached_cost)
        self._pair[slot[improved]], self._cost[slot[improved]] = pair[improved], np.inf
        improved = improved[self._pair[slot[improved]] == pair[improved]]
        np.minimum.at(self._cost, slot[improved], cost[improved])
        return cached_cost >= cost * _IMPROVEMENT_FACTOR

    def unbeaten(
        self, pair: np.ndarray, cost: np.ndarray, arcs: np.ndarray, arc_cost: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the paths with no cheaper witness made of one of the sorted ``arcs`` and a cached path."""
        (tail, head), (arc_tail, arc_head) = np.divmod(pair, self._size), np.divmod(
            arcs, self._size
        )
        offsets = _vertex_offsets(arc_tail, self._size)
        min_cost = cost.copy()
        for chunk in np.array_split(
            np.arange(len(pair)), 1 + np.diff(offsets)[tail].sum() * 8 // CHUNK_SLOTS
        ):
            tail_idx, arc = _expand_adjacency(offsets, tail[chunk])
            path = chunk[tail_idx]
            np.minimum.at(
                min_cost,
                path,
                arc_cost[arc] + self._known(arc_head[arc] * self._size + head[path]),
            )
        return self.record(pair, min_cost) & (min_cost >= cost * _IMPROVEMENT_FACTOR)


def contract_cell(input_arcs: np.ndarray, boundary_vertices: np.ndarray) -> np.ndarray:
    """Contract interior vertices in rounds, adding shortcuts to preserve shortest-path costs between the rest.

    Roughly one major junction per boundary vertex is also retained, to avoid a shortcut for every boundary pair.
    Returns each vertex's arcs at the time it was contracted, plus the remaining arcs between ``UNCONTRACTED`` vertices.
    """
    # Sort so that arc numbering is deterministic across task retries.
    input_arcs = input_arcs[np.lexsort((input_arcs["ref"], input_arcs["level"]))]
    vertices, endpoints = np.unique(
        np.concatenate([input_arcs["tail"], input_arcs["head"]]), return_inverse=True
    )
    # An odd size spreads the pair keys across the witness cache slots.
    size = len(vertices) | 1
    eligible = np.pad(~np.isin(vertices, boundary_vertices), (0, size - len(vertices)))
    rounds = np.full(size, UNCONTRACTED)
    depth = np.zeros(size)
    tiebreakers = np.random.default_rng(0).permutation(size)
    pair, cost = (
        endpoints[: len(input_arcs)] * size + endpoints[len(input_arcs) :],
        input_arcs["cost"],
    )
    # One row per arc: (hops, first, second) for a shortcut, or (hops, -1, input index) for an input arc.
    lineage = np.column_stack(
        [input_arcs["hops"], np.full(len(input_arcs), -1), np.arange(len(input_arcs))]
    )
    witnesses = _WitnessCache(size)
    finalized = []
    num_finalized = 0
    active = witnesses.record(pair, cost)
    max_junctions = len(vertices) - eligible.sum()

    for round_no in count():
        active = np.flatnonzero(active)[_argmin_by_pair(pair[active], cost[active])]
        pair, cost, lineage = pair[active], cost[active], lineage.take(active, axis=0)
        if eligible.sum() <= max_junctions:
            break
        tail, head = np.divmod(pair, size)
        selected = _select_vertices_to_contract(
            tail, head, eligible, depth, tiebreakers
        )
        rounds[selected], eligible[selected], active = (
            round_no,
            False,
            ~(selected[tail] | selected[head]),
        )

        removed = np.flatnonzero(~active)
        removed = removed[witnesses.unbeaten(pair[removed], cost[removed], pair, cost)]
        in_arcs, out_arcs = (
            removed[selected[head[removed]]],
            removed[selected[tail[removed]]],
        )
        in_arcs = in_arcs[np.argsort(head[in_arcs], kind="stable")]
        np.maximum.at(
            depth,
            np.append(tail[in_arcs], head[out_arcs]),
            depth[np.append(head[in_arcs], tail[out_arcs])] + 1,
        )
        finalized.append(
            [column[np.append(in_arcs, out_arcs)] for column in (pair, cost, lineage)]
        )

        first, second = _expand_adjacency(
            _vertex_offsets(tail[out_arcs], size), head[in_arcs]
        )
        shortcut_pair = (tail[in_arcs] * size)[first] + head[out_arcs][second]
        shortcut_cost = cost[in_arcs][first] + cost[out_arcs][second]
        needed = np.flatnonzero(
            witnesses.record(shortcut_pair, shortcut_cost)
            & (tail[in_arcs][first] != head[out_arcs][second])
        )
        needed = needed[_argmin_by_pair(shortcut_pair[needed], shortcut_cost[needed])]
        needed = needed[
            witnesses.unbeaten(shortcut_pair[needed], shortcut_cost[needed], pair, cost)
        ]
        hops = lineage[in_arcs[first[needed]], 0] + lineage[out_arcs[second[needed]], 0]
        shortcut_lineage = np.column_stack(
            [
                hops,
                num_finalized + first[needed],
                num_finalized + len(in_arcs) + second[needed],
            ]
        )
        pair, cost, lineage = (
            np.append(pair, shortcut_pair[needed]),
            np.append(cost, shortcut_cost[needed]),
            np.vstack([lineage, shortcut_lineage]),
        )
        active = np.append(active, np.ones(len(needed), bool))
        num_finalized = num_finalized + len(removed)

    active = witnesses.unbeaten(pair, cost, pair, cost)
    pair, cost, lineage = map(
        np.concatenate, zip(*finalized, (pair[active], cost[active], lineage[active]))
    )
    (tail, head), (hops, first, second) = np.divmod(pair, size), lineage.T
    arcs = input_arcs[np.where(first < 0, second, 0)]
    arcs["tail"], arcs["head"], arcs["cost"], arcs["hops"] = (
        vertices[tail],
        vertices[head],
        cost,
        hops,
    )
    arcs["first"], arcs["second"] = first, np.where(first < 0, -1, second)
    arcs["tail_round"], arcs["head_round"] = rounds[tail], rounds[head]
    return arcs


def _select_vertices_to_contract(
    tail: np.ndarray,
    head: np.ndarray,
    eligible: np.ndarray,
    depth: np.ndarray,
    tiebreakers: np.ndarray,
) -> np.ndarray:
    """Return a mask selecting an independent set of ``eligible`` vertices with low degree and depth.

    A vertex is selected if its importance is at most the median and below that of every eligible neighbour.
    """
    degree_product = np.bincount(tail, minlength=len(eligible)) * np.bincount(
        head, minlength=len(eligible)
    )
    importance = (2 * np.sqrt(degree_product) + depth / 2).astype(np.int64) * len(
        eligible
    ) + tiebreakers
    selected = eligible & (importance <= np.median(importance[eligible]))
    selected[
        np.where(importance[tail] > importance[head], tail, head)[
            eligible[tail] & eligible[head]
        ]
    ] = False
    return selected


def search_cell_upward(
    arcs: np.ndarray, level: int, searches: list[np.ndarray], backward: bool
) -> Iterator[np.ndarray]:
    """Relax the arcs to later-contracted vertices and yield each search's labels, sorted by vertex.

    A label is pruned if an arc from a later-contracted vertex reaches it at a lower cost (stall-on-demand),
    since no shortest path can use it.
    """
    start, end = ("head", "tail") if backward else ("tail", "head")
    vertices, endpoints = np.unique(
        np.concatenate([arcs[start], arcs[end]]), return_inverse=True
    )
    size = len(vertices)
    rounds = np.empty(len(vertices), int)
    rounds[endpoints] = np.concatenate([arcs[f"{start}_round"], arcs[f"{end}_round"]])
    by_round = np.argsort(rounds, kind="stable")
    rank = np.argsort(by_round)
    rounds = rounds[by_round]
    tail, head = np.split(rank[endpoints], 2)
    up = np.flatnonzero(rounds[tail] < rounds[head])
    down = np.flatnonzero(rounds[tail] >= rounds[head])
    up = up[np.argsort(tail[up], kind="stable")]
    down = down[np.argsort(head[down], kind="stable")]
    up_offsets = _vertex_offsets(tail[up], size)
    up_head = head[up]
    up_cost = arcs["cost"][up]
    down_offsets = _vertex_offsets(head[down], size)
    down_tail = tail[down]
    down_cost = arcs["cost"][down]
    round_offsets = [*np.unique(rounds, return_index=True)[1], size]
    chunk_size = max(1, CHUNK_SLOTS // size)

    for chunk_start in range(0, len(searches), chunk_size):
        chunk = searches[chunk_start : chunk_start + chunk_size]
        stride = len(chunk)
        input_labels = np.concatenate(chunk)
        search_ids = np.repeat(np.arange(stride), [len(labels) for labels in chunk])
        vertex_idx = np.searchsorted(vertices, input_labels["vertex"]).clip(
            max=size - 1
        )
        in_cell = vertices[vertex_idx] == input_labels["vertex"]
        # Slot ``vertex * stride + search`` holds a cost and a predecessor: an arc index, or the bitwise
        # complement of an input label index.
        cost, (via, hops) = np.full(size * stride, np.inf), np.empty(
            (2, size * stride), np.int32
        )
        slots, settled = rank[vertex_idx[in_cell]] * stride + search_ids[in_cell], []
        cost[slots], via[slots], hops[slots] = (
            input_labels["cost"][in_cell],
            ~np.flatnonzero(in_cell),
            input_labels["hops"][in_cell],
        )
        for low, high in pairwise(round_offsets):
            slots = low * stride + np.flatnonzero(
                cost[low * stride : high * stride] < np.inf
            )
            (vertex, search), label_cost = np.divmod(slots, stride), cost[slots]
            label, arc = _expand_adjacency(down_offsets, vertex)
            stalled = (
                cost[down_tail[arc] * stride + search[label]] + down_cost[arc]
                < (label_cost * _IMPROVEMENT_FACTOR)[label]
            )
            slots, vertex, search, label_cost = (
                np.delete(column, label[stalled])
                for column in (slots, vertex, search, label_cost)
            )
            settled.append(slots)

            label, arc = _expand_adjacency(up_offsets, vertex)
            head_slots = up_head[arc] * stride + search[label]
            new_cost = label_cost[label] + up_cost[arc]
            improved = np.flatnonzero(new_cost < cost[head_slots])
            np.minimum.at(cost, head_slots[improved], new_cost[improved])
            improved = improved[cost[head_slots[improved]] == new_cost[improved]]
            via[head_slots[improved]] = up[arc[improved]]
            improved = improved[via[head_slots[improved]] == up[arc[improved]]]
            hops[head_slots[improved]] = (
                hops[slots[label[improved]]] + arcs["hops"][up[arc[improved]]]
            )

        slots = np.concatenate(settled)
        unchanged, slots = (
            np.append(np.flatnonzero(~in_cell), ~via[slots[via[slots] < 0]]),
            slots[via[slots] >= 0],
        )
        arc = via[slots]
        columns = [
            arcs[end][arc],
            cost[slots],
            arcs[start][arc],
            arc,
            np.full(len(arc), level),
            hops[slots],
        ]
        labels = np.concatenate(
            [input_labels[unchanged], np.rec.fromarrays(columns, LABEL_DTYPE)]
        )
        search_ids = np.append(search_ids[unchanged], slots % stride)
        yield from np.split(
            labels[np.lexsort((labels["vertex"], search_ids))],
            _vertex_offsets(search_ids, stride)[1:-1],
        )
