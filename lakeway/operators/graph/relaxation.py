"""Executor-side shortest-path search: vectorized arc relaxation for a batch of searches within one cell."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limit on (searches per chunk) * (arcs in the cell), which bounds memory usage.
CHUNK_ARCS = 1 << 23


def search_widening_factor(slack: float) -> float:
    """Return the ratio of a search's horizon to its best estimate. More slack allows a greedier search."""
    return max(1.05, 1.3 / (1 + slack) ** 2)


def _to_numpy_columns(table: pa.Table) -> dict[str, np.ndarray]:
    return {
        field.name: table[field.name].to_numpy()
        for field in table.schema
        if not pa.types.is_nested(field.type)
    }


def _lists_to_matrix(list_column: pa.ChunkedArray, rows: np.ndarray) -> np.ndarray:
    return pc.list_flatten(list_column.take(rows)).to_numpy().reshape(len(rows), -1)


def _sort_ascending(table: pa.Table, *names: str) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in names])


class _CellGraph:
    """Adjacency arrays over local vertex indices, with parallel arcs deduplicated by minimum cost.

    Arcs are sorted so that tie-breaking is deterministic across task retries.
    """

    def __init__(self, table: pa.Table):
        table = _sort_ascending(table, "tail", "head", "cost", "edge")
        table = table.filter(
            np.append(
                True, (np.diff(table["tail"]) != 0) | (np.diff(table["head"]) != 0)
            )
        )
        arcs = _to_numpy_columns(table)
        self.vertices, endpoints = np.unique(
            np.concatenate([arcs["tail"], arcs["head"]]), return_inverse=True
        )
        self.size = len(self.vertices)
        self.tail, self.head = np.split(endpoints, 2)
        self.edge, self.cost = arcs["edge"], arcs["cost"]
        self.degree = np.bincount(self.tail, minlength=self.size)
        self.first_arc = np.cumsum(self.degree) - self.degree
        self.stride = 2 * np.median(self.cost)
        self.x, self.y = arcs.get("x"), arcs.get("y")
        self.marks = (
            _lists_to_matrix(table["marks"], np.arange(len(table)))
            if "marks" in table.column_names
            else None
        )
        self.shared, self.wanted, self.inner = np.zeros((3, self.size), bool)
        self.inner[self.head] = ~(arcs["shared"] | arcs["copied"])
        self.shared[self.head] = arcs["shared"]
        self.wanted[self.head] = arcs.get("wanted", False)
        # Only the cells that own a vertex emit it, since only they know whether its label must be propagated.
        self.wanted[self.head[arcs["copied"] & ~arcs["shared"]]] = False


class LabelChunk:
    """Labels for a chunk of searches in one cell, each stored at slot ``search * cell.size + vertex``.

    A label consists of a ``cost``, a predecessor arc (``via_arc``) and the row of its seed (``seed_row``).
    """

    def __init__(self, cell: _CellGraph, work: pa.Table, slack: float):
        self.cell = cell
        self.work = work
        self.rows = _to_numpy_columns(work)
        self.stretch = 1 + slack
        _, first_rows, search = np.unique(
            self.rows["search"], return_index=True, return_inverse=True
        )
        self.settings = {name: values[first_rows] for name, values in self.rows.items()}
        self.goals = (
            _lists_to_matrix(work["goal"], first_rows)
            if "goal" in work.column_names
            else None
        )
        slots = search * cell.size + np.searchsorted(cell.vertices, self.rows["vertex"])

        is_target = np.isnan(self.rows["cost"])
        self.targets = np.unique(slots[is_target])
        local_target_counts = np.bincount(
            self.targets // cell.size, minlength=len(first_rows)
        )
        self.ends_here = local_target_counts >= np.maximum(
            1, self.settings.get("target_count", 1)
        )
        # Disable the horizon in cells that contain a target, to avoid the extra passes of widening it gradually.
        self.horizon = np.where(
            local_target_counts > 0, np.inf, self.settings.get("horizon", np.inf)
        )
        self.best_exit = np.full(len(first_rows), np.inf)
        self.postponed = np.empty(0, int)

        self.seeds, min_cost_idx = np.unique(slots[~is_target], return_index=True)
        seed_rows = np.flatnonzero(~is_target)[min_cost_idx]
        self.cost = np.full(len(first_rows) * cell.size, np.inf)
        self.via_arc = np.full(len(self.cost), -1, np.int32)
        self.seed_row = np.empty(len(self.cost), np.int32)
        self.cost[self.seeds], self.seed_row[self.seeds] = (
            self.rows["cost"][seed_rows],
            seed_rows,
        )
        self.expanded = 0

    def _bounds(self) -> np.ndarray:
        """Return each search's pruning bound, from its limit and, if all targets are local, their maximum cost."""
        max_target_cost = np.where(self.ends_here, 0, np.inf)
        np.maximum.at(
            max_target_cost, self.targets // self.cell.size, self.cost[self.targets]
        )
        return (
            np.minimum(max_target_cost, self.settings.get("limit", np.inf))
            / self.stretch
        )

    def _still_to_go(self, slots: np.ndarray) -> np.ndarray:
        """Return a lower bound on the remaining cost to any target. Each label must have a predecessor arc."""
        if self.goals is None:
            return np.zeros(len(slots))
        with np.errstate(invalid="ignore"):
            landmark_bounds = (
                self.goals[slots // self.cell.size]
                - self.cell.marks[self.via_arc[slots]]
            )
        return np.fmax.reduce(landmark_bounds, axis=1, initial=0.0)

    def relax(self) -> None:
        """Relax arcs until convergence, expanding the best labels first (as in delta-stepping) to avoid rework.

        Labels at inner vertices are ``postponed`` if their estimate exceeds both the horizon and the widened best exit.
        """
        cell = self.cell
        frontier = self._expand(self.seeds)
        heuristic = self._still_to_go(frontier)
        postponed = [self.postponed]
        while len(frontier):
            search, vertex = np.divmod(frontier, cell.size)
            cost = self.cost[frontier]
            estimate = cost + heuristic
            is_exit = cell.shared[vertex]
            np.minimum.at(self.best_exit, search[is_exit], estimate[is_exit])
            horizon = np.maximum(
                self.horizon, search_widening_factor(self.stretch - 1) * self.best_exit
            )
            in_bounds = estimate < self._bounds()[search]
            deferred = cell.inner[vertex] & (estimate > horizon[search])
            postponed.append(frontier[in_bounds & deferred])

            active = in_bounds & ~deferred
            priority = np.where(active, cost + self.stretch * heuristic, np.inf)
            min_priority = np.full(len(self.ends_here), np.inf)
            np.minimum.at(min_priority, search, priority)
            should_expand = active & (priority <= min_priority[search] + cell.stride)
            improved = self._expand(frontier[should_expand])
            still_pending = active & ~should_expand & (self.cost[frontier] == cost)
            frontier = np.concatenate([frontier[still_pending], improved])
            heuristic = np.concatenate(
                [heuristic[still_pending], self._still_to_go(improved)]
            )
        self.postponed = np.unique(np.concatenate(postponed))

    def _expand(self, slots: np.ndarray) -> np.ndarray:
        """Relax all outgoing arcs of ``slots`` and return the distinct slots whose cost improved."""
        cell = self.cell
        self.expanded += len(slots)
        vertex = slots % cell.size
        degree = cell.degree[vertex]
        src = np.repeat(slots, degree)
        arc = np.arange(len(src)) + np.repeat(
            cell.first_arc[vertex] - np.cumsum(degree) + degree, degree
        )
        dst = src + cell.head[arc] - cell.tail[arc]
        cost = self.cost[src] + cell.cost[arc]
        improving = cost < self.cost[dst]
        if "xmin" in self.settings:
            search = src // cell.size
            x = cell.x[arc]
            y = cell.y[arc]
            improving &= (x >= self.settings["xmin"][search]) & (
                x <= self.settings["xmax"][search]
            )
            improving &= (y >= self.settings["ymin"][search]) & (
                y <= self.settings["ymax"][search]
            )

        # Several arcs may reach the same slot. Keep the minimum-cost one; on a tie, the last write wins.
        improving = np.flatnonzero(improving)
        np.minimum.at(self.cost, dst[improving], cost[improving])
        best = improving[self.cost[dst[improving]] == cost[improving]]
        self.via_arc[dst[best]] = arc[best]
        best = best[self.via_arc[dst[best]] == arc[best]]
        self.seed_row[dst[best]] = self.seed_row[src[best]]
        return dst[best]

    def labels(self) -> pa.Table:
        """Return the new target labels, plus the shared, wanted and postponed labels that are within bounds."""
        cell, bounds = self.cell, self._bounds()
        output_vertices = np.flatnonzero(cell.shared | cell.wanted)
        search, column = np.nonzero(
            self.via_arc.reshape(-1, cell.size)[:, output_vertices] >= 0
        )
        reached = self.targets[self.via_arc[self.targets] >= 0]
        candidates = np.setdiff1d(
            np.append(search * cell.size + output_vertices[column], self.postponed),
            reached,
        )
        in_bounds = (
            self.cost[candidates] + self._still_to_go(candidates)
            < bounds[candidates // cell.size]
        )
        slots = np.concatenate([reached, candidates[in_bounds]])
        vertex = slots % cell.size
        seed_rows = self.seed_row[slots]
        labels = {
            "search": self.rows["search"][seed_rows],
            "vertex": cell.vertices[vertex],
            "cost": self.cost[slots],
            "estimate": self.cost[slots] + self._still_to_go(slots),
            "origin": self.rows["origin"][seed_rows],
            "cell": self.rows["cell"][seed_rows],
            "entry": self.rows["vertex"][seed_rows],
            "open": cell.shared[vertex] | np.isin(slots, self.postponed),
            "wanted": cell.wanted[vertex] | (np.arange(len(slots)) < len(reached)),
        }
        if "legs" in self.work.column_names:
            labels |= {
                "legs": self.work["legs"].take(seed_rows),
                "steps": self._steps(reached, len(slots)),
            }
        return pa.table(labels)

    def _steps(self, slots: np.ndarray, rows: int) -> pa.ListArray:
        """Reconstruct the path to each slot by vectorized backtracking, padding to ``rows`` with empty lists."""
        cell = self.cell
        path_ids = np.arange(len(slots))
        trace = [np.empty((3, 0), int)]
        offsets = np.zeros(rows + 1, np.int32)
        while len(path_ids):
            arc = self.via_arc[slots]
            slots = slots + cell.tail[arc] - cell.head[arc]
            trace.append(np.stack([path_ids, arc, slots]))
            offsets[path_ids + 1] += 1
            has_predecessor = self.via_arc[slots] >= 0
            path_ids = path_ids[has_predecessor]
            slots = slots[has_predecessor]
        trace = np.concatenate(trace[::-1], axis=1)
        _, arc, slots = trace[:, np.argsort(trace[0], kind="stable")]
        steps = pa.StructArray.from_arrays(
            [
                cell.vertices[cell.tail[arc]],
                cell.edge[arc],
                cell.cost[arc],
                self.cost[slots],
            ],
            ["vertex", "edge", "cost", "agg_cost"],
        )
        return pa.ListArray.from_arrays(np.cumsum(offsets, dtype=np.int32), steps)

    def arcs_to_borders(self) -> pa.Table:
        """Return the ``cell``, ``edge`` and ``tail`` of each arc on any search's path to a shared vertex."""
        cell = self.cell
        visited = np.tile(cell.shared, len(self.ends_here)) & (self.via_arc >= 0)
        slots = np.flatnonzero(visited)
        while len(slots):
            arc = self.via_arc[slots]
            slots = np.unique(slots + cell.tail[arc] - cell.head[arc])
            slots = slots[~visited[slots] & (self.via_arc[slots] >= 0)]
            visited[slots] = True
        path_arcs = np.unique(self.via_arc[visited])
        cell_ids = np.full(len(path_arcs), self.rows["cell"][0])
        return pa.table(
            {
                "cell": cell_ids,
                "edge": cell.edge[path_arcs],
                "tail": cell.vertices[cell.tail[path_arcs]],
            }
        )


def relax_cell(work: pa.Table, arcs: pa.Table, slack: float) -> Iterator[LabelChunk]:
    """Run the searches in ``work`` over one cell's ``arcs`` and yield them in chunks; see ``sweeps.sweep_cells``."""
    if not len(arcs):
        return
    cell = _CellGraph(arcs)
    work = work.filter(pc.is_in(work["vertex"], pa.array(cell.vertices)))
    seeded_ids = work["search"].filter(work["cost"].is_valid()).unique()
    # Targets have a null cost, which sorts last, so each search's first row is its minimum-cost seed.
    work = _sort_ascending(
        work.filter(pc.is_in(work["search"], seeded_ids)),
        "search",
        "cost",
        "origin",
        "vertex",
    )

    _, first_rows = np.unique(work["search"].to_numpy(), return_index=True)
    searches_per_chunk = max(1, CHUNK_ARCS // len(cell.cost))
    for start, end in pairwise([*first_rows[::searches_per_chunk], work.num_rows]):
        chunk = LabelChunk(cell, work[start:end], slack)
        chunk.relax()
        yield chunk
