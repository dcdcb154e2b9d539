"""Binary labelling of graph nodes by minimum s-t cut (Greig et al., 1989)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is a node's capacity from the source; a negative one is its capacity to the sink.
    ``edges`` are undirected ``(u, v, capacity)`` tuples. Flow is pushed along shortest augmenting paths, one start
    node at a time. A node that cannot reach the sink never will again, so later searches skip it.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            end, parents = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in parents:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Return the nearest node with residual capacity to the sink (or ``None``) and the BFS parent map."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        if excess[node] < 0:
            return node, parents
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not on_source_side[neighbour]:
                parents[neighbour] = node
                queue.append(neighbour)
    return None, parents
