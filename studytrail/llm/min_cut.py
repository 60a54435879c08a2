"""Minimum-cost binary labelling of a sparse graph using maximum flow (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence

from studytrail.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _find_augmenting_path(
    start: int, residual: list[dict], supply: list[int], is_source_side: list[bool]
) -> tuple:
    """Run BFS for a node with residual sink capacity; return it (or None) and the parent map."""
    parents, queue = {start: None}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not is_source_side[neighbour]:
                parents[neighbour] = node
                if supply[neighbour] < 0:
                    return neighbour, parents
                queue.append(neighbour)
    return None, parents


def source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the source side of a minimum cut, breaking ties by fewest source-side nodes.

    A node's terminal capacity is from the source if positive and to the sink if negative. Edges are
    undirected `(node, node, capacity)`. Flow is augmented along shortest paths from one node at a
    time. Nodes visited by a failed search can never reach the sink, so later searches skip them.
    """
    supply = list(terminal_capacities)
    residual = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    is_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not is_source_side[start]:
            end, parents = _find_augmenting_path(
                start, residual, supply, is_source_side
            )
            if end is None:
                for node in parents:
                    is_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(supply[start], -supply[end], *(residual[u][v] for u, v in path))
            supply[start] -= flow
            supply[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return is_source_side
