"""Binary labelling of a sparse graph by a minimum cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest node set that maximises total gain minus the capacity of the cut edges.

    A positive gain is a source-to-node capacity, and a negative gain is a node-to-sink capacity.
    Flow is pushed along shortest augmenting paths. Once a node with excess has no path to the sink, all nodes
    reachable from it are assigned to the source side and skipped in later searches.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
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
) -> tuple[dict[int, int], int | None]:
    """Search breadth-first and return the predecessor map and the nearest node with sink capacity left, if any."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None
