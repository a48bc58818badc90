"""Minimum-cost flow for networks with one node per shard."""

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """An arc from ``tail`` to ``head`` with a ``capacity`` and a non-negative ``cost`` per unit."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_max_flow(
    arcs: Sequence[Arc], source: Hashable, sink: Hashable
) -> list[int]:
    """Return the flow on each arc in a minimum-cost maximum flow.

    Uses the primal-dual method: find the shortest augmenting paths, saturate them, and repeat.
    Arc ``i`` is edge ``2 * i`` of the residual network, and ``2 * i + 1`` is its reverse edge.
    """
    heads = [endpoint for arc in arcs for endpoint in (arc.head, arc.tail)]
    residual = [capacity for arc in arcs for capacity in (arc.capacity, 0)]
    costs = [cost for arc in arcs for cost in (arc.cost, -arc.cost)]
    out_edges = defaultdict(list)
    for edge in range(len(heads)):
        out_edges[heads[edge ^ 1]].append(edge)

    def dist_via(edge: int) -> tuple[int, int]:
        # Break ties by hop count to keep zero-cost cycles out of the shortest paths.
        cost, n_hops = dist[heads[edge ^ 1]]
        return cost + costs[edge], n_hops + 1

    while True:
        dist, queue = {source: (0, 0)}, deque([(source, (0, 0))])
        while queue:
            node, queued_dist = queue.popleft()
            for edge in out_edges[node] if queued_dist == dist[node] else ():
                if residual[edge] and (
                    heads[edge] not in dist or dist_via(edge) < dist[heads[edge]]
                ):
                    dist[heads[edge]] = dist_via(edge)
                    queue.append((heads[edge], dist_via(edge)))
        if sink not in dist:
            return residual[1::2]
        admissible = {
            node: [
                edge
                for edge in out_edges[node]
                if dist_via(edge) == dist.get(heads[edge])
            ]
            for node in dist
        }
        path = []
        while admissible[source]:
            node = heads[path[-1]] if path else source
            if node == sink:
                bottleneck = min(residual[edge] for edge in path)
                for edge in path:
                    residual[edge] -= bottleneck
                    residual[edge ^ 1] += bottleneck
                path = []
            elif not admissible[node]:
                admissible[heads[path.pop() ^ 1]].pop()
            elif residual[admissible[node][-1]]:
                path.append(admissible[node][-1])
            else:
                admissible[node].pop()
