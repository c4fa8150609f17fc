"""Minimum-cost flow for small networks, using successive shortest paths."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int


def find_min_cost_flow_paths(
    arcs: Sequence[Arc], source: Hashable, sink: Hashable
) -> Iterator[tuple[list[Hashable], int]]:
    """Yield the minimum-cost maximum flow, decomposed into ``(node path, flow)`` pairs.

    Every cycle in the network must have a positive cost.
    """
    graph = _ResidualGraph(arcs)
    while graph.push_along_shortest_paths(source, sink):
        pass
    flows = {arc_id: graph.room[arc_id + 1] for arc_id in range(0, 2 * len(arcs), 2)}
    out_arcs = {
        node: [i for i in arc_ids if i in flows]
        for node, arc_ids in graph.leaving.items()
    }
    for path, flow in graph.drain(out_arcs, flows, source, sink):
        yield [source, *(graph.heads[arc_id] for arc_id in path)], flow


class _ResidualGraph:
    """Residual network in which arc ``2 * k`` is the k-th input arc and ``2 * k + 1`` its reverse.

    ``room`` holds the residual capacity of each arc.
    """

    def __init__(self, arcs: Sequence[Arc]):
        self.heads, self.room, self.lengths = [], [], []
        self.leaving = defaultdict(list)
        # Break cost ties by arc count, so that shortest paths never contain a cycle.
        scale = 2 * len(arcs)
        for tail, head, capacity, cost in arcs:
            self.leaving[tail].append(len(self.heads))
            self.leaving[head].append(len(self.heads) + 1)
            self.heads += [head, tail]
            self.room += [capacity, 0]
            self.lengths += [cost * scale + 1, -cost * scale + 1]

    def push_along_shortest_paths(self, source: Hashable, sink: Hashable) -> bool:
        """Saturate all current shortest paths. Return False if the sink is unreachable."""
        distances = self._distances(source)
        admissible_arcs = {
            node: [
                arc_id
                for arc_id in reversed(self.leaving[node])
                if distances.get(self.heads[arc_id]) == distance + self.lengths[arc_id]
            ]
            for node, distance in distances.items()
        }
        for path, flow in self.drain(admissible_arcs, self.room, source, sink):
            for arc_id in path:
                self.room[arc_id ^ 1] += flow
        return sink in distances

    def drain(
        self, out_arcs: dict, capacities: list | dict, source: Hashable, sink: Hashable
    ) -> Iterator[tuple[list[int], int]]:
        """Yield source-to-sink paths of a DAG and their bottleneck capacities until none remain.

        Consumes ``capacities`` and ``out_arcs`` in place.
        """
        path = []
        while path or out_arcs[source]:
            node = self.heads[path[-1]] if path else source
            if node == sink:
                bottleneck = min(capacities[arc_id] for arc_id in path)
                for arc_id in path:
                    capacities[arc_id] -= bottleneck
                yield path, bottleneck
                path = []
            elif not out_arcs[node]:
                path.pop()
            else:
                arc_id = out_arcs[node][-1]
                head = self.heads[arc_id]
                if capacities[arc_id] and (head == sink or out_arcs[head]):
                    path.append(arc_id)
                else:
                    out_arcs[node].pop()

    def _distances(self, source: Hashable) -> dict[Hashable, int]:
        """Compute shortest distances with Bellman-Ford, as reverse arcs have negative lengths."""
        distances, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for arc_id in self.leaving[node]:
                head = self.heads[arc_id]
                new_distance = distances[node] + self.lengths[arc_id]
                if self.room[arc_id] and new_distance < distances.get(head, math.inf):
                    distances[head] = new_distance
                    queue.append(head)
        return distances
