"""In-memory reference implementations used to verify the distributed graph algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable

Graph = dict[Hashable, set]


def build_adjacency(edges: Iterable[tuple]) -> Graph:
    graph = defaultdict(set)
    for src, dst in edges:
        graph[src].add(dst)
        graph[dst].add(src)
    return dict(graph)


def distances(graph: Graph, source: Hashable) -> dict[Hashable, int]:
    distance_by_node, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in graph[node] - distance_by_node.keys():
            distance_by_node[neighbour] = distance_by_node[node] + 1
            queue.append(neighbour)
    return distance_by_node


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    graph = build_adjacency(edges)
    unvisited, components = set(graph), []
    while unvisited:
        components.append(set(distances(graph, unvisited.pop())))
        unvisited -= components[-1]
    return components
