"""Single-machine reference implementations of the graph algorithms."""

from collections import defaultdict


def build_adjacency(edges):
    """Build an undirected adjacency map, skipping self-loops and edges with a null endpoint."""
    graph = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            graph[src].add(dst)
            graph[dst].add(src)
    return graph


def bfs_distances(graph, start):
    """Return the hop count from ``start`` to every reachable node."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in graph.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def components(graph, nodes):
    """Return (node, smallest node in its connected component, component size) for each node."""
    component_by_node = {}
    for node in nodes:
        if node not in component_by_node:
            members = bfs_distances(graph, node)
            component_by_node.update(
                dict.fromkeys(members, (min(members), len(members)))
            )
    return [(node, *component_by_node[node]) for node in nodes]
