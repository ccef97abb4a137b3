"""Brute-force Python reference implementations of graph operations for small edge sets."""

from collections import defaultdict


def nodes_of(edges):
    return {node for edge in edges for node in edge}


def successors(edges):
    adjacency = defaultdict(set)
    for s, o in edges:
        adjacency[s].add(o)
    return adjacency


def compose(first, second):
    adjacency = successors(second)
    return {(s, o) for s, via in first for o in adjacency[via]}


def reverse_edges(edges):
    return {(o, s) for s, o in edges}


def shortest_distances(edges):
    """Return the length of the shortest non-empty path for each reachable pair."""
    distances, frontier, hops = {}, set(edges), 1
    while frontier:
        distances.update(dict.fromkeys(frontier, hops))
        frontier = compose(frontier, edges) - distances.keys()
        hops = hops + 1
    return distances


def closure(edges):
    return set(shortest_distances(edges))


def strongly_connected_components(edges):
    """Map each node to its component's ``(id, is_cyclic, size)``."""
    reachable = closure(edges)
    mutual = successors(reachable & reverse_edges(reachable))
    return {
        node: (min(mutual[node] | {node}), bool(mutual[node]), len(mutual[node]) or 1)
        for node in nodes_of(edges)
    }


def links(edges):
    components = strongly_connected_components(edges)
    return {
        (components[s][0], components[o][0])
        for s, o in edges
        if components[s] != components[o]
    }


def maximal_paths(edges):
    dag_edges = links(edges)
    adjacency = successors(dag_edges)
    stack = [(s,) for s in set(adjacency) - {o for _, o in dag_edges}]
    paths = []
    while stack:
        path = stack.pop()
        stack.extend((*path, o) for o in adjacency[path[-1]])
        if not adjacency[path[-1]]:
            paths.append(path)
    return paths


def max_hops(edges):
    return max((len(path) - 1 for path in maximal_paths(edges)), default=0)
