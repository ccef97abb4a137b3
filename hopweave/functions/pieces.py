"""Executor-side helpers for one bounded chunk of a graph that Spark has already partitioned.

They import nothing else from the library and are pickled by value, so executors
need only NumPy, pandas and Arrow.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of bypass edges that may replace one node. Keeps a hub's edges from propagating along a whole chain.
MAX_BYPASSES = 16


def rebatch(batches: Iterable[pd.DataFrame], n_rows: int) -> Iterator[pd.DataFrame]:
    """Regroup a partition's batches into DataFrames of at most ``n_rows`` rows."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch)
        while n_buffered >= n_rows:
            combined = pd.concat(buffered)
            yield combined.iloc[:n_rows]
            buffered = [combined.iloc[n_rows:]]
            n_buffered = n_buffered - n_rows
    if n_buffered:
        yield pd.concat(buffered)


def weak_labels(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest node index in its weakly connected component."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def salted_order(nodes: np.ndarray, salt: int) -> np.ndarray:
    """Return the indices that sort ``nodes`` by a salted hash."""
    return np.argsort(pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(salt)))


def local_roots(pairs: pd.DataFrame, salt: int) -> pd.DataFrame:
    """Map each node in ``pairs`` to the node with the smallest salted hash in its component, as ``(node, root)``.

    The hash is the same in every task, so overlapping chunks tend to choose the same root.
    """
    codes, nodes = pd.factorize(np.concatenate([pairs["s"], pairs["o"]]))
    hash_order = salted_order(nodes, salt)
    root = weak_labels(*np.split(np.argsort(hash_order)[codes], 2), len(nodes))
    return pd.DataFrame({"node": nodes[hash_order], "root": nodes[hash_order[root]]})


def dfs_order(pairs: pd.DataFrame, nodes: pd.Series) -> np.ndarray:
    """Return the depth-first visit number of each of the distinct ``nodes`` of the undirected graph ``pairs``.

    The search starts at the lowest-degree nodes, so a chain is traversed from one end instead of in two halves.
    """
    codes = pd.Index(nodes).get_indexer(np.concatenate([pairs["s"], pairs["o"]]))
    neighbours = np.roll(codes, len(pairs))[np.argsort(codes)].tolist()
    offsets = [0, *np.bincount(codes).cumsum().tolist()]
    preorder = [0] * len(nodes)
    stack = np.argsort(-np.bincount(codes), kind="stable").tolist()
    n_visited = 0
    while stack:
        if not preorder[node := stack.pop()]:
            preorder[node] = n_visited = n_visited + 1
            stack += neighbours[offsets[node] : offsets[node + 1]]
    return np.array(preorder)


def strong_labels(tails: np.ndarray, heads: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with its strongly connected component (Tarjan, 1972)."""
    successors = heads[np.argsort(tails)].tolist()
    end = np.cumsum(np.bincount(tails, minlength=n_nodes)).tolist()
    cursor = [0, *end]
    depth = [-1] * n_nodes
    lowlink = [0] * n_nodes
    label = [-1] * n_nodes
    component_stack = []
    for start in range(n_nodes):
        dfs_stack = [start] if depth[start] < 0 else []
        while dfs_stack:
            node = dfs_stack[-1]
            if depth[node] < 0:
                depth[node] = lowlink[node] = len(component_stack)
                component_stack.append(node)
            if cursor[node] == end[node]:
                dfs_stack.pop()
                while lowlink[node] == depth[node] < len(component_stack):
                    label[component_stack.pop()] = node
            elif depth[successor := successors[cursor[node]]] < 0:
                dfs_stack.append(successor)
            else:
                cursor[node] += 1
                if label[successor] < 0 and lowlink[successor] < lowlink[node]:
                    lowlink[node] = lowlink[successor]
    return np.array(label)


def factorize_endpoints(
    edges: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Encode the subjects and objects of ``(expr, s, o)`` as row indices into a sorted ``(expr, node)`` table."""
    expr_codes, exprs = pd.factorize(edges["expr"].to_numpy(), sort=True)
    node_codes, names = pd.factorize(
        np.concatenate([edges["s"], edges["o"]]), sort=True
    )
    codes, keys = pd.factorize(
        np.tile(expr_codes, 2) * len(names) + node_codes, sort=True
    )
    return *np.split(codes, 2), pd.DataFrame(
        {"expr": exprs[keys // len(names)], "node": names[keys % len(names)]}
    )


def endpoint_values(
    edges: pd.DataFrame, tails: np.ndarray, heads: np.ndarray, name: str
) -> np.ndarray:
    """Return the ``s_<name>`` or ``o_<name>`` value for each node index from :func:`factorize_endpoints`."""
    values = np.empty(max(tails.max(), heads.max()) + 1, edges[f"s_{name}"].dtype)
    values[tails], values[heads] = edges[f"s_{name}"], edges[f"o_{name}"]
    return values


def min_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the minimum value of each row's group. Group ids must be less than the number of rows."""
    group_min = np.full(len(values), values.max())
    np.minimum.at(group_min, groups, values)
    return group_min[groups]


def local_cycles(edges: pd.DataFrame) -> pd.DataFrame:
    """Find the nodes on cycles in one chunk of ``(expr, s, o)`` edges, as ``(expr, node, cluster, cluster_size)``."""
    tails, heads, nodes = factorize_endpoints(edges)
    cluster = min_per_group(
        np.arange(len(nodes)), strong_labels(tails, heads, len(nodes))
    )
    members = nodes.assign(
        cluster=nodes["node"].to_numpy()[cluster],
        cluster_size=np.bincount(cluster)[cluster],
    )
    return members.iloc[np.unique(tails[cluster[tails] == cluster[heads]])]


def bypass_thin_nodes(edges: pd.DataFrame) -> pd.DataFrame:
    """Contract nodes in one chunk of ``(expr, s, o)`` edges, preserving reachability between the remaining nodes.

    A node is replaced by edges from its predecessors to its successors if their count exceeds neither its degree nor
    ``MAX_BYPASSES``. Endpoints shared with another chunk (``s_shared`` or ``o_shared``) are never contracted.
    """
    tails, heads, nodes = factorize_endpoints(edges)
    shared_nodes = {
        *tails[edges["s_shared"]].tolist(),
        *heads[edges["o_shared"]].tolist(),
    }
    predecessors, successors = ([set() for _ in range(len(nodes))] for _ in range(2))
    for s, o in zip(tails.tolist(), heads.tolist()):
        successors[s].add(o)
        predecessors[o].add(s)
    queue = list(range(len(nodes)))
    for node in queue:
        incoming, outgoing = predecessors[node], successors[node]
        if node in shared_nodes or len(incoming) * len(outgoing) > min(
            len(incoming) + len(outgoing), MAX_BYPASSES
        ):
            continue
        predecessors[node], successors[node] = set(), set()
        for neighbours, adjacency, bypasses in (
            (incoming, successors, outgoing),
            (outgoing, predecessors, incoming),
        ):
            for neighbour in neighbours:
                adjacency[neighbour].remove(node)
                adjacency[neighbour] |= bypasses - {neighbour}
            queue += neighbours
    s, o = (
        np.array(
            [(s, o) for s, outgoing in enumerate(successors) for o in outgoing],
            np.int64,
        )
        .reshape(-1, 2)
        .T
    )
    return (
        nodes.iloc[s]
        .rename(columns={"node": "s"})
        .assign(o=nodes["node"].to_numpy()[o])
    )


def topological_sort(
    tails: np.ndarray, heads: np.ndarray, n_nodes: int
) -> list[tuple[int, list[int]]]:
    """Return ``(node, successors)`` for each DAG node with outgoing edges, in topological order (Kahn, 1962)."""
    successors = heads[np.argsort(tails)].tolist()
    out_degree = np.bincount(tails, minlength=n_nodes)
    offsets = [0, *np.cumsum(out_degree).tolist()]
    in_degree = np.bincount(heads, minlength=n_nodes)
    queue = np.flatnonzero(in_degree == 0).tolist()
    remaining_in_degree = in_degree.tolist()
    topo_order = []
    for node in queue:
        if node_successors := successors[offsets[node] : offsets[node + 1]]:
            topo_order.append((node, node_successors))
        for successor in node_successors:
            remaining_in_degree[successor] -= 1
            if not remaining_in_degree[successor]:
                queue.append(successor)
    return topo_order


def longest_path_lengths(
    topo_order: list[tuple[int, list[int]]],
    weights: np.ndarray,
    initial_lengths: np.ndarray | None = None,
) -> np.ndarray:
    """Return the length of the longest path ending at each node, given the output of :func:`topological_sort`.

    A path starts with its first node's value in ``initial_lengths`` (default 0), and entering a node adds its weight.
    """
    lengths = (
        [0] * len(weights) if initial_lengths is None else initial_lengths.tolist()
    )
    weights = weights.tolist()
    for node, successors in topo_order:
        for successor in successors:
            if (length := lengths[node] + weights[successor]) > lengths[successor]:
                lengths[successor] = length
    return np.array(lengths)


def forest_sums(
    parents: np.ndarray, values: np.ndarray, downwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's values summed with those of its descendants (ancestors if ``downwards``), and its root.

    A root is its own parent.
    """
    sums, ancestors = values.copy(), parents
    active = np.flatnonzero(parents != np.arange(len(parents)))
    while len(active):
        if downwards:
            sums[active] += sums[ancestors[active]]
        else:
            np.add.at(sums, ancestors[active], sums[active])
        active = active[np.isin(ancestors[active], active, kind="table")]
        ancestors = ancestors[ancestors]
    return sums, ancestors


def local_sums(rows: pd.DataFrame, columns: list[str], downwards: bool) -> pd.DataFrame:
    """Apply :func:`forest_sums` to one chunk of ``(expr, node, above, ...)`` rows, adding ``<column>_within``.

    ``exit`` is a node's nearest ancestor with no row in the chunk. If there is none, ``leaves`` is false and
    ``exit`` is the node itself.
    """
    node_ids, parent_ids, nodes = factorize_endpoints(
        rows.rename(columns={"node": "s", "above": "o"})
    )
    parents = np.arange(len(nodes))
    values = np.zeros((len(nodes), len(columns)), np.int64)
    parents[node_ids], values[node_ids] = parent_ids, rows[columns]
    sums, roots = forest_sums(parents, values, downwards)
    has_exit = ~np.isin(roots[node_ids], node_ids, kind="table")
    sum_columns = {
        f"{name}_within": sums[node_ids, i] for i, name in enumerate(columns)
    }
    return rows.assign(
        **sum_columns,
        exit=nodes["node"].to_numpy()[np.where(has_exit, roots[node_ids], node_ids)],
        leaves=has_exit,
    )
