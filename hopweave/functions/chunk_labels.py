"""Executor-side steps of ``operators.labels``. Each processes one bounded chunk in time linear in its edge count.

A label is a list of entries ``(start, stop, hub)``. An entry without a hub is an interval of positions. An entry
with a hub points to that hub's label, whose positions all lie between ``start`` and ``stop``.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from hopweave.functions.pieces import (
    forest_sums,
    topological_sort,
    min_per_group,
    longest_path_lengths,
    factorize_endpoints,
    strong_labels,
    weak_labels,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Label = list[tuple]


def _prune_label(entries: Label, position: int, bound: int) -> Label:
    """Reduce a label to the fewest entries that cover the same positions outside ``[position, bound)``."""
    merged = []
    for start, stop in sorted(entry[:2] for entry in entries if entry[2] is None):
        if not merged or start > merged[-1][1]:
            merged.append([start, stop])
        elif stop > merged[-1][1]:
            merged[-1][1] = stop
    before = [
        (start, min(stop, position), None)
        for start, stop in merged
        if start < min(stop, position)
    ]
    after = [
        (max(start, bound), stop, None)
        for start, stop in merged
        if max(start, bound) < stop
    ]
    return [
        *before,
        *after,
        *{
            entry
            for entry in entries
            if entry[2] is not None and (entry[0] < position or entry[1] > bound)
        },
    ]


def _propagate_labels(
    topo_order: list[tuple[int, list[int]]],
    nodes: pd.DataFrame,
    propagated: list[Label | None],
    max_copied: int,
) -> Iterator[tuple[int, Label]]:
    """Yield each subject's label in reverse topological order, updating ``propagated`` in place.

    A strongly connected component propagates its label to its predecessors, or just a pointer if the label has more
    than ``max_copied`` entries. It is skipped if any of its successors has no propagated label yet.
    """
    node_ids, positions, bounds = (
        nodes[column].tolist() for column in ("node", "position", "bound")
    )
    for node, successors in reversed(topo_order):
        position = positions[node]
        bound = bounds[node]
        entries = []
        for successor in successors:
            if propagated[successor] is None:
                break
            entries += propagated[successor]
            if positions[successor] < position or bounds[successor] > bound:
                entries.append((positions[successor], bounds[successor], None))
        else:
            label = entries and _prune_label(entries, position, bound)
            propagated[node] = label
            if len(label) > max_copied:
                propagated[node] = [
                    (
                        min(entry[0] for entry in label),
                        max(entry[1] for entry in label),
                        node_ids[node],
                    )
                ]
            yield node, label


def _label_array(labels: list[Label], node_type: pa.DataType) -> pa.Array:
    return pa.array(
        labels,
        pa.list_(
            pa.struct({"start": pa.int64(), "stop": pa.int64(), "hub": node_type})
        ),
    )


def label_links(edges: pa.Table, max_copied: int) -> pa.Table:
    """Return ``(expr, node, chunk, label, offer)`` for subjects with no unresolved dependency on another chunk.

    Each edge ``(expr, s, o)`` carries its endpoints' subtree intervals ``[place, bound)`` and ``[start, stop)``, and
    its object's propagated label (``offer``), if known. A known ``offer`` takes precedence, even if the chunk
    contains some of the object's outgoing edges.
    """
    edges_pdf = edges.drop_columns("offer").to_pandas()
    src, dst, nodes = factorize_endpoints(edges_pdf)
    subtrees = np.zeros((len(nodes), 2), np.int64)
    known_labels = [None] * len(nodes)
    subtrees[src], subtrees[dst] = (
        edges_pdf[["place", "bound"]],
        edges_pdf[["start", "stop"]],
    )
    nodes[["position", "bound"]] = subtrees
    objects, first_idx = np.unique(dst, return_index=True)
    for node, entries in zip(
        objects.tolist(), edges["offer"].take(first_idx).to_pylist()
    ):
        known_labels[node] = entries and [tuple(entry.values()) for entry in entries]
    labels, propagated = {}, known_labels.copy()
    for node, label in _propagate_labels(
        topological_sort(src, dst, len(nodes)), nodes, propagated, max_copied
    ):
        labels[node], propagated[node] = label, known_labels[node] or propagated[node]
    subjects, first_idx = np.unique(src, return_index=True)
    resolved = edges.select(["expr", "s", "chunk"]).take(
        first_idx[np.searchsorted(subjects, list(labels))]
    )
    label_arrays = (
        _label_array([by_node[node] for node in labels], edges["s"].type)
        for by_node in (labels, propagated)
    )
    return pa.table(
        [*resolved.columns, *label_arrays], ["expr", "node", "chunk", "label", "offer"]
    )


def _assign_preorder(
    nodes: pd.DataFrame,
    parent: np.ndarray,
    component: np.ndarray,
    sort_keys: list[np.ndarray],
) -> None:
    """Add each node's preorder ``position`` in its component and subtree ``bound``, ordering siblings by ``sort_keys``."""
    weight = nodes["weight"].to_numpy()
    sizes, _ = forest_sums(parent, weight, downwards=False)
    sibling_group = np.where(parent == np.arange(len(nodes)), -1 - component, parent)
    sorted_idx = np.lexsort(sort_keys[::-1])
    cumulative_sizes = np.empty_like(sizes)
    cumulative_sizes[sorted_idx] = (
        pd.Series(sizes[sorted_idx]).groupby(sibling_group[sorted_idx]).cumsum()
    )
    nodes["position"] = (
        forest_sums(parent, cumulative_sizes - sizes + weight, downwards=True)[0]
        - weight
        + 1
    )
    nodes["bound"] = nodes["position"] + sizes


def label_components(chunk: pa.Table, max_copied: int) -> pa.Table:
    """Compute each node's preorder position and ``label`` for a chunk of complete weakly connected components.

    The chunk contains edges ``(expr, s, o, from_relay)`` with the endpoint hashes ``s_key`` and ``o_key``.
    """
    edges = chunk.to_pandas()
    src, dst, nodes = factorize_endpoints(edges)
    n = len(nodes)
    node_idx = np.arange(len(nodes))
    node_ids = nodes["node"].to_numpy()
    weight = np.ones(n, np.int64)
    hashes = np.zeros(n, np.int64)
    digests = np.zeros(n, np.int64)
    weight[src], hashes[src], hashes[dst] = (
        ~edges["from_relay"],
        edges["s_key"],
        edges["o_key"],
    )
    np.bitwise_xor.at(digests, src, hashes[dst])
    groups = (
        find_components(src, dst, n) for find_components in (weak_labels, strong_labels)
    )
    component, scc = (
        min_per_group(node_idx + n * (1 - weight), group) % n for group in groups
    )

    is_internal = scc[src] == scc[dst]
    s, o = np.divmod(pd.unique((scc[src] * n + scc[dst])[~is_internal]), n)
    topo_order = topological_sort(s, o, n)
    encoded_parent = np.full(n, -1)
    depth = longest_path_lengths(topo_order, weight)
    np.maximum.at(encoded_parent, o, depth[s] * n + s)

    nodes = nodes.assign(
        piece=node_ids[component],
        cluster=node_ids[scc],
        cyclic=np.isin(scc, scc[src[is_internal]]),
        cluster_size=np.bincount(scc[weight > 0], minlength=n)[scc],
        depth=depth[scc],
        weight=weight,
        n_out=np.bincount(src, minlength=n),
        n_in=np.bincount(dst, minlength=n),
        ends_digest=digests,
    )
    _assign_preorder(
        nodes,
        np.where(encoded_parent < 0, scc, encoded_parent % n),
        component,
        [scc == node_idx, hashes],
    )
    nodes["place"] = nodes["position"].to_numpy()[scc]
    propagated = [
        None if out_degree else []
        for out_degree in np.bincount(s, minlength=n).tolist()
    ]
    labels = dict(_propagate_labels(topo_order, nodes, propagated, max_copied))
    label_col = _label_array(
        [labels.get(node, ()) for node in range(n)], chunk["s"].type
    )
    types = {"expr": chunk["expr"].type} | dict.fromkeys(
        ("node", "piece", "cluster"), chunk["s"].type
    )
    return pa.table(
        {name: pa.array(column, types.get(name)) for name, column in nodes.items()}
        | {"label": label_col}
    )
