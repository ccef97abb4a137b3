"""Executor-side steps of ``operators.condensation`` and ``operators.segments``, for chunks of complete components."""

import sys
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from hopweave.functions.pieces import (
    endpoint_values,
    forest_sums,
    topological_sort,
    min_per_group,
    longest_path_lengths,
    factorize_endpoints,
    strong_labels,
    weak_labels,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Path counts saturate at this value, the first that overflows a signed 64-bit integer.
_COUNT_OVERFLOW = 2**63


def condense_pieces(edges: pd.DataFrame) -> pd.DataFrame:
    """Condense distinct edges into a DAG of strongly connected components (SCCs).

    Returns edges ``(expr, s, o, s_size, o_size, n_edges, chunk)``, plus a row with ``n_edges`` 0 that maps each node
    on a cycle to its SCC. One row per relation holds its totals for this chunk: ``n_out`` (the edge count),
    ``n_nodes``, ``n_sources`` and ``n_sinks``. These columns are 0 in all other rows.
    """
    src, dst, nodes = factorize_endpoints(edges)
    n = len(nodes)
    scc = min_per_group(np.arange(n), strong_labels(src, dst, n))
    is_internal = scc[src] == scc[dst]
    sizes = np.bincount(scc, minlength=n)
    encoded_edges, n_edges = np.unique(
        (scc[src] * n + scc[dst])[~is_internal], return_counts=True
    )
    cyclic_nodes = np.unique(src[is_internal])
    s = np.append(encoded_edges // n, cyclic_nodes)
    o = np.append(encoded_edges % n, scc[cyclic_nodes])
    rows = (
        nodes.iloc[s]
        .rename(columns={"node": "s"})
        .assign(o=nodes["node"].to_numpy()[o])
    )
    counts = {
        "s_size": sizes[s],
        "o_size": sizes[o],
        "n_edges": np.pad(n_edges, (0, len(cyclic_nodes))),
    }
    relation = pd.factorize(nodes["expr"])[0]
    has_zero_degree = [
        np.bincount(endpoints, minlength=n) == 0 for endpoints in (dst, src)
    ]
    totals_row_idx = np.unique(relation[s], return_index=True)[1][relation]
    selectors = {
        "n_out": src,
        "n_nodes": np.arange(n),
        "n_sources": has_zero_degree[0],
        "n_sinks": has_zero_degree[1],
    }
    counts |= {
        name: np.bincount(totals_row_idx[selector], minlength=len(s))
        for name, selector in selectors.items()
    }
    return rows.assign(**counts, chunk=edges["chunk"].iloc[0])


def segment_components(chunk: pa.Table) -> pa.Table:
    """Split a DAG with edges ``(expr, s, o, s_size, o_size, chunk)`` into non-branching segments.

    Returns one row per SCC (``cluster``) and one per edge between segments. A segment's first SCC holds its metrics:
    ``from_source`` is the longest path, in SCCs, from a source to the segment's end, ``to_sink`` is the longest from
    its start to a sink, and ``n_below`` is the number of paths to a sink, or null on overflow.
    In every row, ``piece`` is the smallest SCC id in the weakly connected component.
    """
    edges = chunk.to_pandas()
    src, dst, nodes = factorize_endpoints(edges)
    n = len(nodes)
    predecessor = np.arange(len(nodes))
    sizes = endpoint_values(edges, src, dst, "size")
    is_internal = (np.bincount(src)[src] == 1) & (np.bincount(dst)[dst] == 1)
    predecessor[dst[is_internal]] = src[is_internal]
    prefix_sums, segment = forest_sums(
        predecessor, np.column_stack([np.ones_like(sizes), sizes]), downwards=True
    )
    segment_length = np.bincount(segment, minlength=n)
    segment_size = np.bincount(segment, sizes, n).astype(np.int64)

    s = segment[src[~is_internal]]
    o = dst[~is_internal]
    topo_order = topological_sort(s, o, n)
    to_sink = segment_length.tolist()
    path_counts = [1] * n
    for node, successors in reversed(topo_order):
        to_sink[node] += max([to_sink[successor] for successor in successors])
        path_counts[node] = min(
            sum([path_counts[successor] for successor in successors]), _COUNT_OVERFLOW
        )

    exprs = pa.array(nodes["expr"], chunk["expr"].type)
    node_ids = pa.array(nodes["node"], chunk["s"].type)
    components = node_ids.take(weak_labels(src, dst, n))
    scc_columns = {
        "expr": exprs,
        "piece": components,
        "cluster": node_ids,
        "cluster_size": sizes,
        "segment": node_ids.take(segment),
        "pos": prefix_sums[:, 0] - 1,
        "rank": prefix_sums[:, 1] - sizes,
        "length": segment_length,
        "is_first": np.bincount(o, minlength=n) == 0,
        "is_last": np.bincount(s, minlength=n) == 0,
        "from_source": longest_path_lengths(topo_order, segment_length, segment_length),
        "to_sink": to_sink,
        "n_below": pa.array(
            [count if count < _COUNT_OVERFLOW else None for count in path_counts],
            pa.int64(),
        ),
    }
    edge_columns = {"expr": exprs.take(s), "piece": components.take(s)}
    for endpoint, idx in (("s", s), ("o", o)):
        edge_columns |= {
            endpoint: node_ids.take(idx),
            f"{endpoint}_length": segment_length[idx],
            f"{endpoint}_size": segment_size[idx],
        }
    rows = pa.concat_tables(
        [pa.table(scc_columns), pa.table(edge_columns)], promote_options="default"
    ).combine_chunks()
    return rows.append_column("chunk", pa.repeat(chunk["chunk"][0], len(rows)))


def count_downstream_nodes(edges: pd.DataFrame, max_nodes: int) -> pd.DataFrame:
    """Count the nodes downstream of each segment with an outgoing edge, as ``(expr, piece, s, s_size, n_beyond)``.

    If any segment's count exceeds ``max_nodes``, its component is skipped and gets a single row with a count of 0.
    """
    src, dst, nodes = factorize_endpoints(edges)
    n = len(nodes)
    sizes = endpoint_values(edges, src, dst, "size").tolist()
    component = weak_labels(src, dst, n).tolist()
    descendants = [()] * n
    counts = [0] * n
    over_limit = {}
    for node, successors in reversed(topological_sort(src, dst, n)):
        if component[node] not in over_limit:
            descendants[node] = array(
                "i",
                set(successors).union(
                    *[descendants[successor] for successor in successors]
                ),
            )
            counts[node] = sum([sizes[descendant] for descendant in descendants[node]])
            if counts[node] > max_nodes:
                over_limit[component[node]], counts[node] = node, 0
    subjects, first_idx = np.unique(src, return_index=True)
    rows = (
        edges[["expr", "piece", "s", "s_size"]]
        .iloc[first_idx]
        .assign(n_beyond=np.array(counts)[subjects])
    )
    return rows[
        [over_limit.get(component[node], node) == node for node in subjects.tolist()]
    ]
