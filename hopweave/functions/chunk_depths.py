"""Executor-side steps of ``operators.depths``, each applied to one bounded chunk of DAG edges.

Each edge ``(expr, s, o)`` carries the sizes ``s_size`` and ``o_size`` of the strongly connected components (SCCs)
it connects. Entering an SCC of size 0 (a relay node) does not increase the depth.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from hopweave.functions.pieces import (
    endpoint_values,
    topological_sort,
    longest_path_lengths,
    factorize_endpoints,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def survey_links(links: pd.DataFrame) -> pd.DataFrame:
    """Add chunk-local ``s_depth`` and ``o_depth``, and classify each edge relative to nodes shared with other chunks.

    ``upstream`` marks edges unreachable from any shared node. ``bridges`` marks edges on a path between two shared nodes.
    """
    src, dst, nodes = factorize_endpoints(links)
    topo_order = topological_sort(src, dst, len(nodes))
    is_shared = endpoint_values(links, src, dst, "shared")
    depths = longest_path_lengths(
        topo_order, np.minimum(endpoint_values(links, src, dst, "size"), 1)
    )
    reachable_from_shared = is_shared.tolist()
    reaches_shared = is_shared.tolist()
    for node, successors in topo_order:
        if reachable_from_shared[node]:
            for successor in successors:
                reachable_from_shared[successor] = True
    for node, successors in reversed(topo_order):
        if reachable_from_shared[node] and not reaches_shared[node]:
            reaches_shared[node] = any(
                reaches_shared[successor] for successor in successors
            )
    upstream = ~np.array(reachable_from_shared)[src]
    bridges = ~upstream & np.array(reaches_shared)[dst]
    return links.assign(
        s_depth=depths[src], o_depth=depths[dst], upstream=upstream, bridges=bridges
    )


def hang_clusters(links: pd.DataFrame) -> pd.DataFrame:
    """Compute each SCC's depth and parent from :func:`survey_links` output in which some ``s_depth`` values were raised.

    Returns one row per endpoint with its updated ``depth``, its deepest predecessor ``above`` and that predecessor's
    ``above_depth``. An SCC with no predecessor in the chunk is its own parent, with ``above_depth`` -1.
    ``scattered`` is true if the SCC may have siblings in other chunks.
    """
    src, dst, nodes = factorize_endpoints(links)
    n = len(nodes)
    node_ids = nodes["node"].to_numpy()
    is_downstream = ~links["upstream"].to_numpy()
    sizes, is_shared = (
        endpoint_values(links, src, dst, name) for name in ("size", "shared")
    )
    initial_depths = np.zeros(n, np.int64)
    encoded_parent = np.full(n, -1)
    edge_idx = np.zeros(n, np.int64)
    initial_depths[src] = links["s_depth"]
    edge_idx[src] = edge_idx[dst] = np.arange(len(links))
    depths = longest_path_lengths(
        topological_sort(src[is_downstream], dst[is_downstream], n),
        np.minimum(sizes, 1),
        initial_depths,
    )
    np.maximum.at(encoded_parent, dst, depths[src] * n + src)
    return nodes.assign(
        piece=links["piece"].to_numpy()[edge_idx],
        chunk=links["chunk"].iloc[0],
        cluster_size=sizes,
        n_links=np.bincount(src, minlength=n),
        shared=is_shared,
        depth=np.where(
            encoded_parent < 0, 0, encoded_parent // n + np.minimum(sizes, 1)
        ),
        above=node_ids[np.where(encoded_parent < 0, np.arange(n), encoded_parent % n)],
        above_depth=encoded_parent // n,
        scattered=(encoded_parent < 0) | is_shared[encoded_parent % n],
    )
