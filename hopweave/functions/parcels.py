"""Executor-side steps that shuffle nodes as packed rows, each with a target ``bucket`` and one array per column.

Shuffling and sorting cost Spark far more per row than per array element. These steps only exchange ids,
so per-row overhead would otherwise dominate their cost.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from hopweave.functions.pieces import rebatch, local_roots, salted_order, dfs_order

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PACKED_ITEMS = 1024
# If a node's degree in a chunk exceeds this, its pairs with lower-degree neighbours go only to the neighbours' buckets.
HUB_DEGREE_THRESHOLD = 16


def assign_buckets(nodes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash each node to a bucket, deterministically across tasks."""
    return (pd.util.hash_array(nodes) % np.uint64(n_buckets)).astype(np.int64)


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack the column values into arrays by bucket, preserving input order within each bucket."""
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(
        (np.diff(buckets[order], prepend=-1) > 0)
        | (np.arange(len(order)) % MAX_PACKED_ITEMS == 0)
    )
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, pa.array(items[order]))
        for name, items in columns.items()
    }
    return pa.table({"bucket": buckets[order[starts]], **list_columns})


def _unpack(packed: pa.Table) -> pd.DataFrame:
    list_columns = packed.drop_columns("bucket")
    return pd.DataFrame(
        {
            name: list_columns[name].combine_chunks().flatten().to_numpy()
            for name in list_columns.column_names
        }
    )


def bucket_pairs(
    batches: Iterable[pa.RecordBatch], size: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Route each pair ``(s, o)`` to both endpoints' buckets, skipping high-degree endpoints to avoid unbounded skew."""
    for pairs in rebatch((batch.to_pandas() for batch in batches), size):
        codes, nodes = pd.factorize(np.concatenate([pairs["s"], pairs["o"]]), sort=True)
        encoded_edges = np.sort(codes * len(nodes) + np.roll(codes, len(pairs)))
        src, dst = np.divmod(
            encoded_edges[np.diff(encoded_edges, prepend=-1) > 0], len(nodes)
        )
        degrees = np.bincount(src)
        emit_mask = degrees[src] <= np.maximum(degrees[dst], HUB_DEGREE_THRESHOLD)
        yield from pack_by_bucket(
            assign_buckets(nodes, n_buckets)[src[emit_mask]],
            s=nodes[src[emit_mask]],
            o=nodes[dst[emit_mask]],
        ).to_batches()


def local_components(
    pairs: pd.DataFrame, salt: int, with_dfs_order: bool
) -> pd.DataFrame:
    """Return ``(node, component)`` for each node in ``pairs``, plus its DFS position ``turn`` if ``with_dfs_order``."""
    components = local_roots(pairs, salt).rename(columns={"root": "component"})
    if not with_dfs_order:
        return components
    return components.assign(
        turn=dfs_order(
            pairs.drop_duplicates().sort_values(["s", "o"]), components["node"]
        )
    )


def merge_bucket(
    packed: pa.Table, salt: int, with_dfs_order: bool, n_buckets: int
) -> pa.Table:
    """Compute :func:`local_components` for one bucket's pairs and repack the result by each node's bucket."""
    components = local_components(_unpack(packed), salt, with_dfs_order).sort_values(
        "component"
    )
    columns = {name: column.to_numpy() for name, column in components.items()}
    return pack_by_bucket(assign_buckets(columns["node"], n_buckets), **columns)


def choose_components(packed: pa.Table, salt: int) -> pa.Table:
    """Select one component per node, and emit ``open`` rows that link its other candidate components to that one."""
    candidates = _unpack(packed)
    candidates = candidates.iloc[salted_order(candidates["component"].to_numpy(), salt)]
    selected = candidates.groupby("node", sort=False)["component"].transform("first")
    merge_edges = candidates.assign(node=candidates["component"], component=selected)[
        candidates["component"] != selected
    ]
    assignments = candidates.drop_duplicates("node")
    pending_merges = merge_edges.drop_duplicates(["node", "component"])
    rows = pd.concat([assignments.assign(open=False), pending_merges.assign(open=True)])
    return pa.table({name: column.to_numpy() for name, column in rows.items()})
