"""Executor-side step of ``operators.maximal_paths``, applied to a chunk of complete weakly connected components."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from hopweave.functions.pieces import topological_sort, factorize_endpoints

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task flushes its buffered paths once they contain this many node ids.
BATCH_IDS = 200_000


def _iter_maximal_paths(edges: pa.Table) -> Iterator[tuple[str, list]]:
    src, dst, nodes = factorize_endpoints(edges.to_pandas())
    successors = dict(topological_sort(src, dst, len(nodes)))
    exprs = nodes["expr"].tolist()
    node_ids = nodes["node"].tolist()
    for source in np.setdiff1d(src, dst).tolist():
        path = [node_ids[source]]
        stack = [iter(successors[source])]
        while path:
            if (node := next(stack[-1], None)) is None:
                del path[-1], stack[-1]
            elif node in successors:
                path.append(node_ids[node])
                stack.append(iter(successors[node]))
            else:
                yield exprs[source], [*path, node_ids[node]]


def enumerate_chunk_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one ``(expr, path)`` row per maximal path in a chunk of DAG edges ``(expr, s, o)``."""
    edges = pa.Table.from_batches(batches)
    schema = pa.schema({"expr": edges["expr"].type, "path": pa.list_(edges["s"].type)})
    exprs, paths, n_ids = [], [], 0
    for expr, path in _iter_maximal_paths(edges):
        if n_ids >= BATCH_IDS:
            yield pa.record_batch([exprs, paths], schema=schema)
            exprs, paths, n_ids = [], [], 0
        exprs.append(expr)
        paths.append(path)
        n_ids += len(path)
    yield pa.record_batch([exprs, paths], schema=schema)
