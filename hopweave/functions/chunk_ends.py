"""Executor-side step of ``operators.boundary``, applied to bounded chunks of edges."""

import sys
from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from hopweave.functions.parcels import assign_buckets, pack_by_bucket
from hopweave.functions.pieces import rebatch

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bucket_endpoints(
    batches: Iterable[pa.RecordBatch], chunk_size: int, n_buckets: Mapping[str, int]
) -> Iterator[pa.RecordBatch]:
    """Yield packed rows ``(expr, bucket, leaves, nodes)`` with each chunk's distinct subjects and distinct objects.

    ``n_buckets`` gives each relation's bucket count, defaulting to one. A node that is both subject and object in a
    chunk proves that the relation is chainable, so the task emits only that node and skips the rest of the relation.
    """
    chainable_exprs = set()
    for edges in rebatch((batch.to_pandas() for batch in batches), chunk_size):
        endpoints = edges["s"].to_numpy(), edges["o"].to_numpy()
        for expr, row_idx in edges.groupby("expr").indices.items():
            if expr in chainable_exprs:
                continue
            subjects, objects = (pd.unique(endpoint[row_idx]) for endpoint in endpoints)
            if len(common_nodes := subjects[pd.Index(subjects).isin(objects)]):
                subjects = objects = common_nodes[:1]
                chainable_exprs.add(expr)
            for is_subject, nodes in ((True, subjects), (False, objects)):
                packed = pack_by_bucket(
                    assign_buckets(nodes, n_buckets.get(expr, 1)), nodes=nodes
                )
                expr_col, is_subject_col = (
                    pa.repeat(value, len(packed)) for value in (expr, is_subject)
                )
                yield from packed.add_column(0, "expr", expr_col).add_column(
                    2, "leaves", is_subject_col
                ).to_batches()
