"""Aggregate expressions that fingerprint a set without collecting it."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_digest(*columns: str) -> Column:
    """Return the count and a 128-bit hash of a group of distinct rows, independent of order and partitioning."""
    hash_exprs = (
        f"hex(bit_xor(xxhash64({seed}, {', '.join(columns)}, {seed})))"
        for seed in (1, 2)
    )
    return F.expr(f"concat_ws('-', count(*), {', '.join(hash_exprs)})")


def edge_digest() -> Column:
    """Return a digest of a relation's edges, aggregated from one ``(node, n_out, ends_digest)`` row per node.

    ``ends_digest`` is the XOR of ``xxhash64`` over the node's ``n_out`` successors.
    """
    hash_exprs = (
        f"hex(bit_xor(if(n_out > 0, xxhash64({seed}, node, n_out, ends_digest), 0)))"
        for seed in (1, 2)
    )
    return F.expr(f"concat_ws('-', sum(n_out), {', '.join(hash_exprs)})")
