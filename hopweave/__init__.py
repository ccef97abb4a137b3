"""Path analytics over edge-labelled graphs, on Spark.

Operators take and return DataFrames with a few standard schemas:

* triples ``(sub, pred, obj)``: the graph. Contains no nulls, but may contain duplicate rows.
* pairs ``(s, o)``: the distinct results of a path query.
* edges ``(expr, s, o)``: multiple relations in one table. ``expr`` is a predicate, or the steps of a
  predicate sequence joined by ``/``. It is part of every key, so one job processes all relations.

Nodes are 64-bit ids or strings. Join keys list the node before ``expr``, because Spark sorts fastest
when the leading key has high cardinality.
"""

__version__ = "0.1.0"
