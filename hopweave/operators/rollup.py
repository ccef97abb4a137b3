"""Distinct counts rolled up a hierarchy that may have transitive edges, multiple parents and cycles."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.frames import allow_skew_split, union_all
from hopweave.operators.hubs import Fanout
from hopweave.operators.paths import as_relation
from hopweave.sources.scratch import materialize


def rollup(memberships: Mapping[str, DataFrame], closure: DataFrame) -> DataFrame:
    """Count the distinct members at or under each ``node`` of a hierarchy, with one column per ``memberships`` key.

    Each membership pairs a member ``s`` with its node ``o``; ``closure`` is the hierarchy's ``p+``.
    Members that belong to a single node, typically nearly all, are pre-aggregated before the join to
    ancestors. Only the rest are joined individually and deduplicated at shared ancestors;
    nodes with many such members use a tiled join to limit skew.
    """
    assignments = materialize(
        union_all(as_relation(pairs, name) for name, pairs in memberships.items())
    )
    ancestors = materialize(closure.filter("s <> o").selectExpr("s AS o", "o AS node"))
    member_stats = assignments.groupBy("expr", "s").agg(
        F.expr("count(*) AS n_homes"), F.expr("min(o) AS o")
    )

    def expand_to_ancestors(
        df: DataFrame, max_rows_per_key: int | None = None
    ) -> DataFrame:
        return df.withColumnRenamed("o", "node").unionByName(
            Fanout(df, ["o"], max_rows_per_key).join(ancestors).drop("o")
        )

    single_node_counts = expand_to_ancestors(
        member_stats.filter("n_homes = 1").groupBy("expr", "o").count(),
        max_rows_per_key=len(memberships),
    )
    multi_node_members = expand_to_ancestors(
        materialize(
            assignments.join(
                allow_skew_split(member_stats.filter("n_homes > 1")),
                ["s", "expr"],
                "left_semi",
            )
        )
    )
    counts = single_node_counts.unionByName(
        multi_node_members.distinct().groupBy("expr", "node").count()
    )
    return counts.groupBy("node").agg(
        *(
            F.sum(F.when(F.col("expr") == name, F.col("count")).otherwise(0)).alias(
                name
            )
            for name in memberships
        )
    )
