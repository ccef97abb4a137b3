"""Jobs that export derived graphs for downstream consumers. Each run writes a new versioned directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from hopweave.functions.ntriples import format_statement
from hopweave.operators import inference
from hopweave.operators.closure import seeded_closure
from hopweave.operators.paths import filter_relations, predicate_relations
from hopweave.sources import folders
from hopweave.sources.dictionary import decode
from hopweave.sources.scratch import materialize, resolve_output_folder, scratch_scope
from hopweave.sources.sinks import (
    read_partitioned_by_name,
    write_partitioned_by_name,
    write_table,
)
from hopweave.sources.tables import (
    load_dictionary,
    load_triples,
    load_start_nodes,
    table_schema,
)


def materialize_inferred_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alias_pred: str = "sameEntity",
    transitive: Sequence[str] = ("kindOf", "liesIn", "unitOf"),
    inherited: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge aliases, infer transitive and inherited triples, write them partitioned by predicate and read them back.

    ``inferred/<run>/triples`` records each triple's origin as ``stated``, ``merged`` or ``inferred``. The sibling
    ``aliases`` table maps each replaced node to its smallest alias. By default ``isA`` is inherited along ``kindOf``.
    """
    run_dir = folders.next_version_path(
        spark, f"{resolve_output_folder(spark, output_dir)}/inferred"
    )
    triples = load_triples(spark, data_dir)
    with scratch_scope(spark):
        aliases = write_table(
            inference.find_aliases(triples, alias_pred), f"{run_dir}/aliases"
        )
        merged = materialize(
            inference.merge_aliases(
                triples.filter(triples["pred"] != alias_pred), aliases
            )
        )
        enriched = inference.infer_triples(
            merged, transitive, {"isA": "kindOf"} if inherited is None else inherited
        )
        write_partitioned_by_name(enriched, "pred", f"{run_dir}/triples", order=["sub"])
    return read_partitioned_by_name(
        spark, f"{run_dir}/triples", f"{table_schema('triples')}, origin string"
    )


def export_reachable_subgraph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = "http://kg.example/p/",
) -> DataFrame:
    """Export the subgraph reachable from the start nodes to ``subgraph`` as N-Triples.

    Includes every triple whose subject is a start node or is reachable from one via that start node's predicate.
    Returns each triple with its ``line`` and a flag indicating whether its object is also a selected node.
    """
    triples = load_triples(spark, data_dir)
    start_nodes = materialize(load_start_nodes(spark, data_dir))
    edges = filter_relations(predicate_relations(triples), start_nodes)
    reachable = seeded_closure(
        start_nodes.selectExpr("expr", "0 AS s", "s AS o"), edges
    )
    selected_nodes = materialize(reachable.selectExpr("o AS sub").distinct())
    subgraph = triples.join(selected_nodes, "sub", "left_semi").distinct()
    flagged = subgraph.join(
        selected_nodes.selectExpr("sub AS obj", "true AS found"), "obj", "left"
    )
    decoded = decode(flagged, load_dictionary(spark, data_dir), ["obj", "sub"])
    lines = decoded.withColumn("line", format_statement(namespace))
    lines = materialize(
        lines.selectExpr(
            "sub", "pred", "obj", "line", "found IS NOT NULL AS obj_selected"
        )
    )
    lines.select("line").write.text(
        folders.next_version_path(
            spark, f"{resolve_output_folder(spark, output_dir)}/subgraph"
        )
    )
    return lines
