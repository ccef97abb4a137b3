"""Building, resuming, replacing and inspecting stored closure indexes."""

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hopweave.frames import union_all
from hopweave.operators import reach_index, sequences
from hopweave.operators.boundary import link_nodes
from hopweave.operators.condensation import condense_chainable
from hopweave.operators.paths import predicate_relations
from hopweave.operators.profile import edge_counts
from hopweave.operators.relays import build_layered_relations
from hopweave.operators.segments import SegmentGraph
from hopweave.operators.sequences import Expression
from hopweave.operators.statistics import shape_summary
from hopweave.sources import folders, tables
from hopweave.sources.index_store import IS_PREDICATE, IndexStore
from hopweave.sources.scratch import materialize, resolve_output_folder
from hopweave.sources.tables import (
    load_allowed_predicates,
    load_edges,
    load_triples,
    graph_fingerprint,
)

log = logging.getLogger(__name__)

_SHAPE_COLUMNS = (
    "cyclic",
    "n_nodes",
    "n_sources",
    "n_sinks",
    "max_hops",
    "max_cluster",
)


def open_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, IndexStore]:
    """Return the triples in ``data_dir`` and an index store that tracks their version by fingerprint."""
    store = IndexStore(
        spark,
        resolve_output_folder(spark, output_dir),
        source=graph_fingerprint(spark, data_dir),
    )
    return load_triples(spark, data_dir), store


def _predicate_entries(store: IndexStore) -> DataFrame:
    """Return the catalogue entries for chainable predicates.

    Other jobs may have written flat predicates or arbitrary sequences to the store; reports exclude those.
    """
    return store.catalogue().filter(f"chainable AND {IS_PREDICATE}")


def _sequence_entries(store: IndexStore, preds: DataFrame) -> DataFrame:
    return sequences.filter_allowed_sequences(
        store.catalogue().filter("chainable"), preds
    )


def build_indexes(
    spark: SparkSession,
    triples_path: str,
    predicates_path: str,
    output_dir: str,
    pred_type: str = "string",
) -> DataFrame:
    """Index all chainable predicates, then all chainable allowed sequences, and return their catalogue entries.

    Indexes are saved in batches as they are built, and up-to-date indexes are skipped. An interrupted build
    can therefore be resumed, and rerunning a completed build writes nothing.
    """
    start = time.monotonic()
    triples = tables.read_triples(spark, triples_path, pred_type=pred_type)
    preds = tables.read_predicates(spark, predicates_path, pred_type)
    store = IndexStore(
        spark, output_dir, source=folders.fingerprint_files(spark, triples_path)
    )
    store.add_all(triples, preds)
    entries = _predicate_entries(store).unionByName(_sequence_entries(store, preds))
    n_indexes, n_rows = entries.selectExpr(
        "count(*)", "coalesce(sum(index_rows), 0)"
    ).first()
    log.info(
        "%s holds %d indexes of %d rows after %.1f s",
        output_dir,
        n_indexes,
        n_rows,
        time.monotonic() - start,
    )
    return entries


def _build_from_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    input_paths = (
        tables.table_path(data_dir, name) for name in ("triples", "sequence_preds")
    )
    return build_indexes(spark, *input_paths, resolve_output_folder(spark, output_dir))


def build_all_indexes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a closure index for every chainable predicate and allowed sequence, and return per-index statistics."""
    entries = _build_from_folder(spark, data_dir, output_dir)
    return entries.selectExpr(
        "expr", "size(steps) AS n_steps", "n_edges", "n_nodes", "cyclic", "n_pairs"
    )


def index_build_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all indexes and return each one's edge count, stored row count and batch number (``save_no``).

    The catalogue also records ``save_ms``, the time spent building the indexes in that batch.
    """
    return _build_from_folder(spark, data_dir, output_dir).select(
        "expr", "n_edges", "index_rows", "save_no"
    )


def index_predicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index every chainable predicate and return each node's cluster and reachable node count."""
    triples, store = open_store(spark, data_dir, output_dir)
    store.add_predicates(triples)
    return (
        store.read_entries(_predicate_entries(store))
        .reach_counts()
        .withColumnRenamed("expr", "pred")
    )


def index_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index every chainable allowed sequence and return each node's cluster and reachable node count."""
    triples, store = open_store(spark, data_dir, output_dir)
    preds = load_allowed_predicates(spark, data_dir)
    store.add_sequences(triples, preds)
    return store.read_entries(_sequence_entries(store, preds)).reach_counts()


def index_hub_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expressions: Sequence[Expression] = (
        ("isA", "^isA"),
        ("cites", "^cites"),
        ("bornIn", "^livesIn"),
    ),
) -> DataFrame:
    """Index sequences that join on high-degree nodes, such as a shared class.

    Returns each node's cluster, out-degree and reachable node count. A step ``^p`` is the inverse of ``p``.
    The edges of these sequences are counted but never materialized.
    """
    store = IndexStore(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/two_way",
        source=graph_fingerprint(spark, data_dir),
    )
    index = store.ensure(
        sequences.step_triples(load_triples(spark, data_dir), expressions), expressions
    )
    node_stats = index.reach_counts().join(
        index.members.select("expr", "node", "n_out"), ["node", "expr"]
    )
    return node_stats.selectExpr(
        "expr", "node", "cluster", "cyclic", "n_out AS n_next", "n_reachable"
    )


def index_allowed_expressions(
    store: IndexStore, triples: DataFrame, preds: DataFrame
) -> DataFrame:
    """Index the chainable predicates in ``preds``, then their chainable sequences, and summarize each stored index.

    Each step has its own column, since a predicate such as a full IRI could be mistaken for a sequence.
    """
    pred_exprs = preds.withColumnRenamed("pred", "expr")
    store.add_predicates(triples, only=pred_exprs)
    store.add_sequences(triples, preds)

    def summarize_indexes(entries: DataFrame) -> DataFrame:
        expr_steps = entries.select("expr", "steps")
        return (
            store.read([entry.steps for entry in expr_steps.collect()])
            .summary()
            .join(expr_steps, "expr")
        )

    entry_dfs = _predicate_entries(store).join(
        pred_exprs, "expr", "left_semi"
    ), _sequence_entries(store, preds)
    step_columns = (f"nvl(get(steps, {i}), '') AS step_{i + 1}" for i in range(3))
    return union_all(map(summarize_indexes, entry_dfs)).selectExpr(
        *step_columns, "n_edges", "n_nodes", "n_pairs"
    )


def resume_index_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted predicate index build and report each predicate as kept, built or not chainable."""
    triples, store = open_store(spark, data_dir, output_dir)
    existing_entries = store.catalogue().selectExpr(
        "expr", "build", "'kept' AS outcome"
    )
    store.add_predicates(triples)
    indexed = _predicate_entries(store).join(
        existing_entries, ["expr", "build"], "left"
    )
    flat = edge_counts(
        predicate_relations(triples)
        .join(_predicate_entries(store), "expr", "left_anti")
        .distinct()
    )
    return indexed.selectExpr(
        "expr AS pred", "coalesce(outcome, 'built') AS outcome", "n_edges", "n_pairs"
    ).union(flat.selectExpr("expr", "'not_chainable'", "n_edges", "NULL"))


def pending_expressions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    priority_exprs: Sequence[Expression] = ("unitOf", ("worksAt", "ledBy")),
) -> DataFrame:
    """Index ``priority_exprs`` and return the chainable expressions that are not yet indexed."""
    triples, store = open_store(spark, data_dir, output_dir)
    store.drop_stale(triples)
    store.ensure(triples, priority_exprs)
    allowed = sequences.allowed_triples(
        triples, load_allowed_predicates(spark, data_dir)
    )
    candidates = materialize(store.pending(sequences.repeatable_sequences(allowed)))
    pending_seqs = candidates.join(
        build_layered_relations(allowed, candidates).profile().filter("chainable"),
        "expr",
    )
    pending_preds = (
        link_nodes(store.pending(predicate_relations(triples)))
        .selectExpr("expr", "1 AS n_steps")
        .distinct()
    )
    return pending_preds.union(pending_seqs.select("expr", "n_steps"))


def build_index(
    spark: SparkSession, data_dir: str, pred: str = "defersTo"
) -> DataFrame:
    """Index one predicate without storing the index, and return each node's cluster and reachable node count."""
    return (
        reach_index.build_index(load_edges(spark, data_dir, [pred]))
        .reach_counts()
        .drop("expr")
    )


def write_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expressions: Sequence[Expression] = ("handsOverTo", ("bornIn", "notedFor")),
) -> DataFrame:
    """Store indexes for the given predicates or sequences and return the catalogue entries of those with edges."""
    triples, store = open_store(spark, data_dir, output_dir)
    store.write(triples, expressions)
    return (
        store.entries(expressions)
        .filter("n_edges > 0")
        .select("expr", *_SHAPE_COLUMNS, "n_pairs")
    )


def read_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pred: str = "kindOf",
) -> DataFrame:
    """Count the nodes that can reach each node by reversing a stored index, building it first if missing."""
    triples, store = open_store(spark, data_dir, output_dir)
    index = store.ensure(triples, [pred])
    return (
        index.reversed()
        .reach_counts()
        .selectExpr("node", "cluster", "cyclic", "n_reachable AS n_reaching")
    )


def replace_and_read_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preds_to_store: Sequence[str] = ("unitOf", "unitof", "kindOf", "crew(s)_"),
    pred_to_replace: str = "kindOf",
    preds_to_read: Sequence[str] = ("unitof", "kindOf", "crew(s)_", "cites"),
) -> DataFrame:
    """Store several indexes in one directory, rebuild one of them and return the clusters of ``preds_to_read``.

    Any other indexes in the directory are ignored, since they may have been built from a different graph.
    """
    triples, store = open_store(spark, data_dir, output_dir)
    store.ensure(triples, preds_to_store)
    store.write(triples, [pred_to_replace])
    index = store.read(
        [pred for pred in preds_to_read if pred in (*preds_to_store, pred_to_replace)]
    )
    return index.members.selectExpr("expr AS pred", "node", "cluster", "cyclic")


def index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each chainable predicate and sequence: cycles, sources, sinks, longest path and largest cluster."""
    triples = load_triples(spark, data_dir)
    sequence_edges = sequences.sequence_relations(
        triples, load_allowed_predicates(spark, data_dir)
    )
    graph = SegmentGraph(
        condense_chainable(predicate_relations(triples).unionByName(sequence_edges))
    )
    return shape_summary(graph).select("expr", *_SHAPE_COLUMNS)
