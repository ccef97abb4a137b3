"""Partition graph edges into size-bounded chunks so that neighbouring nodes share a task."""

from functools import cached_property, reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hopweave.frames import repartition_by_keys
from hopweave.functions.parcels import (
    choose_components,
    merge_bucket,
    local_components,
    bucket_pairs,
)
from hopweave.functions.pieces import rebatch, local_roots
from hopweave.sources.scratch import ScratchTable, materialize_dataframes, materialize

# Target number of edges per chunk. Larger connected components are split across several chunks.
CHUNK_EDGES = 250_000
# Small components are batched into chunks of about this many edges to amortize Python call overhead.
GROUP_EDGES = 10_000

_PACKED_PAIRS_SCHEMA = "bucket bigint, s array<bigint>, o array<bigint>"


class Chunks(NamedTuple):
    """Edges labelled with their ``chunk`` and their connected component ID, ``root``.

    Attributes:
        whole: edges of the components that fit in a single chunk, partitioned by chunk.
        cut: the ``n_cut`` materialized edges of the components that are split across chunks.
        size: maximum number of edges a component can have in one chunk.
    """

    whole: DataFrame
    cut: DataFrame
    n_cut: int
    size: int

    @property
    def large(self) -> DataFrame:
        """Materialized edges of the components that exceed the chunk size."""
        return self.cut


def _contract(
    pairs: DataFrame, salt: int, chunk_rows: int, n_pairs: int | None
) -> DataFrame:
    """Contract neighbourhoods within each task, returning ``(node, root, chosen, is_first)`` per node and chunk.

    The result is correct for any partitioning, so Spark may spread a high-degree node over many tasks. Each
    partition is fully sorted so that a retried task produces the same chunks.
    """
    schema = "node {0}, root {0}".format(dict(pairs.dtypes)["s"])

    def contract_partition(batches):
        for chunk in rebatch(batches, chunk_rows):
            yield local_roots(chunk, salt)

    neighbours = pairs.selectExpr("stack(2, s, o, o, s) AS (s, o)").hint(
        "rebalance", "s"
    )
    if n_pairs is not None:
        neighbours = neighbours.coalesce(2 * n_pairs // chunk_rows + 1)
    return (
        neighbours.sortWithinPartitions("s", "o")
        .mapInPandas(contract_partition, schema)
        .selectExpr(
            "*",
            "first(root) OVER (PARTITION BY node ORDER BY root) AS chosen",
            "row_number() OVER (PARTITION BY node ORDER BY root) = 1 AS is_first",
        )
    )


def contraction_levels(
    pairs: DataFrame, chunk_rows: int, n_pairs: int | None
) -> list[DataFrame]:
    """Return a materialized ``(node, component)`` mapping for each level of a randomised graph contraction.

    The first level merges the endpoints of ``pairs``; each later level merges the previous level's components.
    A pass replaces neighbourhoods with their roots and connects roots that share a node, which shrinks the graph
    by a constant factor regardless of its diameter. Fuller chunks contract more, so each task gets about one
    chunk once the number of pairs is known.
    """
    levels = []
    for salt in count():
        merged = ScratchTable(
            _contract(pairs, salt, chunk_rows, n_pairs), "root <> chosen"
        )
        levels.append(
            merged.rows.where("is_first")
            .drop("root", "is_first")
            .withColumnRenamed("chosen", "component")
        )
        if not (n_pairs := merged.count):
            return levels
        pairs = (
            merged.rows.where("root <> chosen")
            .selectExpr("root AS s", "chosen AS o")
            .distinct()
        )


def _contract_packed(
    pairs: DataFrame, n_pairs: int, size: int, salt: int, in_turn: bool
) -> DataFrame:
    """Run one contraction pass over materialized integer pairs.

    Returns a ``(node, component)`` row per node, plus the unresolved pairs, flagged ``open``. If the input fits
    in one chunk, no pairs are left unresolved.
    """
    columns = ["node", "component", "turn"] if in_turn else ["node", "component"]
    flat_schema, packed_schema = (
        ", ".join(f"{name} {dtype}" for name in columns)
        for dtype in ("bigint", "array<bigint>")
    )
    if n_pairs <= size:
        single_bucket = pairs.selectExpr("*", "0L AS bucket").groupBy("bucket")
        components = single_bucket.applyInPandas(
            lambda pdf: local_components(pdf, salt, in_turn), flat_schema
        )
        return components.selectExpr("*", "false AS open")
    n_buckets = n_pairs // size + 1

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return repartition_by_keys(df, "bucket", n_keys=4 * n_buckets).groupBy("bucket")

    bucketed = pairs.mapInArrow(
        lambda batches: bucket_pairs(batches, size, n_buckets), _PACKED_PAIRS_SCHEMA
    )
    merged = group_by_bucket(bucketed).applyInArrow(
        lambda table: merge_bucket(table, salt, in_turn, n_buckets),
        f"bucket bigint, {packed_schema}",
    )
    return group_by_bucket(merged).applyInArrow(
        lambda table: choose_components(table, salt), f"{flat_schema}, open boolean"
    )


def _packed_contraction_levels(
    pairs: DataFrame, n_pairs: int, size: int, in_turn: bool
) -> list[DataFrame]:
    """Compute :func:`contraction_levels` for materialized integer pairs, packed into arrays to shuffle fewer rows.

    With ``in_turn``, every level after the first also has a sort key, ``turn``, that mostly keeps adjacent nodes
    consecutive.
    """
    levels = []
    for salt in count():
        merged = ScratchTable(
            _contract_packed(pairs, n_pairs, size, salt, in_turn and salt > 0),
            counting="open",
        )
        levels.append(merged.rows.where("NOT open").drop("open"))
        if not (n_pairs := merged.count):
            return levels
        pairs = merged.rows.where("open").selectExpr("node AS s", "component AS o")


def resolve_components(levels: list[DataFrame]) -> DataFrame:
    """Return ``(node, component)``, mapping each node of the first level to its final component."""

    def compose_levels(coarse: DataFrame, fine: DataFrame) -> DataFrame:
        parents = coarse.selectExpr("node AS component", "component AS above")
        return fine.join(parents, "component", "left").selectExpr(
            "node", "coalesce(above, component) AS component"
        )

    return reduce(compose_levels, reversed(levels))


def _hierarchy_paths(levels: list[DataFrame]) -> DataFrame:
    """Return each node's path through the contraction hierarchy as ``(node, trail)``.

    ``trail`` holds the component ID, then the ``turn`` and ID of each enclosing neighbourhood, largest first.
    """
    paths = None
    for level in reversed(levels):
        prefix_sql = (
            "array(component)" if paths is None else "nvl(trail, array(component))"
        )
        joined = (
            level
            if paths is None
            else level.join(paths.toDF("component", "trail"), "component", "left")
        )
        suffix_sql = "array(turn, node)" if "turn" in level.columns else "array()"
        paths = joined.selectExpr(
            "node", f"concat({prefix_sql}, {suffix_sql}) AS trail"
        )
    return paths


def assign_ordered_chunks(
    df: DataFrame, n_rows: int, size: int, partition_cols: list[str], *sort_cols: str
) -> DataFrame:
    """Add a ``chunk`` ID to runs of at most ``size`` rows, ordered by ``partition_cols`` and then ``sort_cols``."""
    n_partitions = min(
        n_rows // (4 * size) + 1,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    sorted_df = df.repartitionByRange(
        n_partitions, *partition_cols
    ).sortWithinPartitions(*partition_cols, *sort_cols)
    return sorted_df.selectExpr(
        "*", f"monotonically_increasing_id() DIV {size} AS chunk"
    )


class ConnectedComponents:
    """Connected components of ``n_edges`` materialized rows ``(expr, s, o, ...)``.

    Nodes are keyed by hash; a collision only merges two components.

    Has the same attributes as :class:`Chunks`, but splits large components lazily, when ``cut`` is accessed.
    Callers that may access it should set ``in_turn``, which sorts adjacent neighbourhoods together.

    ``common`` is a SQL expression for a node that is ignored for connectivity: each of its edges is assigned to
    the component of the other endpoint.
    """

    def __init__(
        self,
        edges: DataFrame,
        n_edges: int,
        size: int = CHUNK_EDGES,
        common: str = "NULL",
        in_turn: bool = False,
    ) -> None:
        # XOR preserves patterns in integer IDs, so the keys compress as well as the IDs do.
        key_template = (
            "(xxhash64(expr) ^ {})"
            if dict(edges.dtypes)["s"] == "bigint"
            else "xxhash64(expr, {})"
        )
        endpoints = f"if(s = {common}, o, s), if(o = {common}, s, o)"
        node_key = key_template.format(f"least({endpoints})")
        other_key = key_template.format(f"greatest({endpoints})")
        self.size = size
        self.n_cut = 0
        self._keys = (f"{node_key} AS node", f"{other_key} AS other")
        self._levels = _packed_contraction_levels(
            edges.selectExpr(*self._keys).toDF("s", "o"), n_edges, size, in_turn
        )
        labelled = edges.join(
            resolve_components(self._levels).toDF("node", "root"),
            F.expr(f"{node_key} = node"),
        ).drop("node")
        self._rest = labelled.limit(0)
        if n_edges > size:
            labelled = materialize(labelled)
            if (
                oversized := ScratchTable(
                    labelled.groupBy("root").count().where(f"count > {size}")
                )
            ).count:
                self._rest, labelled = (
                    labelled.join(oversized.rows, "root", how)
                    for how in ("left_semi", "left_anti")
                )
                self.n_cut = oversized.rows.selectExpr("sum(count)").first()[0]
        n_groups = n_edges // min(GROUP_EDGES, size) + 1
        unsplit_edges = labelled.selectExpr(
            *edges.columns, "root", f"pmod(xxhash64(root), {n_groups}) AS chunk"
        )
        self.whole = repartition_by_keys(unsplit_edges, "chunk", n_keys=n_groups)

    @cached_property
    def large(self) -> DataFrame:
        """Materialized edges of the components that exceed the chunk size, with their ``root``."""
        return materialize(self._rest)

    @cached_property
    def cut(self) -> DataFrame:
        """Edges of the large components, split into chunks.

        Contraction builds each component from nested neighbourhoods. Edges are sorted by that hierarchy, each
        next to its reverse, so that short cycles and chain segments stay together.
        """
        if not self.n_cut:
            return self.whole.limit(0)
        with_paths = self._rest.selectExpr("*", *self._keys).join(
            _hierarchy_paths(self._levels), "node"
        )
        chunked = assign_ordered_chunks(
            with_paths,
            self.n_cut,
            self.size,
            ["trail", "node", "other"],
            "s",
            "o",
            "expr",
        )
        return materialize(chunked.select(*self.whole.columns))


def partition_edges(
    edges: DataFrame, n_edges: int, size: int = CHUNK_EDGES, common: str = "NULL"
) -> Chunks:
    """Partition materialized rows ``(expr, s, o, ...)`` into chunks by their :class:`ConnectedComponents`."""
    components = ConnectedComponents(edges, n_edges, size, common, in_turn=True)
    return Chunks(components.whole, components.cut, components.n_cut, size)


def with_chunks(
    edges: DataFrame, size: int = CHUNK_EDGES, common: str = "NULL"
) -> DataFrame:
    """Materialize ``edges`` with the ``chunk`` from :func:`partition_edges`. Unsplit components get negative IDs."""

    def build_chunked_edges() -> list[DataFrame]:
        edge_table = ScratchTable(edges)
        chunks = partition_edges(edge_table.rows, edge_table.count, size, common)
        return [
            chunks.whole.withColumn("chunk", -1 - F.col("chunk"))
            .unionByName(chunks.cut)
            .drop("root")
        ]

    return materialize_dataframes(edges.sparkSession, build_chunked_edges)[0]
