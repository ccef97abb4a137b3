"""Parquet storage for closure indexes, with a catalogue of committed indexes.

::

    catalogue/                       one row per committed index, referencing its base build and later patches
    builds/<build>/<table>/<name>/   the tables of a ReachIndex, partitioned by expression
    builds/<build>/retired/<name>/   for a patch, the connected components that it replaces
    nodes/<source>/                  all nodes of the graph

An index is keyed by its steps, never by its name. A build never modifies another build's files, and is committed
by writing the catalogue. Files that the catalogue does not reference, left by an interrupted build or a replaced
index, are never read.
"""

import logging
import time
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from threading import Lock
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopweave.concurrency import run_together
from hopweave.frames import empty_frame, union_all
from hopweave.operators import sequences
from hopweave.operators.boundary import filter_chainable
from hopweave.operators.changes import affected_nodes
from hopweave.operators.closure import transitive_closure
from hopweave.operators.labels import TABLE_SCHEMAS
from hopweave.operators.paths import graph_nodes, filter_relations, predicate_relations
from hopweave.operators.reach_index import ReachIndex, build_reach_index
from hopweave.operators.relays import (
    Relations,
    plain_relations,
    build_layered_relations,
)
from hopweave.operators.sequences import (
    Expression,
    expression_edges,
    expression_frame,
    expression_name,
    steps_of,
)
from hopweave.sources import folders
from hopweave.sources.scratch import materialize, scratch_scope
from hopweave.sources.sinks import read_partitioned_by_name, write_partitioned_by_name
from hopweave.sources.versioned import ONE_BUCKET, VersionedTable

log = logging.getLogger(__name__)

# Indexes are batched into one build only up to this fraction of the store's edges, and up to this many edges.
BUILD_SHARE = 0.25
EDGES_PER_BUILD = 5_000_000_000
# Concurrent builds fill the idle time between their small jobs. This also caps the builds lost to an interruption.
CONCURRENT_BUILDS = 5
# An index is rebuilt, not patched, once it has this many patches or they would replace over this fraction of it.
MAX_PATCHES = 8
MAX_RETIRED_SHARE = 0.5

IS_PREDICATE = "size(steps) = 1"

_COUNTS = "n_edges n_nodes n_sources n_sinks max_cluster max_hops n_pairs index_rows hub_rows n_retired".split()
_CATALOGUE_SCHEMA = f"""expr string, steps array<string>, chainable boolean, cyclic boolean,
    {", ".join(f"{name} bigint" for name in _COUNTS)}, save_no int, save_ms bigint, build string,
    patches array<string>, fingerprint string, source string"""
_OUTCOME_SCHEMA = "expr string, outcome string, n_edges bigint, n_pairs bigint"
_OTHER_SCHEMAS = {"retired": "expr string, piece {0}", "nodes": "node {0}"}
_PIECE = ["piece", "expr"]

Steps = tuple[str, ...]


class _PendingBuild(NamedTuple):
    """The edge count of each index to build, and materialized relations that include their edges."""

    relations: Relations
    sizes: dict[Steps, int]


class _PatchPlan(NamedTuple):
    """The relations to label, the histories of the indexes to patch, and the retained and retired components."""

    relations: Relations
    histories: dict[str, dict]
    kept: ReachIndex | None = None
    retired: DataFrame | None = None


def _split_by_kind(expressions: Iterable[Expression]) -> list[list[Steps]]:
    """Split expressions into predicates and sequences, since a predicate and a sequence may have the same name."""
    unique_steps = sorted({steps_of(expression) for expression in expressions})
    groups = [steps for steps in unique_steps if len(steps) == 1], [
        steps for steps in unique_steps if len(steps) > 1
    ]
    return [group for group in groups if group]


def _build_relations(triples: DataFrame, listed: Sequence[Steps]) -> Relations:
    """Build the relations for ``listed``, which must contain either only predicates or only sequences."""
    filtered_triples = triples.where(
        F.col("pred").isin(*sorted({pred for steps in listed for pred in steps}))
    )
    if len(listed[0]) == 1:
        return plain_relations(predicate_relations(filtered_triples))
    allowed = materialize(filtered_triples.select("sub", "pred", "obj").distinct())
    return build_layered_relations(
        allowed, expression_frame(triples.sparkSession, listed).coalesce(1)
    )


def _profile_relations(
    relations: Relations, sequences_df: DataFrame | None
) -> dict[Steps, Row]:
    """Return the profile of each non-empty relation. If ``sequences_df`` is None, treat them as predicates."""
    profile = relations.profile()
    df = (
        profile.selectExpr("*", "array(expr) AS steps")
        if sequences_df is None
        else profile.join(sequences_df, "expr")
    )
    return {tuple(row.steps): row for row in df.collect()}


def _pack_by_size(sizes: dict[Steps, int], limit: float) -> list[list[Expression]]:
    """Bin-pack expressions using first-fit decreasing. An expression larger than ``limit`` gets its own batch."""
    batches, capacities = [], []
    for steps, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        batch_idx = next(
            (i for i, capacity in enumerate(capacities) if size <= capacity),
            len(batches),
        )
        if batch_idx == len(batches):
            batches.append([])
            capacities.append(limit)
        batches[batch_idx].append(list(steps))
        capacities[batch_idx] -= size
    return batches


def _require_distinct_names(expressions: Iterable[Expression]) -> None:
    steps_by_name = {}
    for steps in map(steps_of, expressions):
        if (other := steps_by_name.setdefault(expression_name(steps), steps)) != steps:
            raise ValueError(
                f"{other} and {steps} read alike; ask for them in separate calls."
            )


def _missing_expressions(
    expressions: Sequence[Expression], entries: Sequence[Row]
) -> list[Expression]:
    stored = {tuple(entry.steps) for entry in entries}
    return [
        expression for expression in expressions if steps_of(expression) not in stored
    ]


def _exclude_components(index: ReachIndex, components: DataFrame) -> ReachIndex:
    return index.filtered(lambda df: df.join(components, _PIECE, "left_anti"))


class IndexStore:
    """A directory of closure indexes. Supports one writer at a time; writes never affect concurrent readers.

    ``source`` identifies the version of the triples passed to the methods, for example the result of
    :func:`hopweave.sources.folders.fingerprint_files` on their table. An index built from the same source is assumed
    current. Any other is validated against the triples before use, and its changed connected components are reindexed.
    ``sizes`` are forwarded to :func:`hopweave.operators.labels.build_interval_labels`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        node_type: str = "bigint",
        source: str | None = None,
        **sizes: int,
    ) -> None:
        self.spark = spark
        self.path = path
        self._source = source
        self._sizes = sizes
        self._schemas = {
            name: ddl.format(node_type)
            for name, ddl in (TABLE_SCHEMAS | _OTHER_SCHEMAS).items()
        }
        self._catalogue = VersionedTable(
            spark, f"{path}/catalogue", _CATALOGUE_SCHEMA, ["steps"], ONE_BUCKET
        )
        self._saving = Lock()

    def catalogue(self) -> DataFrame:
        """Return one row per committed index, with its graph statistics, size, save number and build duration.

        Entries in the legacy layout, which predates patches, are treated as uncommitted.
        """
        return self._catalogue.read().where("patches IS NOT NULL")

    def entries(self, expressions: Sequence[Expression]) -> DataFrame:
        """Return the catalogue rows for those ``expressions`` that have a stored index."""
        return self.catalogue().where(
            F.col("steps").isin([F.lit(list(steps_of(expr))) for expr in expressions])
        )

    def pending(self, df: DataFrame) -> DataFrame:
        """Return the rows with no committed index, matching on ``steps`` if present, else on the predicate ``expr``."""
        if "steps" in df.columns:
            return df.join(self.catalogue().select("steps"), "steps", "left_anti")
        return df.join(
            self.catalogue().where(IS_PREDICATE).select("expr"), "expr", "left_anti"
        )

    def read(self, expressions: Sequence[Expression] | None = None) -> ReachIndex:
        """Read all committed indexes, or only the partitions for ``expressions``. Missing indexes yield no rows."""
        return self.read_entries(
            self.catalogue() if expressions is None else self.entries(expressions)
        )

    def read_entries(self, entries: DataFrame) -> ReachIndex:
        """Read the indexes for the given catalogue rows. Raises ``ValueError`` if two share a name."""
        return self._open(entries.collect())

    def read_current(self, triples: DataFrame, entries: DataFrame) -> ReachIndex:
        """Like :meth:`read_entries`, but skip stale indexes. Does not modify the store."""
        return self._open(self._verify(triples, entries)[0])

    def nodes(self, triples: DataFrame) -> DataFrame:
        """Return all graph nodes, from the stored table if it exists. ``p*`` pairs each of them with itself."""
        node_table = self._node_table()
        return (
            node_table.read()
            if self._source and node_table.exists()
            else graph_nodes(triples)
        )

    def closure(
        self, triples: DataFrame, expressions: Sequence[Expression]
    ) -> DataFrame:
        """Return ``(expr, s, o)`` for ``p+``, using current indexes and falling back to traversing ``triples``."""
        _require_distinct_names(expressions)
        current, _ = self._verify(triples, self.entries(expressions))
        pairs = self._open(current).pairs()
        missing = _missing_expressions(expressions, current)
        return (
            pairs.unionByName(transitive_closure(expression_edges(triples, missing)))
            if missing
            else pairs
        )

    def write(self, triples: DataFrame, expressions: Sequence[Expression]) -> None:
        """Build full indexes for ``expressions``, chainable or not, replacing any stored ones."""
        self._build(triples, expressions, patch=False)

    def ensure(
        self, triples: DataFrame, expressions: Sequence[Expression]
    ) -> ReachIndex:
        """Read the indexes for ``expressions``, first building missing ones and updating stale ones."""
        _require_distinct_names(expressions)
        current, _ = self._confirm(triples, self.entries(expressions))
        return self._open(
            [
                *current,
                *self._build(triples, _missing_expressions(expressions, current)),
            ]
        )

    def update(self, pred: str, triples: DataFrame, edited: DataFrame) -> None:
        """Incrementally update a predicate's index. ``edited`` ``(expr, s, o)`` must include every changed edge.

        Only the affected connected components are relabelled and written.
        """
        self._build(triples, [pred], edited=edited)

    def add_predicates(
        self,
        triples: DataFrame,
        only: DataFrame | None = None,
        include_non_chainable: bool = False,
    ) -> None:
        """Index the predicates that have no current index, optionally restricted to those in ``only`` ``(expr)``.

        Non-chainable predicates need no index and are skipped unless ``include_non_chainable`` is set.
        """
        self.drop_stale(triples, IS_PREDICATE)
        with scratch_scope(self.spark):
            edges = self.pending(predicate_relations(triples))
            edges = edges if only is None else filter_relations(edges, only)
            relations = plain_relations(
                edges if include_non_chainable else filter_chainable(edges)
            ).stored()
            sizes = {
                (row.expr,): row.n_edges for row in relations.edge_counts().collect()
            }
            self._save_in_groups(_PendingBuild(relations, sizes))

    def add_sequences(self, triples: DataFrame, preds: DataFrame) -> None:
        """Index the chainable sequences of ``preds`` that have no current index. Other sequences are never composed."""
        with scratch_scope(self.spark):
            self._save_in_groups(self._pending_sequences(triples, preds))

    def add_all(self, triples: DataFrame, preds: DataFrame) -> None:
        """Like :meth:`add_predicates` then :meth:`add_sequences`, but compute the sequence edges concurrently.

        Also stores the source's nodes, so that ``p*`` queries do not have to scan the triples.
        """
        initial_tasks = partial(self.add_predicates, triples), partial(
            self._save_nodes, triples
        )
        with scratch_scope(self.spark):
            *_, pending = run_together(
                self.spark,
                *initial_tasks,
                partial(self._pending_sequences, triples, preds),
            )
            self._save_in_groups(pending)

    def refresh_predicates(self, triples: DataFrame) -> DataFrame:
        """Sync the single-predicate indexes with a new graph, writing only what changed.

        Returns ``(expr, outcome, n_edges, n_pairs)`` for each predicate that is or was chainable. The outcome is
        ``created``, ``rebuilt``, ``kept`` or ``dropped``.
        """
        with scratch_scope(self.spark):
            relations = plain_relations(predicate_relations(triples)).stored()
            return self._refresh(relations, None, self.catalogue().where(IS_PREDICATE))

    def refresh_sequences(self, triples: DataFrame, preds: DataFrame) -> DataFrame:
        """Like :meth:`refresh_predicates`, but for sequences of two or three distinct ``preds``."""
        with scratch_scope(self.spark):
            allowed = sequences.allowed_triples(triples, preds)
            stored = sequences.filter_allowed_sequences(self.catalogue(), preds)
            candidates = (
                sequences.repeatable_sequences(allowed)
                .drop("n_steps")
                .union(stored.select("expr", "steps"))
            )
            sequences_df = materialize(candidates.distinct())
            return self._refresh(
                build_layered_relations(allowed, sequences_df).stored(),
                sequences_df,
                stored,
            )

    def drop_stale(self, triples: DataFrame, condition: str = "true") -> None:
        """Drop the catalogue entries that match the SQL ``condition`` and whose edges differ from ``triples``."""
        _, stale = self._confirm(triples, self.catalogue().where(condition))
        self._record(dropped=stale)

    def obsolete_folders(self) -> list[str]:
        """List the directories that no committed index references. The store's owner may delete them between runs."""
        in_use = {
            name
            for entry in self.catalogue().collect()
            for name in (entry.build, entry.source, *entry.patches)
        }
        unused = [
            f"{parent}/{name}"
            for parent in (f"{self.path}/builds", f"{self.path}/nodes")
            for name in folders.list_child_names(self.spark, parent)
            if name not in in_use
        ]
        return unused + self._catalogue.obsolete_folders()

    def write_files(self, index: ReachIndex, retired: DataFrame | None = None) -> str:
        """Write the index tables and return the build ID. Readers do not see them until the build is committed."""
        build = uuid.uuid4().hex
        tables = index.tables() | ({} if retired is None else {"retired": retired})

        def write_index_table(table: str, df: DataFrame) -> None:
            sort_columns = [
                column
                for column in ("piece", "place", "position")
                if column in df.columns
            ]
            write_partitioned_by_name(
                df, "expr", self._table_path(build, table), sort_columns
            )

        run_together(
            self.spark, *(partial(write_index_table, *item) for item in tables.items())
        )
        return build

    def _verify(
        self, triples: DataFrame, entries: DataFrame
    ) -> tuple[list[Row], list[Row]]:
        """Split catalogue rows into current and stale. Rows built from the same source do not require a scan."""
        rows = {tuple(row.steps): row for row in entries.collect()}
        stale = []
        for group in _split_by_kind(
            steps
            for steps, row in rows.items()
            if not self._source or row.source != self._source
        ):
            with scratch_scope(self.spark):
                actual = dict(
                    _build_relations(triples, group)
                    .profile()
                    .select("expr", "fingerprint")
                    .collect()
                )
            stale += [
                rows.pop(steps)
                for steps in group
                if rows[steps].fingerprint != actual.get(rows[steps].expr)
            ]
        return list(rows.values()), stale

    def _confirm(
        self, triples: DataFrame, entries: DataFrame
    ) -> tuple[list[Row], list[Row]]:
        """Run :meth:`_verify` and record the source on the current entries, so that they are not revalidated."""
        current, stale = self._verify(triples, entries)
        if self._source:
            self._record(
                [
                    row.asDict() | {"source": self._source}
                    for row in current
                    if row.source != self._source
                ]
            )
        return current, stale

    def _refresh(
        self, relations: Relations, sequences_df: DataFrame | None, stored: DataFrame
    ) -> DataFrame:
        new = _profile_relations(relations, sequences_df)
        old = {tuple(entry.steps): entry for entry in stored.collect()}
        unchanged = {
            steps
            for steps in new.keys() & old.keys()
            if new[steps].fingerprint == old[steps].fingerprint
        }
        new_chainable, old_chainable = (
            {steps for steps, row in rows.items() if row.chainable}
            for rows in (new, old)
        )
        self._save_in_groups(
            _PendingBuild(
                relations,
                {steps: new[steps].n_edges for steps in new_chainable - unchanged},
            )
        )
        self._record(
            dropped=[old[steps] for steps in old.keys() - new_chainable - unchanged]
        )
        outcomes = {
            "created": new_chainable - old_chainable,
            "rebuilt": (new_chainable & old_chainable) - unchanged,
            "kept": new_chainable & unchanged,
            "dropped": old_chainable - new_chainable,
        }
        n_edges = {steps: row.n_edges for steps, row in new.items()}
        n_pairs = {
            tuple(entry.steps): entry.n_pairs for entry in self.catalogue().collect()
        }
        rows = [
            dict(
                expr=expression_name(steps),
                outcome=outcome,
                n_edges=n_edges.get(steps, 0),
                n_pairs=n_pairs.get(steps),
            )
            for outcome, group in outcomes.items()
            for steps in group
        ]
        return self._frame(rows, _OUTCOME_SCHEMA)

    def _pending_sequences(self, triples: DataFrame, preds: DataFrame) -> _PendingBuild:
        self.drop_stale(triples, f"NOT {IS_PREDICATE}")
        allowed = sequences.allowed_triples(triples, preds)
        sequences_df = materialize(
            self.pending(sequences.repeatable_sequences(allowed))
        )
        relations = build_layered_relations(allowed, sequences_df).stored()
        sizes = relations.chainable_sizes().join(sequences_df, "expr").collect()
        return _PendingBuild(
            relations, {tuple(row.steps): row.n_edges for row in sizes}
        )

    def _build(
        self, triples: DataFrame, expressions: Sequence[Expression], **options
    ) -> list[Row]:
        def build_group(listed: list[Steps]) -> list[Row]:
            start_time = time.monotonic()
            with scratch_scope(self.spark):
                return self._save(
                    _build_relations(triples, listed), listed, start_time, **options
                )

        results = run_together(
            self.spark,
            *(partial(build_group, group) for group in _split_by_kind(expressions)),
            at_once=2,
        )
        return [entry for entries in results for entry in entries]

    def _save_in_groups(self, pending: _PendingBuild) -> None:
        """Build the pending indexes in batches, committing each batch as soon as it completes."""

        def build_batch(batch: list[Expression]) -> None:
            start_time = time.monotonic()
            with scratch_scope(self.spark):
                self._save(
                    pending.relations.only([*map(expression_name, batch)]),
                    batch,
                    start_time,
                )

        sizes = {
            tuple(entry.steps): entry.n_edges
            for entry in self.catalogue().where("chainable").collect()
        }
        limit = min(
            BUILD_SHARE * sum((sizes | pending.sizes).values()), EDGES_PER_BUILD
        )
        tasks = (
            partial(build_batch, batch) for batch in _pack_by_size(pending.sizes, limit)
        )
        run_together(self.spark, *tasks, at_once=CONCURRENT_BUILDS)

    def _plan_patch(
        self, relations: Relations, stored: list[Row], edited: DataFrame | None
    ) -> _PatchPlan | None:
        """Plan a patch that reuses the unchanged components of the ``stored`` indexes.

        Relay nodes link components, so they force a full rebuild. Returns None if the ``edited`` edges changed nothing.
        """
        if not stored or relations.corrections is not None:
            return _PatchPlan(relations, {})
        old_index = self._open(stored)
        affected = materialize(
            affected_nodes(
                old_index,
                relations.only([entry.expr for entry in stored]).edges,
                edited,
            )
        )
        n_retired = dict(affected.groupBy("expr").agg(F.count("piece")).collect())
        if edited is not None and not n_retired:
            return None
        histories = {
            entry.expr: {
                "build": entry.build,
                "patches": entry.patches,
                "n_retired": total,
            }
            for entry in stored
            if len(entry.patches) < MAX_PATCHES
            if (total := entry.n_retired + n_retired.get(entry.expr, 0))
            <= MAX_RETIRED_SHARE * entry.n_nodes
        }
        if not histories:
            return _PatchPlan(relations, {})
        is_patched = F.col("expr").isin(*histories)
        affected_edges = relations.edges.join(
            affected.where(is_patched).selectExpr("expr", "node AS s"),
            ["s", "expr"],
            "semi",
        )
        edges = relations.edges.where(~is_patched).unionByName(affected_edges)
        retired = affected.where(is_patched).where("node = piece").select(*_PIECE)
        return _PatchPlan(
            Relations(edges),
            histories,
            _exclude_components(old_index.only(*histories), retired),
            retired,
        )

    def _save(
        self,
        relations: Relations,
        expressions: Sequence[Expression],
        start_time: float,
        patch: bool = True,
        edited: DataFrame | None = None,
    ) -> list[Row]:
        """Write a build and commit it to the catalogue. Every expression gets an entry, even if it has no edges."""
        stored = self.entries(expressions).collect() if patch else []
        if (plan := self._plan_patch(relations, stored, edited)) is None:
            return stored
        new_index = build_reach_index(plan.relations, **self._sizes)
        full_index = plan.kept.union(new_index) if plan.kept else new_index
        tasks = (
            partial(self.write_files, new_index, plan.retired),
            lambda: full_index.summary().collect(),
        )
        build, summaries = run_together(self.spark, *tasks)

        stats = {row.expr: row.asDict() for row in summaries}
        elapsed_ms = 1000 * (time.monotonic() - start_time)
        defaults = dict.fromkeys(_COUNTS, 0) | {
            "cyclic": False,
            "fingerprint": None,
            "build": build,
            "patches": [],
        }
        entries = []
        for expression in expressions:
            name = expression_name(expression)
            entry = (
                defaults
                | stats.get(name, {})
                | {"expr": name, "steps": list(steps_of(expression))}
            )
            if history := plan.histories.get(name):
                entry |= history | {"patches": [*history["patches"], build]}
            entry["chainable"] = (
                entry["n_nodes"] > entry["n_sources"] + entry["n_sinks"]
            )
            entries.append(
                entry | {"save_ms": round(elapsed_ms), "source": self._source}
            )
        self._record(entries)
        log.info(
            "Saved %d indexes in %s after %d ms",
            len(expressions),
            self.path,
            elapsed_ms,
        )
        return [Row(**entry) for entry in entries]

    def _record(
        self, entries: Sequence[dict] = (), dropped: Sequence[Row] = ()
    ) -> None:
        """Upsert ``entries`` into the catalogue and delete ``dropped``. New entries share the next save number."""
        if not (
            changed_keys := {tuple(entry["steps"]) for entry in (*entries, *dropped)}
        ):
            return
        with self._saving:
            rows = [entry.asDict() for entry in self.catalogue().collect()]
            defaults = {"save_no": max((row["save_no"] for row in rows), default=0) + 1}
            rows = [
                *(row for row in rows if tuple(row["steps"]) not in changed_keys),
                *(defaults | entry for entry in entries),
            ]
            self._catalogue.replace(self._frame(rows, _CATALOGUE_SCHEMA))

    def _frame(self, rows: list[dict], ddl: str) -> DataFrame:
        return self.spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))
        )

    def _save_nodes(self, triples: DataFrame) -> None:
        if self._source and not self._node_table().exists():
            self._node_table().replace(graph_nodes(triples))

    def _node_table(self) -> VersionedTable:
        path = f"{self.path}/nodes/{self._source}"
        return VersionedTable(
            self.spark, path, self._schemas["nodes"], ["node"], ONE_BUCKET
        )

    def _table_path(self, build: str, table: str) -> str:
        return f"{self.path}/builds/{build}/{table}"

    def _scan(self, build: str, table: str, names: Sequence[str]) -> DataFrame:
        return read_partitioned_by_name(
            self.spark, self._table_path(build, table), self._schemas[table], names
        )

    def _open(self, entries: Sequence[Row]) -> ReachIndex:
        """Union each base build and its patches, excluding the components retired by a later patch."""
        _require_distinct_names(entry.steps for entry in entries)
        tables = (
            list(TABLE_SCHEMAS)
            if any(entry.hub_rows for entry in entries)
            else ["members", "reach"]
        )
        names_by_history = defaultdict(list)
        for entry in entries:
            history = (entry.build, *entry.patches)
            for offset in range(len(history)):
                names_by_history[history[offset:]].append(entry.expr)

        def read_build(history: tuple[str, ...], names: list[str]) -> ReachIndex:
            index = ReachIndex(
                **{table: self._scan(history[0], table, names) for table in tables}
            )
            retired = [
                self._scan(patch_id, "retired", names) for patch_id in history[1:]
            ]
            return _exclude_components(index, union_all(retired)) if retired else index

        if not entries:
            return ReachIndex(
                **{
                    table: empty_frame(self.spark, self._schemas[table])
                    for table in tables
                }
            )
        return reduce(
            ReachIndex.union, (read_build(*item) for item in names_by_history.items())
        )
