"""Streaming jobs that consume the graph's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.operators.changes import valid_changes
from hopweave.operators.paths import predicate_relations
from hopweave.sources.index_store import IndexStore
from hopweave.sources.scratch import ScratchTable, materialize
from hopweave.sources.tables import table_schema
from hopweave.sources.triple_table import MutableGraph
from hopweave.sources.versioned import VersionedTable
from hopweave.streaming.job import StreamJob

_HOUR_MICROS = 3_600_000_000
# Use epoch arithmetic because date_trunc depends on the session time zone.
_HOUR = f"timestamp_micros(unix_micros(changed_at) - pmod(unix_micros(changed_at), {_HOUR_MICROS}))"
_HOUR_START = f"{_HOUR} AS hour_start"
_IS_LATE = f"unix_micros(received_at) - unix_micros(changed_at) > {_HOUR_MICROS}"
# Deduplication key for changes that are delivered more than once.
_CHANGE_COLUMNS = ["change_id", "changed_at", "op", "sub", "pred", "obj"]


class TripleStateJob(StreamJob):
    """Tracks the latest change to each modified triple."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.graph = MutableGraph(spark, output_dir)

    def apply(self, batch: DataFrame) -> None:
        self.graph.merge(batch)

    def result(self) -> DataFrame:
        """Return ``(sub, pred, obj, present, changed_at, change_id)``; deleted triples have ``present = false``."""
        return self.graph.state.read().drop("in_base")


class IndexMaintenanceJob(StreamJob):
    """Maintains one predicate's closure index as changes merge and split its strongly connected components.

    Each batch relabels and writes only the connected components it changes.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, triples: DataFrame, pred: str
    ) -> None:
        super().__init__(spark, output_dir)
        self.pred = pred
        self.graph = MutableGraph(spark, output_dir)
        self.store = IndexStore(spark, f"{output_dir}/indexes")
        self.graph.initialize(triples.filter(F.col("pred") == pred))
        self.store.ensure(self.graph.triples(), [pred])

    def apply(self, batch: DataFrame) -> None:
        changes = ScratchTable(batch.filter(F.col("pred") == self.pred))
        # On replay, changes may be merged but not yet indexed, so derive the affected edges from the batch itself.
        if changes.count:
            self.graph.merge(changes.rows)
            self.store.update(
                self.pred,
                self.graph.triples(),
                predicate_relations(valid_changes(changes.rows)),
            )

    def result(self) -> DataFrame:
        """Return ``(node, cluster, cyclic, n_reachable)`` from the stored index."""
        return self.store.read([self.pred]).reach_counts().drop("expr")


class ChangeCountJob(StreamJob):
    """Counts changes per predicate and UTC hour to monitor index staleness and feed lag.

    The ledger table stores deduplicated changes with their earliest arrival time. It is bucketed by hour,
    so each batch reads and reaggregates only the affected hours.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.ledger = VersionedTable(
            spark,
            f"{output_dir}/ledger",
            table_schema("triple_changes"),
            _CHANGE_COLUMNS,
            _HOUR,
        )
        self.counts = VersionedTable(
            spark,
            f"{output_dir}/counts",
            "pred string, hour_start timestamp, n_adds bigint, n_deletes bigint, n_late bigint",
            ["pred", "hour_start"],
        )

    def apply(self, batch: DataFrame) -> None:
        incoming = materialize(
            valid_changes(batch)
            .groupBy(*_CHANGE_COLUMNS)
            .agg(F.expr("min(received_at) AS received_at"))
        )
        existing = self.ledger.lookup(incoming).withColumnRenamed(
            "received_at", "known_since"
        )
        updates = incoming.join(existing, _CHANGE_COLUMNS, "left").filter(
            "known_since IS NULL OR received_at < known_since"
        )
        self.ledger.upsert(updates.drop("known_since"))
        affected_keys = materialize(incoming.selectExpr("pred", _HOUR_START).distinct())
        self.counts.upsert(
            self.ledger.read(near=incoming)
            .selectExpr("*", _HOUR_START)
            .join(affected_keys, self.counts.keys, "left_semi")
            .groupBy(*self.counts.keys)
            .agg(
                F.expr("count_if(op = 'add') AS n_adds"),
                F.expr("count_if(op = 'delete') AS n_deletes"),
                F.expr(f"count_if({_IS_LATE}) AS n_late"),
            )
        )

    def result(self) -> DataFrame:
        """Return ``(pred, hour_start, n_adds, n_deletes, n_late)``.

        A change is late if it was first received more than an hour after its event time.
        """
        return self.counts.read()
