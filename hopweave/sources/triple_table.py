"""Graph storage: a clean copy partitioned by predicate, and a mutable table that supports merges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.concurrency import run_together
from hopweave.operators.changes import (
    PRECEDENCE,
    TRIPLE_COLUMNS,
    rejected_changes,
    latest_changes,
)
from hopweave.sources.scratch import ScratchTable, materialize, scratch_scope
from hopweave.sources.sinks import (
    read_partitioned_by_name,
    write_partitioned_by_name,
    write_table,
)
from hopweave.sources.tables import table_schema
from hopweave.sources.versioned import VersionedTable

_CLEAN_SCHEMA = f"{table_schema('triples')}, n_copies bigint"
_STATE_SCHEMA = f"{table_schema('triples')}, in_base boolean, present boolean, changed_at timestamp, change_id bigint"
_REJECTED_SCHEMA = f"row_key string, {table_schema('triple_changes')}, fault string"


def write_clean_copy(raw_df: DataFrame, output_dir: str) -> None:
    """Write distinct triples to ``clean``, partitioned by predicate, and rows with nulls to ``quarantine``."""
    write_table(
        raw_df.filter("sub IS NULL OR pred IS NULL OR obj IS NULL"),
        f"{output_dir}/quarantine",
    )
    triple_counts = (
        raw_df.dropna().groupBy(*TRIPLE_COLUMNS).agg(F.expr("count(*) AS n_copies"))
    )
    write_partitioned_by_name(
        triple_counts, "pred", f"{output_dir}/clean", order=["sub"]
    )


def read_clean_copy(
    spark: SparkSession, output_dir: str, preds: Sequence[str] | None = None
) -> DataFrame:
    """Read the clean copy as ``(sub, pred, obj, n_copies)``, optionally filtered to ``preds``."""
    return read_partitioned_by_name(spark, f"{output_dir}/clean", _CLEAN_SCHEMA, preds)


class MutableGraph:
    """A persistent triple table with idempotent, order-independent merges of change batches.

    The latest change to each triple is retained, with deletes kept as tombstones, so a late-arriving
    older change cannot overwrite it. A merge writes only the triples it changes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.state = VersionedTable(
            spark, f"{path}/triples", _STATE_SCHEMA, TRIPLE_COLUMNS
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", _REJECTED_SCHEMA, ["row_key"]
        )

    def initialize(self, triples: DataFrame) -> None:
        """Load the base graph if the table does not already exist."""
        if not self.state.exists():
            null_columns = [
                "CAST(NULL AS TIMESTAMP) AS changed_at",
                "CAST(NULL AS BIGINT) AS change_id",
            ]
            self.state.load(
                triples.selectExpr(
                    *TRIPLE_COLUMNS, "true AS in_base", "true AS present", *null_columns
                )
            )

    def merge(self, changes: DataFrame) -> int:
        """Apply a batch, quarantine invalid changes, and return the number of triples written."""
        with scratch_scope(self.spark):
            return run_together(
                self.spark,
                lambda: self._apply(changes),
                lambda: self._set_aside(changes),
            )[0]

    def _apply(self, changes: DataFrame) -> int:
        latest = materialize(latest_changes(changes))
        existing = self.state.lookup(latest).selectExpr(
            *TRIPLE_COLUMNS, "in_base", f"{PRECEDENCE} AS stored"
        )
        newer = latest.join(existing, TRIPLE_COLUMNS, "left").filter(
            f"stored IS NULL OR {PRECEDENCE} > stored"
        )
        updates = ScratchTable(newer.drop("stored").fillna({"in_base": False}))
        if updates.count:
            self.state.upsert(updates.rows)
        return updates.count

    def _set_aside(self, changes: DataFrame) -> None:
        rejected = rejected_changes(changes).distinct()
        json_expr = "to_json(struct(*, unix_micros(changed_at) AS edited, unix_micros(received_at) AS arrived))"
        self.quarantine.insert_new(
            rejected.selectExpr(f"sha2({json_expr}, 256) AS row_key", "*")
        )

    def triples(self) -> DataFrame:
        """Return the current triples as ``(sub, pred, obj, origin, changed_at)``.

        ``origin`` is ``untouched`` if the triple has no changes, ``confirmed`` if a change re-added a
        triple from the base graph, and ``inserted`` otherwise.
        """
        origin = "CASE WHEN changed_at IS NULL THEN 'untouched' WHEN in_base THEN 'confirmed' ELSE 'inserted' END"
        return (
            self.state.read()
            .filter("present")
            .selectExpr(*TRIPLE_COLUMNS, f"{origin} AS origin", "changed_at")
        )
