"""Streaming job that answers reachability requests from stored indexes."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.operators.paths import predicate_relations
from hopweave.operators.requests import closure_answers
from hopweave.sources.index_store import IndexStore
from hopweave.sources.scratch import materialize
from hopweave.sources.versioned import VersionedTable
from hopweave.streaming.job import StreamJob


class ReachService(StreamJob):
    """Answers each ``p+`` or ``p*`` request between two given nodes exactly once.

    The requested predicates are not known in advance, so all predicates with multi-hop paths are indexed up
    front. The rest need no index: their only paths are single edges, which are stored and looked up by bucket.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, triples: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        store = IndexStore(spark, f"{output_dir}/indexes")
        store.add_predicates(triples)
        self._index = store.read()
        self._flat_edges = VersionedTable(
            spark,
            f"{output_dir}/flat_edges",
            "expr string, s bigint, o bigint",
            ["expr", "s", "o"],
        )
        self._flat_edges.replace(store.pending(predicate_relations(triples)).distinct())
        self.answers = VersionedTable(
            spark,
            f"{output_dir}/answers",
            "request_id bigint, pred string, answer boolean",
            ["request_id"],
        )

    def apply(self, batch: DataFrame) -> None:
        answers = closure_answers(
            materialize(batch), self._index, self._flat_edges.lookup
        )
        self.answers.insert_new(materialize(answers))

    def result(self) -> DataFrame:
        """Return ``(request_id, pred, answer)`` for the requests processed so far."""
        return self.answers.read()
