"""Streaming ingestion of N-Triples files."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.concurrency import run_together
from hopweave.sources.ntriples import malformed_lines, parse_lines, distinct_triples
from hopweave.sources.scratch import materialize
from hopweave.sources.tables import table_schema
from hopweave.sources.versioned import VersionedTable
from hopweave.streaming.job import FILES_PER_BATCH, StreamJob


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from incoming text files. ``line_id`` is a content hash, so it is stable across replays."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        path, lineSep="\n"
    )
    return lines.selectExpr(
        "xxhash64(value) AS line_id",
        "_metadata.file_name AS file_name",
        "value AS raw_line",
    )


class NTriplesIngestJob(StreamJob):
    """Parses a stream of N-Triples lines, inserting new triples and quarantining malformed lines."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.triples = VersionedTable(
            spark,
            f"{output_dir}/triples",
            "sub string, pred string, obj string",
            ["sub", "pred", "obj"],
        )
        self.quarantine = VersionedTable(
            spark,
            f"{output_dir}/quarantine",
            table_schema("dump_lines"),
            ["file_name", "line_id"],
        )

    def apply(self, batch: DataFrame) -> None:
        parsed = materialize(parse_lines(batch))
        run_together(
            self.spark,
            lambda: self.quarantine.insert_new(malformed_lines(parsed).distinct()),
            lambda: self.triples.insert_new(distinct_triples(parsed).drop("n_lines")),
        )

    def result(self) -> DataFrame:
        """Return the distinct ``(sub, pred, obj)`` triples ingested so far."""
        return self.triples.read()
