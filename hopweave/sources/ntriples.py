"""Read and parse N-Triples dumps, represented as ``(line_id, file_name, raw_line)`` rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.functions.ntriples import is_blank_or_comment, parse_statement
from hopweave.sources import folders
from hopweave.sources.scratch import materialize, scratch_scope
from hopweave.sources.sinks import write_table


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of an N-Triples file or directory, plain or compressed.

    ``line_id`` increases within each file, and ``file_name`` is the file's path relative to the input directory.
    """
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, path)
    base_path = file_system.makeQualified(hadoop_path)
    base_path = base_path.getParent() if file_system.isFile(base_path) else base_path
    prefix_pattern = (
        rf"^[^/]*(//[^/]*)?\Q{base_path.toUri().getRawPath().rstrip('/')}\E/"
    )
    file_name = F.url_decode(
        F.replace(
            F.regexp_replace("_metadata.file_path", prefix_pattern, ""),
            F.lit("+"),
            F.lit("%2B"),
        )
    )
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(F.monotonically_increasing_id(), file_name, "value").toDF(
        "line_id", "file_name", "raw_line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``sub``, ``pred``, ``obj`` and a ``status`` of ``good``, ``skipped`` or ``malformed``.

    ``raw_line`` is kept for malformed lines and set to null otherwise.
    """
    # Wrap the parse in a generator so each line is matched once, not again in every filter that Spark pushes down.
    matched = lines.select(
        "*",
        is_blank_or_comment("raw_line").alias("skipped"),
        F.explode(F.array(parse_statement("raw_line"))).alias("terms"),
    )
    return matched.selectExpr(
        "line_id",
        "file_name",
        "CASE WHEN skipped THEN 'skipped' WHEN terms[0] <> '' THEN 'good' ELSE 'malformed' END AS status",
        "terms[0] AS sub",
        "terms[1] AS pred",
        "terms[2] AS obj",
        "if(status = 'malformed', raw_line, NULL) AS raw_line",
    )


def distinct_triples(parsed: DataFrame) -> DataFrame:
    """Deduplicate the valid parsed lines, returning ``(sub, pred, obj, n_lines)`` for each triple."""
    return (
        parsed.filter("status = 'good'")
        .groupBy("sub", "pred", "obj")
        .agg(F.expr("count(*) AS n_lines"))
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return ``(line_id, file_name, raw_line)`` for the malformed lines to quarantine."""
    return parsed.filter("status = 'malformed'").select(
        "line_id", "file_name", "raw_line"
    )


def load_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write a dump to the ``triples`` and ``quarantine`` tables, and return the stored triples."""
    with scratch_scope(lines.sparkSession):
        parsed = materialize(parse_lines(lines))
        write_table(malformed_lines(parsed), f"{output_dir}/quarantine")
        return write_table(distinct_triples(parsed), f"{output_dir}/triples")


def build_file_report(lines: DataFrame) -> DataFrame:
    """Count valid, duplicate, skipped and malformed lines per file. A duplicate repeats an earlier line's triple."""
    parsed = materialize(parse_lines(lines).drop("raw_line"))
    first_occurrence_counts = (
        parsed.filter("status = 'good'")
        .groupBy("sub", "pred", "obj")
        .agg(F.expr("min_by(file_name, line_id) AS file_name"))
        .groupBy("file_name")
        .agg(F.expr("count(*) AS n_firsts"))
    )
    totals = parsed.groupBy("file_name").agg(
        F.expr("count(*) AS n_lines"),
        *(
            F.expr(f"count_if(status = '{status}') AS n_{status}")
            for status in ("good", "skipped", "malformed")
        ),
        F.expr("min(if(status = 'malformed', line_id, NULL)) AS first_malformed"),
    )
    return totals.join(first_occurrence_counts, "file_name", "left").selectExpr(
        "file_name",
        "n_lines",
        "n_good",
        "n_good - coalesce(n_firsts, 0) AS n_repeats",
        "n_skipped",
        "n_malformed",
        "first_malformed",
    )
