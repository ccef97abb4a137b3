"""Dictionary encoding: the ``(term_id, term)`` mapping between RDF terms and the 64-bit ids used by graph jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.frames import union_all
from hopweave.sources.scratch import ScratchTable, materialize, scratch_scope
from hopweave.sources.sinks import write_table
from hopweave.sources.tables import table_schema
from hopweave.sources.versioned import VersionedTable

# Ids are non-negative so that serialized id lists contain only digits and commas.
ID_BITS = 63


def _hashed_id(term_col: str, attempt: int = 0, id_bits: int = ID_BITS) -> str:
    return f"shiftrightunsigned(xxhash64({attempt}, {term_col}), {64 - id_bits})"


def distinct_terms(triples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values across ``columns`` as a single ``term`` column."""
    return triples.selectExpr(
        f"explode(array({', '.join(columns)})) AS term"
    ).distinct()


def assign_ids(
    terms: DataFrame, taken: DataFrame | None = None, id_bits: int = ID_BITS
) -> DataFrame:
    """Assign a unique id to each of the distinct ``terms``, excluding the ids in ``taken`` ``(term_id)``.

    The id is a hash of the term, so no global numbering is needed and task retries are deterministic.
    Collisions are expected among billions of terms; terms left unassigned are rehashed with a new salt.
    """
    used_id_dfs = [] if taken is None else [taken]
    assigned_dfs = []
    for attempt in count():
        candidates = terms.selectExpr(
            f"{_hashed_id('term', attempt, id_bits)} AS term_id", "term"
        )
        accept_expr = "row_number() OVER (PARTITION BY term_id ORDER BY term) = 1"
        if used_id_dfs:
            used_ids = union_all(df.select("term_id") for df in used_id_dfs)
            collisions = (
                used_ids.join(candidates, "term_id", "left_semi")
                .selectExpr("term_id", "true AS clash")
                .distinct()
            )
            candidates = candidates.join(collisions, "term_id", "left")
            accept_expr = f"clash IS NULL AND {accept_expr}"
        result = ScratchTable(
            candidates.selectExpr("term_id", "term", f"{accept_expr} AS won"),
            counting="NOT won",
        )
        assigned_dfs.append(result.rows.filter("won").drop("won"))
        if not result.count:
            return union_all(assigned_dfs)
        used_id_dfs.append(assigned_dfs[-1])
        terms = result.rows.filter("NOT won")


def encode(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the terms in ``columns`` with their ids. Every term must be in the dictionary.

    Nearly every id is the first hash of its term, so only the entries that differ need to be joined.
    """
    id_overrides = materialize(dictionary.filter(f"term_id <> {_hashed_id('term')}"))
    column_order = df.columns
    for column in columns:
        df = df.join(id_overrides.withColumnRenamed("term", column), column, "left")
        df = df.withColumn(
            column, F.expr(f"coalesce(term_id, {_hashed_id(column)})")
        ).select(*column_order)
    return df


def decode(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_term`` for each id column; null where the dictionary has no entry."""
    for column in columns:
        lookup = dictionary.selectExpr(f"term_id AS {column}", f"term AS {column}_term")
        df = df.join(lookup, column, "left").select(*df.columns, f"{column}_term")
    return df


def decode_pairs(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace the ids in ``(s, o)`` pairs with their terms."""
    return decode(pairs, dictionary, ["s", "o"]).selectExpr(
        "s_term AS s", "o_term AS o"
    )


def predicate_name(dictionary: DataFrame, iri: str) -> str:
    """Return a predicate's encoded id as a string. An unknown IRI is returned unchanged, so it matches no id."""
    entry = dictionary.filter(F.col("term") == iri).first()
    return str(entry["term_id"]) if entry else iri


@dataclass(frozen=True)
class EncodedGraph:
    """Stored triples with subject, predicate and object encoded as ids, and their dictionary."""

    triples: DataFrame
    dictionary: DataFrame


def write_encoded(triples: DataFrame, output_dir: str) -> EncodedGraph:
    """Encode distinct text triples into the tables ``dictionary``, ``encoded_triples`` and ``predicates``.

    The last two are the inputs of the index builder.
    """
    columns = ["sub", "pred", "obj"]
    with scratch_scope(triples.sparkSession):
        dictionary = write_table(
            assign_ids(distinct_terms(triples, columns)), f"{output_dir}/dictionary"
        )
        encoded = encode(triples.select(*columns), dictionary, columns)
        encoded = write_table(encoded, f"{output_dir}/encoded_triples")
    write_table(
        encoded.selectExpr("pred AS predid").distinct(), f"{output_dir}/predicates"
    )
    return EncodedGraph(encoded, dictionary)


class DictionaryTable(VersionedTable):
    """A dictionary table that is append-only, so the ids in stored indexes stay valid."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, table_schema("terms"), ["term_id"])

    def extend(self, terms: DataFrame, reserved_ids: DataFrame) -> DataFrame:
        """Append any of the distinct ``terms`` not yet in the dictionary, avoiding ``reserved_ids`` ``(term_id)``.

        Returns ``(term, known_id, is_new, term_id)``. A term with several existing ids resolves to the smallest.
        """
        existing = self.read()
        terms = materialize(terms)
        known_terms = materialize(
            existing.groupBy("term")
            .agg(F.expr("min(term_id) AS term_id"))
            .join(terms, "term", "left_semi")
        )
        used_ids = union_all([existing.select("term_id"), reserved_ids])
        new_terms = assign_ids(terms.join(known_terms, "term", "left_anti"), used_ids)
        if not new_terms.isEmpty():
            self.append(new_terms)
        return union_all(
            [
                known_terms.selectExpr(
                    "term", "term_id AS known_id", "false AS is_new", "term_id"
                ),
                new_terms.selectExpr(
                    "term", "NULL AS known_id", "true AS is_new", "term_id"
                ),
            ]
        )
