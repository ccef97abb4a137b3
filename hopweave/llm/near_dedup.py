"""Near-duplicate detection using a Hamming join of b-bit MinHash signatures, verified on full shingle sets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.frames import allow_skew_split
from hopweave.llm.arrays import list_array, text_slices
from hopweave.llm.hamming_join import HammingIndex, hamming_links, signature_buckets
from hopweave.llm.linking import (
    HOT_LOAD_THRESHOLD,
    find_link_components,
    regroup,
    spanning_links,
    with_components,
)
from hopweave.llm.shingles import (
    pairwise_overlap_sizes,
    set_digests,
    shingle_sets,
    minhash_signatures,
)
from hopweave.llm.tables import broadcast_if_small, split_by_id_bitmap
from hopweave.sources.scratch import materialize

# Shingles per block when full sets are compared.
BLOCK_SHINGLES = 500_000


def _compute_sketches(docs: DataFrame, width: int, length: int) -> DataFrame:
    """Compute ``(doc_id, n_shingles, digest, signature)`` for each row."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for texts in text_slices(batch["text"]):
                shingles, offsets = shingle_sets(texts, width)
                sizes.append(np.diff(offsets))
                digests += set_digests(shingles, offsets)
                signatures.append(minhash_signatures(shingles, offsets, length))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.concatenate(sizes),
                    "digest": pa.array(digests, pa.binary()),
                    "signature": list_array(
                        np.concatenate(signatures).ravel(),
                        length * np.arange(len(batch) + 1),
                    ),
                }
            )

    return docs.mapInArrow(
        sketch,
        "doc_id bigint, n_shingles bigint, digest binary, signature array<smallint>",
    )


def _materialize_shingle_sets(
    docs: DataFrame, members: DataFrame, width: int
) -> DataFrame:
    """Materialize and return the non-empty shingle sets ``(id, item)`` of the documents in ``members``."""

    @F.arrow_udf("array<bigint>")
    def shingle_set_udf(texts: pa.Array) -> pa.Array:
        sets = (shingle_sets(chunk, width) for chunk in text_slices(texts))
        return pa.concat_arrays(
            [list_array(shingles.view(np.int64), offsets) for shingles, offsets in sets]
        )

    member_ids = members.selectExpr("id AS doc_id")
    candidates, _ = split_by_id_bitmap(docs, member_ids)
    texts = candidates.join(member_ids, "doc_id", "left_semi").distinct()
    sets = materialize(
        texts.select(F.col("doc_id").alias("id"), shingle_set_udf("text").alias("item"))
    )
    return sets.filter("size(item) > 0")


def _split_by_rare_shingles(
    members: DataFrame, sets: DataFrame, percent: int, max_doc_freq: float
) -> DataFrame:
    """Split ``members`` into smaller buckets ``(bucket, id)``, keeping together any pair at least ``percent`` similar.

    A link requires that percentage of a set's shingles to be in the other set, so a document that shares too few
    with all others combined is dropped. A document with too few frequent (template) shingles must share a rare
    shingle with each match, so it moves to one bucket per set of at most ``max_doc_freq`` documents that share
    one. Only documents that are almost entirely template stay in their original buckets.
    """
    sized = sets.selectExpr("*", f"({percent}L * size(item) + 99) DIV 100 AS needed")
    postings = sized.selectExpr("id", "needed", "explode(item) AS shingle")
    doc_freqs = postings.groupBy("shingle").agg(
        F.expr("count(*) AS n_holders"),
        F.expr("xxhash64(min(id), bit_xor(xxhash64(id))) AS name"),
    )
    bucket_expr = f"if(n_holders > {max_doc_freq}, NULL, name) AS bucket"
    shared_shingles = doc_freqs.filter("n_holders > 1").selectExpr(
        "shingle", bucket_expr
    )
    counts = (
        postings.join(broadcast_if_small(shared_shingles), "shingle")
        .groupBy("id", "needed", "bucket")
        .count()
    )
    totals = counts.selectExpr("*", "sum(count) OVER (PARTITION BY id) AS n_shared")
    candidates = materialize(totals.filter("n_shared >= needed"))
    template_members = members.join(
        candidates.filter("bucket IS NULL AND count >= needed"), "id", "left_semi"
    )
    return template_members.unionByName(
        candidates.filter("bucket IS NOT NULL").select("bucket", "id")
    )


def _prune_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Return ``(bucket, id, core)`` for members that could be at least ``percent`` similar to another in their bucket.

    A shingle unique to one member adds to every union and to no intersection. This rules out documents that
    share only a template, without any pairwise comparison.
    """
    keys = ["bucket", "holder"]
    keyed = members.selectExpr(
        "*", "xxhash64(id, item) AS holder", "bigint(size(item)) AS n_shingles"
    )
    by_shingle = keyed.selectExpr(*keys, "explode(item) AS shingle").groupBy(
        "bucket", "shingle"
    )
    unique = by_shingle.agg(
        F.expr("min(holder) AS holder"), F.expr("count(*) AS n_holders")
    ).filter("n_holders = 1")
    unique_counts = unique.groupBy(*keys).agg(F.expr("count(*) AS n_private"))
    stats = materialize(
        keyed.select(*keys, "id", "core", "n_shingles")
        .join(unique_counts, keys, "left")
        .fillna(0)
    )
    min_unique = stats.groupBy("bucket").agg(F.expr("min(n_private) AS fewest"))
    can_match = f"100 * (n_shingles - n_private) >= {percent} * (n_shingles + fewest)"
    return (
        stats.join(allow_skew_split(min_unique), "bucket")
        .filter(can_match)
        .select("bucket", "id", "core")
    )


def _verify_candidates(
    docs: DataFrame, sketches: DataFrame, width: int, percent: int, index: HammingIndex
) -> DataFrame:
    """Compare full shingle sets within each group of close signatures. Only candidate texts are shingled again."""

    def is_similar(left: Column, right: Column) -> Column:
        intersection_size = F.size(F.array_intersect(left, right)).cast("bigint")
        return (100 + percent) * intersection_size >= percent * (
            F.size(left).cast("bigint") + F.size(right)
        )

    def is_similar_pairwise(left: pa.Array, right: pa.Array) -> np.ndarray:
        intersection_sizes, union_sizes = pairwise_overlap_sizes(left, right)
        return 100 * intersection_sizes >= percent * union_sizes

    def refine(members: DataFrame) -> DataFrame:
        return regroup(
            _prune_candidates(members, percent), signature_buckets(sketches, index)
        )

    def split(members: DataFrame) -> DataFrame:
        return _split_by_rare_shingles(
            members,
            _materialize_shingle_sets(docs, members, width),
            percent,
            HOT_LOAD_THRESHOLD * index.block_rows,
        )

    components = find_link_components(hamming_links(sketches, index, split))
    candidates = materialize(
        components.selectExpr("group_id AS bucket", "node AS id", "group_id AS pivot")
    )
    load = F.greatest(F.size("item") / BLOCK_SHINGLES, F.lit(1 / index.block_rows))
    items = _materialize_shingle_sets(docs, candidates, width).withColumn("load", load)
    return spanning_links(candidates, items, is_similar, is_similar_pairwise, refine)


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 75,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` per ``(doc_id, text)`` row.

    Documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is at least
    ``min_percent``. ``component_id`` is the smallest id in the connected component, and that document is kept.

    Identical sets are deduplicated first. The Hamming join groups the distinct sets whose signatures are close,
    and links are then verified within those groups on the full sets of 64-bit shingle hashes. With the default
    index, a pair with exactly 75% similarity exceeds the signature distance once in 70,000 cases, and a pair with
    80% once in ten million. A lower ``min_percent`` needs an index with more ``chunk_errors``.

    Texts are never truncated. Null texts and texts with no words are never linked. Rows that share an id are
    treated as one document with all their links, and each is returned. A row with a null id is never linked and is
    kept, with a null component. Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = materialize(_compute_sketches(docs, width, index.length))
    valid = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = materialize(
        valid.groupBy("digest").agg(
            F.expr("min(doc_id) AS id"),
            F.expr("any_value(signature) AS signature"),
            F.expr("count(*) AS n_copies"),
        )
    )
    duplicate_sets = broadcast_if_small(
        distinct_sets.filter("n_copies > 1").select("digest", "id")
    )
    exact_links = (
        valid.join(duplicate_sets, "digest")
        .filter("doc_id <> id")
        .selectExpr("doc_id AS s", "id AS o")
    )
    verified_links = _verify_candidates(docs, distinct_sets, width, min_percent, index)
    return with_components(
        sketches.select("doc_id", "n_shingles"),
        "doc_id",
        exact_links.union(verified_links),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row, with all its columns, from each component found by :func:`near_duplicates`.

    Among rows that share a kept id, the one whose text sorts first is retained. All rows with a null id are
    retained. Rows ruled out by a bitmap of the duplicate ids skip the shuffle, and no row is shuffled twice.
    """
    components = near_duplicates(docs, **options).filter("doc_id IS NOT NULL")
    duplicate_ids = materialize(
        components.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    candidates, unaffected = split_by_id_bitmap(docs, duplicate_ids)
    retained = candidates.join(
        duplicate_ids.filter("NOT kept").select("doc_id"), "doc_id", "left_anti"
    )
    deduped = retained.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*"))))
    )
    return deduped.toDF("doc_id", "row").select("row.*").unionByName(unaffected)
