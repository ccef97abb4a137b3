"""Synthetic test documents and pure-Python reference implementations of several operators."""

import hashlib
import re
import string
from random import Random

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that operators use for intermediate and output columns.
CONFLICTING_COLUMNS = "id size draw digest kept component_id bucket item own copies target epochs threshold vector score count doc"


def random_text(
    rng: Random, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def with_conflicting_columns(df):
    """Add columns whose names collide with those the operators use."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS.split()
            if name not in df.columns
        }
    )


def make_text_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def min_reachable_ids(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
