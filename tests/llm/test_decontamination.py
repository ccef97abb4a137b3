import re
import string
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest

from hopweave.llm import decontamination
from hopweave.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.graphs import assert_rows, make_df
from tests.llm.corpus import random_text, make_text_df, with_conflicting_columns

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_words(text):
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )
    )


def brute_force_contamination(text, items, window_words=10):
    """Return ``(n_words, n_hit, item_ids, spans)`` by checking every benchmark n-gram at every word position."""
    matches = find_words(text)
    words = [match[0] for match in matches]
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in find_words(item_text)]
        size = min(window_words, len(item_words))
        windows = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if item_words
        }
        for i in (
            i for i in range(len(words)) if tuple(words[i : i + size]) in windows
        ):
            hit_positions.update(range(i, i + size))
            item_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = tuple(
        (matches[run[0]].start(), matches[run[-1]].end(), run[0], len(run))
        for run in runs
    )
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(map(str, item_ids - {None}))),
        spans,
    )


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        make_df(spark, items, "item_id bigint, text string")
    )


@pytest.fixture(scope="module")
def corpus():
    """Generate benchmark items of 1 to 30 words and documents that quote them with varied case and separators."""
    rng = Random(0)
    items = [(n, random_text(rng, rng.randint(1, 30), "abcé日7")) for n in range(2, 40)]
    items += [(100, items[5][1]), items[6], (3, "a second text of one item")]
    items += [(None, "has no id"), (50, None), (51, "?!")]
    docs = []
    for doc_id in range(120):
        parts = []
        for _ in range(rng.randint(0, 4)):
            quoted_words = (rng.choice(items)[1] or "").split()[
                rng.choice([0, 0, 2]) :
            ][: rng.randint(8, 30)]
            excerpt = rng.choice([" ", ", ", "\n", "_", " -- "]).join(quoted_words)
            parts.append(
                rng.choice([excerpt, excerpt.upper(), excerpt.replace("a", "A")])
            )
            parts.append(random_text(rng, doc_id % 3, "xÿ"))
        docs.append((doc_id, ". ".join(parts)))
    docs += [
        (200, None),
        (201, ""),
        (202, "..."),
        (None, items[0][1]),
        docs[7],
        (203, "has no"),
        (204, "id"),
    ]
    return docs, items


@pytest.mark.parametrize(
    "shard_bytes", [decontamination.SHARD_BYTES, 2000], ids=["one set", "several sets"]
)
def test_hits_items_and_spans_match_brute_force(spark, corpus, shard_bytes):
    docs, items = corpus
    result_df = find_contamination(
        make_text_df(spark, docs),
        make_benchmark_df(spark, items),
        shard_bytes=shard_bytes,
    )
    assert_rows(
        result_df,
        [(doc_id, *brute_force_contamination(text, items)) for doc_id, text in docs],
    )


def test_shards_exceed_size_limit_by_at_most_one_item(spark, corpus):
    sizes = [
        sorted(len(row.text.encode()) for row in shard.collect())
        for shard in decontamination._shard_benchmark(
            make_benchmark_df(spark, corpus[1]), 2000
        )
    ]
    assert len(sizes) > 1 and all(sum(shard[:-1]) <= 2000 for shard in sizes)


def test_hash_collisions_do_not_affect_results(spark, corpus, monkeypatch):
    docs, items = corpus
    monkeypatch.setattr(
        decontamination,
        "hash_spans",
        lambda data, starts, ends: np.ones(len(starts), np.uint64),
    )
    result_df = find_contamination(
        make_text_df(spark, docs), make_benchmark_df(spark, items), window_words=4
    )
    assert_rows(
        result_df,
        [(doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in docs],
    )


def test_removes_spans_or_documents_and_preserves_other_columns(spark):
    passage = "één two three four five six seven eight nine ten"
    rows = [
        (1, f"Größe: {passage.replace('two', 'TWO,')}! End. {passage}"),
        (2, "two three"),
        (3, None),
        (3, None),
    ]
    rows.append((4, "clean " * 90 + passage))
    docs = make_text_df(spark, rows).selectExpr("*", "1 AS row", "2 AS found")
    benchmark = make_benchmark_df(spark, [(1, passage)])
    cleaned_df = remove_contaminated_spans(docs, benchmark)
    assert cleaned_df.dtypes == docs.dtypes
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, "Größe: ! End. "), *rows[1:4], (4, "clean " * 90)],
    )
    assert Counter(drop_contaminated(docs, benchmark).collect()) == Counter(
        docs.filter("doc_id IN (2, 3)").collect()
    )
    assert_rows(
        drop_contaminated(docs, benchmark, max_share=0.1).select("doc_id", "text"),
        rows[1:],
    )


def test_long_texts_are_not_truncated(spark):
    docs = [
        (1, "again " * 300_000),
        (2, "x " * 400_000 + "again " * 10),
        (3, "y" * 1_000_000),
    ]
    items = [(9, "again " * 5000), (10, docs[2][1])]
    result_df = find_contamination(
        make_text_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert_rows(
        result_df.drop("spans"),
        [(1, 300_000, 300_000, ("9",)), (2, 400_010, 10, ("9",)), (3, 1, 1, ("10",))],
    )


def test_empty_tables(spark):
    assert_rows(
        find_contamination(
            make_text_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ),
        [(1, 2, 0, (), ())],
    )
    assert_rows(
        find_contamination(
            make_text_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ),
        [],
    )
