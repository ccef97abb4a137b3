"""All credentials here are made up for the tests."""

from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyspark
import pytest
from pyspark.sql import functions as F

from hopweave.llm import crf
from hopweave.llm.secret_examples import generate_synthetic_examples
from hopweave.llm.secret_scan import mask_secrets, secret_spans, train_tagger
from hopweave.llm.tables import read_corpus, sample_texts
from tests.llm.corpus import random_text, make_text_df

HEX = "0123456789abcdef01234567"


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return train_tagger(read_corpus(spark, small_dir, "documents"))


def scan(spark, model, texts):
    rows = (
        make_text_df(spark, enumerate(texts))
        .select("doc_id", secret_spans("text", model))
        .collect()
    )
    return [[tuple(span) for span in spans] for _, spans in sorted(rows)]


def test_rules_report_value_spans_as_code_point_offsets(spark, model):
    cases = {
        f'é😀 Api_Key\' : "{HEX}"': [("assign", 15, 39), ("hex", 15, 39)],
        "token: token: abcdefgh": [],
        "secret=abcde passwd=abcdef": [("assign", 20, 26)],
        "\u017fecret=abcdefgh to\u212aen=abcdefgh": [],
        "xAKIA" + "A1" * 8 + " AKIA" + "B" * 15: [("access", 1, 21)],
        f"{HEX[:-1]} {HEX.upper()} z{HEX}aZ": [("hex", 50, 75)],
    }
    actual = [
        [span for span in spans if span[0] != "tagged"]
        for spans in scan(spark, model, cases)
    ]
    assert actual == list(cases.values())


def test_tagger_has_few_false_positives_on_real_source_code(spark, model):
    sources = [
        file.read_text("utf-8")
        for file in sorted(Path(pyspark.__file__).parent.glob("[ms][lq]*/*.py"))
    ]
    n_megabytes = sum(map(len, sources)) / 1e6
    n_tagged = sum(
        span[0] == "tagged" for spans in scan(spark, model, sources) for span in spans
    )
    assert n_megabytes > 1 and n_tagged < 2 * n_megabytes


def test_tagger_detects_secrets_missed_by_rules(spark, model):
    secrets = {
        "Send à la carte with Authorization: Bearer {} to the server": "Zk3vQ9xT1mB7cR5nW2pL8yH4sD6fJ0aG",
        "the deploy bot uses {} for this": "ghp_8Kd2LmQ9zX4vB7nR1tY6wE3uI0oP5aSdF2gH",
        "my password is {} so keep it safe": "marigold47",
    }
    texts = [template.format(secret) for template, secret in secrets.items()]
    actual = [
        [text[start:end] for _, start, end in spans]
        for text, spans in zip(texts, scan(spark, model, texts))
    ]
    assert actual == [[secret] for secret in secrets.values()]


def test_precision_and_recall_on_held_out_secrets(spark, model, medium_dir):
    held_out = sample_texts(
        read_corpus(spark, medium_dir, "documents").filter("doc_id >= 200"), 300, 8000
    )
    texts, true_spans = zip(*generate_synthetic_examples(held_out, 1000, seed=1))
    expected = {
        (row, i)
        for row, spans in enumerate(true_spans)
        for start, end in spans
        for i in range(start, end)
    }
    scanned = enumerate(scan(spark, model, texts))
    actual = {
        (row, i)
        for row, spans in scanned
        for _, start, end in spans
        for i in range(start, end)
    }
    assert len(actual & expected) >= 0.98 * max(len(expected), len(actual))


def test_documents_without_secrets_get_no_spans(spark, model, medium_dir):
    kinds = read_corpus(spark, medium_dir, "documents").select(
        F.array_distinct(secret_spans("text", model)["kind"])
    )
    assert ["tagged"] not in [row[0] for row in kinds.collect()]


def test_edge_case_texts_are_fully_scanned_and_masked(spark, model):
    long_text = random_text(Random(0), 200_000)
    texts = [
        None,
        "",
        " ",
        f"a token={HEX} b",
        f"a token={HEX} b",
        f"{long_text} {HEX}",
        "plain words",
    ]
    masked = (
        make_text_df(spark, enumerate(texts))
        .select("doc_id", mask_secrets("text", model))
        .collect()
    )
    expected = [
        None,
        "",
        " ",
        "a token=[SECRET] b",
        "a token=[SECRET] b",
        f"{long_text} [SECRET]",
        "plain words",
    ]
    assert [text for _, text in sorted(masked)] == expected
    assert scan(spark, model, texts[:3]) == [[], [], []]


def test_training_and_scanning_handle_empty_corpus(spark):
    assert scan(spark, train_tagger(make_text_df(spark, [])), []) == []


def test_decode_returns_highest_scoring_tag_sequence():
    rng = np.random.default_rng(0)
    for _ in range(60):
        transitions, emissions = rng.normal(0, 2, (3, 3)), rng.normal(-4, 5, (9, 2))

        def score(tags, start):
            path = [crf.OUTSIDE, *tags, crf.OUTSIDE]
            emission_score = sum(
                emissions[start + i, tag - 1] for i, tag in enumerate(tags) if tag
            )
            return emission_score + transitions[path[:-1], path[1:]].sum()

        best = [
            max(product(range(3), repeat=n), key=lambda tags: score(tags, start))
            for start, n in [(0, 5), (5, 4)]
        ]
        assert crf.decode(emissions, transitions, np.array([0, 5, 5, 9])).tolist() == [
            *best[0],
            *best[1],
        ]
