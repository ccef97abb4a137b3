import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from hopweave.llm import language
from hopweave.llm.language import (
    SLOT_BITS,
    LanguageModel,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import random_text, make_text_df, with_conflicting_columns


def synthetic_language_text(rng, language_id, n_words):
    """Generate text in a synthetic language whose syllables are seeded by ``language_id``."""
    syllables = random_text(Random(language_id), 12, "aeioubdgklmnrstéж").split()
    return " ".join(
        "".join(part[:3] for part in rng.choices(syllables, k=2))
        for _ in range(n_words)
    )


def train_model(spark, rows, **options):
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id bigint, text string, lang string",
    )
    return train_language_model(with_conflicting_columns(df), **options)


def predict_languages(spark, model, texts):
    rows = (
        make_text_df(spark, enumerate(texts))
        .select("doc_id", identify_language("text", model))
        .collect()
    )
    return [tuple(prediction) for _, prediction in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (synthetic_language_text(rng, n % 11, 80), f"l{n % 11 if n % 23 else 0}")
        for n in range(660)
    ]
    return train_model(
        spark,
        [*rows, (None, "l1"), ("", "l2"), ("unlabelled", None), (None, "never")],
        max_docs=40,
    )


def test_identifies_more_than_eight_languages_despite_label_noise(spark, model):
    rng = Random(1)
    predictions = predict_languages(
        spark,
        model,
        [synthetic_language_text(rng, n % 11, 6).upper() for n in range(220)],
    )
    assert [lang for lang, _ in predictions] == [f"l{n % 11}" for n in range(220)]
    assert "never" not in model.languages


def test_handles_edge_case_texts(spark, model):
    rng = Random(2)
    mixed_text = f"{synthetic_language_text(rng, 3, 40_000)} {synthetic_language_text(rng, 9, 90_000)}"
    predictions = predict_languages(
        spark, model, [None, "", "12 + 3 — 😀", mixed_text, "a", "a"]
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert predictions[3][0] == "l9" and 0.6 < predictions[3][1] < 0.8
    assert predictions[4] == predictions[5] and predictions[4][0] in model.languages


def test_score_corrects_for_bloom_filter_false_positives(spark):
    dense_filter = (np.random.default_rng(0).random((1, 1 << SLOT_BITS)) < 0.7).astype(
        np.uint8
    )
    ((_, score),) = predict_languages(
        spark,
        LanguageModel(["crowded"], dense_filter, np.array([0.49])),
        [random_text(Random(3), 5000)],
    )
    assert score < 0.03


def test_ties_resolve_to_most_frequent_language(spark):
    tied_model = train_model(
        spark, [("same words", "a"), ("same words", "b"), ("same words", "b")]
    )
    assert predict_languages(spark, tied_model, ["same words", "漢"]) == [
        ("b", 1.0),
        ("b", 0.0),
    ]


def test_filter_drops_texts_in_unknown_languages(spark, model):
    docs = make_text_df(
        spark,
        enumerate(
            [
                synthetic_language_text(Random(4), 5, 20),
                random_text(Random(4), 50),
                "漢字 漢字",
                None,
                "404",
            ]
        ),
    )
    assert (
        filter_by_language_score(docs, model).collect()
        == docs.filter("doc_id = 0").collect()
    )


def test_empty_model_predicts_undetermined(spark):
    empty_model = train_model(spark, [])
    assert predict_languages(spark, empty_model, ["words"]) == [("und", 0.0)]
    assert predict_languages(spark, empty_model, []) == []


def test_filter_keeps_texts_when_corpus_is_unlabelled(spark):
    docs = make_text_df(spark, enumerate(["words", "漢字", None, "404"]))
    assert (
        filter_by_language_score(docs, train_model(spark, [("words", None)])).collect()
        == docs.filter("doc_id < 2").collect()
    )


def test_rare_labels_beyond_max_languages_are_dropped_with_warning(spark):
    rows = [
        (
            synthetic_language_text(Random(n), n % 2, 50),
            f"l{n % 2}" if n < 20 else f"stray {n}",
        )
        for n in range(30)
    ]
    with pytest.warns(UserWarning, match="stray 20"):
        assert train_model(spark, rows, max_languages=2).languages == ["l0", "l1"]


def test_sampling_caps_rows_per_language_and_preserves_partitions(spark):
    labelled_df = spark.range(9000, numPartitions=6).selectExpr(
        "id AS doc_id", "'x' AS text", "string(id < 30) AS lang"
    )
    sample_df = language._sample_per_language(
        labelled_df, {"false": 8970, "true": 30}, 300
    ).selectExpr("language", "spark_partition_id()")
    language_counts, partition_counts = map(Counter, zip(*sample_df.collect()))
    assert (
        290 < language_counts[0] <= 300
        and language_counts[1] == 30
        and len(partition_counts) == 6
    )


def test_scores_match_exact_ngram_sets(spark):
    def extract_ngrams(text):
        data = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
        return [data[i : i + n] for n in (3, 4, 5) for i in range(len(data) - n + 1)]

    rng, labels = Random(5), ["l0", "l1", "l2"]
    rows = [(synthetic_language_text(rng, n % 3, 60), labels[n % 3]) for n in range(60)]
    counts = [
        Counter(
            gram
            for text, lang in rows
            if lang == label
            for gram in extract_ngrams(text)
        )
        for label in labels
    ]
    freqs = [
        Counter({gram: n / lang_counts.total() for gram, n in lang_counts.items()})
        for lang_counts in counts
    ]
    profiles = [
        {
            gram
            for gram in lang_freqs
            if lang_freqs[gram] >= max(other[gram] for other in freqs) / 4
        }
        for lang_freqs in freqs
    ]
    texts = [
        f"{synthetic_language_text(rng, n % 3, 90)}, {synthetic_language_text(rng, n % 5, 30).upper()}!"
        for n in range(30)
    ]
    for text, (lang, score) in zip(
        texts, predict_languages(spark, train_model(spark, rows), texts)
    ):
        hit_rates = [
            sum(gram in profile for gram in extract_ngrams(text))
            / len(extract_ngrams(text))
            for profile in profiles
        ]
        assert (lang, score) == (
            labels[np.argmax(hit_rates)],
            pytest.approx(max(hit_rates), abs=0.005),
        )
