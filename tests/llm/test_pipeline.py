from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from hopweave.llm import mixing, tables
from hopweave.sources.scratch import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, random_text, with_conflicting_columns


@pytest.mark.parametrize(
    "max_broadcast",
    [tables.MAX_BROADCAST_ROWS, 0],
    ids=["ids broadcast", "ids shuffled"],
)
def test_each_stage_processes_previous_stage_output(
    spark, monkeypatch, request, max_broadcast
):
    for module in (tables, mixing):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", max_broadcast)
    if not max_broadcast:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        request.addfinalizer(
            lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        )
    rng = Random(0)
    texts = [random_text(rng, 60, "anote") for _ in range(30)] + [
        random_text(rng, 80_000, "anote")
    ]
    # Fake password, used only for this test.
    texts[5] += " password = hunter2hunter2"
    rows = [(n, text, "xx", f"s{n % 3}", len(text)) for n, text in enumerate(texts)]
    rows += [(None, random_text(rng, 60, "anote"), None, None, None)]
    rejected = [
        (40, None, "xx", "s0", None),
        (41, "", None, None, 0),
        (42, "漢字漢字", None, "s1", 4),
    ]
    duplicates = [
        rows[0],
        (50, texts[1].upper(), "xx", "s2", 1),
        (51, texts[2] + " note", "xx", "s2", 1),
    ]
    docs, results = (
        spark.createDataFrame(rows + rejected + duplicates, DOCUMENT_SCHEMA),
        [],
    )
    schema = docs.schema
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        docs = materialize(stage(spark, with_conflicting_columns(docs), "unused"))
        results.append(
            Counter(
                tuple(row[:2]) if "token_ids" in docs.columns else tuple(row)
                for row in docs.collect()
            )
        )

    language_filtered, deduped, masked, mixed, encoded = results
    assert language_filtered == Counter(rows + duplicates)
    assert deduped == Counter(rows)
    masked_text = texts[5].replace("hunter2hunter2", "[SECRET]")
    assert masked == Counter(
        [*rows[:5], (5, masked_text, "xx", "s2", len(masked_text)), *rows[6:]]
    )
    assert mixed.keys() <= masked.keys() and max(mixed.values()) == 2
    assert encoded == Counter((row[0], row[2]) for row in mixed.elements())
    assert docs.filter("n_tokens < 60 OR n_tokens <> size(token_ids)").isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_input_and_all_null_rows(spark, name, stage):
    assert (
        stage(spark, spark.createDataFrame([], DOCUMENT_SCHEMA), "unused").collect()
        == []
    )
    result = stage(
        spark, spark.createDataFrame([(None,) * 5] * 2, DOCUMENT_SCHEMA), "unused"
    ).collect()
    assert len(result) == (0 if name in ("language_id", "source_mix") else 2)


def test_pipeline_encodes_shared_documents_end_to_end(spark, small_dir):
    result_df = corpus_pipeline.run(spark, small_dir)
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "decoded_sha256",
    ]
    assert result_df.select("doc_id").distinct().count() > 120
