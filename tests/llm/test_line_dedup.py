from collections import Counter
from random import Random

import pytest

from hopweave.llm import line_dedup
from hopweave.llm.line_dedup import DedupConfig, remove_duplicate_spans
from hopweave.llm.queries import repeated_passages
from tests.llm.corpus import DOCUMENT_SCHEMA, random_text, make_text_df, split_words


@pytest.mark.parametrize(("paragraphs", "separator"), [(False, "\n"), (True, "\n \n")])
def test_keeps_only_first_occurrence_of_each_line_or_paragraph(
    spark, paragraphs, separator
):
    rng = Random(0)
    pool = [random_text(rng, rng.randint(1, 4), "abcé") for _ in range(150)]
    transforms = (
        str,
        str.upper,
        lambda unit: unit.replace(" ", " \n" if paragraphs else "\t "),
    )
    docs = [
        [rng.choice(transforms)(unit) for unit in rng.choices(pool, k=6)]
        for _ in range(60)
    ]
    df = make_text_df(
        spark,
        [(doc_id, separator.join(units)) for doc_id, units in enumerate(docs)][::-1],
    )
    result = sorted(
        remove_duplicate_spans(
            df, DedupConfig(paragraphs, min_words=1, passage_words=None)
        ).collect()
    )
    seen = set()
    for row, units in zip(result, docs, strict=True):
        expected_units = []
        for unit in units:
            expected_units += [] if tuple(unit.lower().split()) in seen else [unit]
            seen.add(tuple(unit.lower().split()))
        assert row.text.rstrip() == separator.join(expected_units)
        removed_positions = {i for start, end in row.removed for i in range(start, end)}
        assert row.text == "".join(
            char
            for i, char in enumerate(separator.join(units))
            if i not in removed_positions
        )


def test_removes_duplicate_passages_within_lines_and_preserves_other_words(spark):
    rng = Random(1)
    passages = [random_text(rng, 50 + n % 3 * 20, "xyz") + " " for n in range(40)]
    contexts = [
        (
            random_text(rng, 30, "abcdef") + " ",
            random_text(rng, 30, "abcdef") + f"\nEnd {n}",
        )
        for n in range(120)
    ]
    texts = [
        prefix + passages[n % 40].replace(" ", "\n", n // 80) + suffix
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    for doc_id, text, removed in remove_duplicate_spans(
        make_text_df(spark, enumerate(texts))
    ).collect():
        assert text.startswith(contexts[doc_id][0]) and contexts[doc_id][1] in text
        if doc_id < 40:
            assert (text, removed) == (texts[doc_id], [])
        else:
            assert len(removed) == 1
            n_removed = len(split_words(texts[doc_id])) - len(split_words(text))
            assert n_removed >= max(32, len(split_words(passages[doc_id % 40])) - 36)


def test_handles_edge_case_rows(spark):
    rng = Random(2)
    long_text = random_text(rng, 120_000)
    line = "İ " + random_text(rng, 40)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, line),
        (4, line),
        (4, line),
        (5, f"{long_text}\n{line}"),
        (6, long_text),
    ]
    result = remove_duplicate_spans(make_text_df(spark, rows)).collect()
    assert Counter(row[:2] for row in result) == Counter(
        [*rows[:6], (5, f"{long_text}\n"), (6, "")]
    )


def test_self_repeating_text_keeps_first_occurrence(spark):
    (row,) = remove_duplicate_spans(
        make_text_df(spark, [(1, "again " * 100_000)])
    ).collect()
    assert (row.text, row.removed) == ("again ", [(6, 600_000)])


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(make_text_df(spark, [])).collect() == []


def run_job(spark, data_dir, texts):
    rows = [(doc_id, text, "xx", "s", len(text)) for doc_id, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return sorted(repeated_passages(spark, str(data_dir)).collect())


def test_job_removes_short_duplicate_lines_and_reports_them_separately_from_passages(
    spark, tmp_path
):
    rng = Random(3)
    footer = random_text(rng, 9)
    note = random_text(rng, 29)
    passage = random_text(rng, 80)
    a, b, c, d, e = (random_text(rng, 12) for _ in range(5))
    texts = [f"{a}\n{footer}\nThree short words\nYes.\n{b} {passage}", note, note]
    texts += [f"{footer}\n{c} {passage} {d}\nThree short words", f"{e}\nYes."]
    result = run_job(spark, tmp_path, texts)
    assert [row.has_repeats for row in result] == [False, False, True, True, True]
    assert result[4].text == f"{e}\n"
    assert (result[2].text, result[2].removed_lines, result[2].removed_passages) == (
        "",
        [(0, len(note))],
        [],
    )
    assert [texts[3][start:end] for start, end in result[3].removed_lines] == [
        f"{footer}\n",
        "Three short words",
    ]
    ((start, end),) = result[3].removed_passages
    assert texts[3][start:end] in f"{passage} "
    assert result[3].removed == sorted(
        result[3].removed_lines + result[3].removed_passages
    )


def test_window_length_line_is_not_a_duplicate_of_itself(spark):
    rng = Random(4)
    text = "\n".join(random_text(rng, DedupConfig().window_words) for _ in range(100))
    assert remove_duplicate_spans(make_text_df(spark, [(1, text)])).collect() == [
        (1, text, [])
    ]


@pytest.mark.parametrize(
    "part_occurrences",
    [line_dedup.PART_OCCURRENCES, 1],
    ids=["windows whole", "windows split"],
)
def test_job_removes_duplicate_passages_in_full(
    spark, tmp_path, monkeypatch, part_occurrences
):
    monkeypatch.setattr(line_dedup, "PART_OCCURRENCES", part_occurrences)
    rng = Random(5)
    passages = [random_text(rng, 50 + n, "uvwxyz") for n in range(30)]
    # Most windows first occur in a trimmed passage, without the leading and trailing words that later copies share.
    trimmed_passages = [" ".join(split_words(passage)[3:-3]) for passage in passages]
    contexts = [
        (f"{random_text(rng, n % 25, 'abcdef')} before{n} ", f"after{n}")
        for n in range(60)
    ]
    texts = [
        f"{prefix}{passages[n % 30]} {suffix}"
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    repeated_text = random_text(rng, 65)
    result = run_job(
        spark,
        tmp_path,
        [
            *trimmed_passages,
            *texts,
            f"one {repeated_text} two {repeated_text.upper()} three",
        ],
    )
    assert [row.text for row in result[60:90]] == [
        prefix + suffix for prefix, suffix in contexts[30:]
    ]
    assert result[90].text == f"one {repeated_text} two three"
    assert [row.text for row in result[:30]] == trimmed_passages
    for row, (prefix, suffix), passage in list(zip(result[30:60], contexts, passages))[
        6:
    ]:
        assert split_words(row.text) == [
            *split_words(prefix),
            *split_words(passage)[:3],
            *split_words(passage)[-3:],
            suffix,
        ]


def test_job_matches_brute_force_on_short_unspaced_and_embedded_duplicates(
    spark, tmp_path
):
    rng = Random(6)
    lines = [
        "Privacy policy",
        "Yes.",
        "".join(rng.choices("天地玄黄宇宙洪荒", k=2000)),
        random_text(rng, 40),
    ]
    passages = [random_text(rng, 50 + 9 * n) for n in range(8)]

    def make_line(tag):
        return rng.choice(
            [
                rng.choice(lines),
                random_text(rng, 20),
                f"<{tag} {rng.choice(passages)} {tag}>",
            ]
        )

    texts = [
        *(
            "\n".join(make_line(f"{n}.{i}") + f"\n#{n}.{i}" for i in range(4))
            for n in range(40)
        ),
        *lines * 3,
    ]
    seen, expected = set(), []
    for text in texts:
        words, removed_positions, offset = split_words(text), set(), 0
        units = [("run", i, i + 50) for i in range(len(words) - 49)]
        units += [
            ("line", offset, offset := offset + len(split_words(line)))
            for line in text.split("\n")
        ]
        for kind, start, end in units:
            removed_positions.update(
                range(start, end) if (kind, *words[start:end]) in seen else ()
            )
            seen.add((kind, *words[start:end]))
        expected.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    assert [
        split_words(row.text) for row in run_job(spark, tmp_path, texts)
    ] == expected
    assert expected[-8:] == [[]] * 8
