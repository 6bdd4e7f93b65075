"""Tests that contamination detection ignores case and punctuation and reports offsets in the original text."""

import random
import re

import pytest

from tastemate.llm.decontamination import find_contamination
from tastemate.sources.tables import create_literal_table
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (
        10,
        "Which river flows through the café quarter of the old town?",
        "The Blue Nile",
    ),
    (9, "one two three four five six seven eight nine ten eleven twelve", None),
    (9, "one two three four five six seven eight nine ten eleven twelve", None),
    (2, "?!", "the blue nile"),
    (None, "an item without an id", ""),
]


@pytest.fixture
def benchmark(spark):
    return create_literal_table(
        spark, BENCHMARK_ITEMS, "item_id bigint, question string, answer string"
    )


@pytest.mark.parametrize("automaton_text_bytes", [10_000, 60])
def test_reports_matches_with_offsets(spark, benchmark, automaton_text_bytes):
    quoted = (
        "which River flows,\nthrough the café quarter of the old... town? The blue Nile"
    )
    rows = [
        (0, f"Über 😀 it: WHICH river—no, {quoted}!"),
        (1, "two three four five six seven eight nine ten"),
        (
            2,
            "x two three four five six seven eight nine ten eleven y the blue nile; the blue niles",
        ),
        (3, None),
        (4, ""),
        (5, generate_text(0, 300_000) + " the-blue-nile"),
        (None, "An item without an ID."),
        (None, "An item without an ID."),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "spans", "n_hit")
    actual = collect_and_check_passthrough(
        find_contamination(
            docs, benchmark, ["question", "answer"], 10, automaton_text_bytes
        )
    )
    passages = [
        [row["text"][span["start"] : span["end"]] for span in row["spans"]]
        for row in actual
    ]
    assert passages == [
        [quoted],
        [],
        ["two three four five six seven eight nine ten eleven", "the blue nile"],
        [],
        [],
        ["the-blue-nile"],
        ["An item without an ID"],
        ["An item without an ID"],
    ]
    assert [row["item_ids"] for row in actual] == [
        ["10", "2"],
        [],
        ["10", "2", "9"],
        [],
        [],
        ["10", "2"],
        [],
        [],
    ]
    assert [row["n_hit"] for row in actual] == [14, 0, 13, 0, 0, 3, 5, 5]
    assert [row["n_words"] for row in actual] == [19, 9, 18, 0, 0, 300_003, 5, 5]
    assert all(row["contaminated"] == (row["n_hit"] > 0) for row in actual)


@pytest.mark.parametrize("window_words", [1, 3, 10])
def test_contamination_matches_brute_force(spark, window_words):
    rng = random.Random(window_words)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAéé7"[: 4 + n_words % 2]) + rng.choice(" -\n")
            for _ in range(n_words)
        )

    def tokenize(text: str) -> list[bytes]:
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())

    items = [(item_id, random_text(rng.randint(6, 16))) for item_id in range(12)]
    texts = [random_text(n) + "x" for n in range(0, 700, 7)]
    starts = (
        (item_id, tokenize(item_text), i)
        for item_id, item_text in items
        for i in range(max(len(tokenize(item_text)) - window_words, 0) + 1)
    )
    windows = [(item_id, tokens[i : i + window_words]) for item_id, tokens, i in starts]
    benchmark = create_literal_table(spark, items, "item_id bigint, text string")
    for row in find_contamination(
        create_numbered_documents(spark, texts), benchmark, window_words=window_words
    ).collect():
        tokens = tokenize(row.text)
        hits = [
            (item_id, i, len(w))
            for item_id, w in windows
            for i in range(len(tokens))
            if tokens[i : i + len(w)] == w
        ]
        hit_positions = sorted(
            {i + offset for _, i, length in hits for offset in range(length)}
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(tokens),
            len(hit_positions),
            sorted({str(h[0]) for h in hits}),
        )
        assert [
            position
            for span in row.spans
            for position in range(span.first_word, span.end_word)
        ] == hit_positions


def test_multi_megabyte_benchmark_uses_single_scan(spark, capsys):
    items = [(item_id, generate_text(item_id, 100)) for item_id in range(3000)]
    benchmark = create_literal_table(spark, items, "item_id bigint, text string")
    result = find_contamination(
        create_numbered_documents(
            spark, [generate_text(7, 12), generate_text(2999, 10), generate_text(5, 9)]
        ),
        benchmark,
    )
    assert [(row.n_hit, row.item_ids) for row in sorted(result.collect())] == [
        (12, ["7"]),
        (10, ["2999"]),
        (0, []),
    ]
    result.explain()
    assert "parquet" not in capsys.readouterr().out


def test_empty_tables(spark, benchmark):
    assert (
        find_contamination(documents(spark, []), benchmark, ["question"]).count() == 0
    )
    assert (
        not find_contamination(
            create_numbered_documents(spark, ["some words"]),
            benchmark.limit(0),
            ["question"],
        )
        .first()
        .n_hit
    )


def test_documents_are_scanned_once_and_not_shuffled(spark, benchmark, capsys):
    find_contamination(
        create_numbered_documents(spark, ["some words"]), benchmark, ["question"]
    ).filter("contaminated").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
