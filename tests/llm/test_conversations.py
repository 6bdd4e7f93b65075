"""Tests that parser-based conversation repair matches a brute-force edit search. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest

from tastemate.llm import conversations
from tastemate.llm.conversations import repair_conversations, hash_transcripts
from tastemate.llm.repair_grammar import ACCEPTING_SYMBOLS, ParseChart, concat_cells
from tastemate.sources.tables import create_literal_table
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.repairs import find_min_cost_repair, compute_expected_report_and_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = [
    "user",
    "assistant",
    "user",
    "assistant",
    "system",
    "agent",
    "tool",
    "User",
    "",
    None,
]
TEXTS = ["Yes.", "Why? \n", "No!", "and then", "…", "Done.\xa0", " \t", "", None]


def test_finds_min_cost_repair_for_all_short_conversations():
    chart = ParseChart()
    turn_codes = ["s-", "u-", "a-", "x-", "ut", "ab"]
    for codes in (
        codes for n in range(1, 5) for codes in product(turn_codes, repeat=n)
    ):
        role_codes, violations = ("".join(chars) for chars in zip(*codes))
        turns = [
            (role, {"-": f"{i}.", "t": f"{i}", "b": ""}[violation])
            for i, (role, violation) in enumerate(codes)
        ]
        cell = chart.parse(role_codes, violations)
        assert (
            min(cell[symbol] for symbol in ACCEPTING_SYMBOLS if symbol in cell)
            == find_min_cost_repair(turns)[:2]
        )


def test_chunked_parse_matches_full_parse():
    rng, chart = random.Random(0), ParseChart()
    for _ in range(30):
        role_codes, violations = "".join(rng.choices("suuaax", k=21)), "".join(
            rng.choices("----bdt", k=21)
        )
        cells = [
            chart.parse(role_codes[i : i + 4], violations[i : i + 4])
            for i in range(0, 21, 4)
        ]
        assert concat_cells(cells) == chart.parse(role_codes, violations)


def assert_repaired(result: conversations.RepairResult, rows: list[tuple]) -> None:
    turns_by_conv = defaultdict(list)
    repaired = defaultdict(tuple)
    for conv_id, *turn in rows:
        turns_by_conv[conv_id].append(turn)
    expected = {
        conv_id: compute_expected_report_and_turns(turns)
        for conv_id, turns in turns_by_conv.items()
    }
    assert {row[0]: row[1:] for row in result.report.collect()} == {
        key: report for key, (report, _) in expected.items()
    }
    for row in sorted(result.turns.collect(), key=lambda row: row.position):
        assert row.position == len(repaired[row.conv_id])
        repaired[row.conv_id] += ((row.role, row.text),)
    assert repaired == {
        conv_id: turns for conv_id, (_, turns) in expected.items() if turns
    }
    digests = {
        key: sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        for key, turns in repaired.items()
    }
    assert dict(hash_transcripts(result.turns).collect()) == digests


@pytest.mark.parametrize(
    "spread_out", [False, True], ids=["by windows", "across tasks and levels"]
)
def test_repairs_match_brute_force(spark, set_limits, monkeypatch, spread_out):
    if spread_out:
        set_limits(small_table_bytes=0, hot_key_rows=50)
        monkeypatch.setattr(conversations, "JOINED_SPANS", 5)
    rng, rows = random.Random(spread_out), []
    for conv_id, n_turns in [
        (0, 600),
        (None, 9),
        *((conv_id, rng.randint(1, 20)) for conv_id in range(1, 120)),
    ]:
        for turn in range(n_turns):
            text = rng.choice(TEXTS) if rng.random() < 0.3 else f"Turn {turn}."
            rows.append(
                (
                    conv_id,
                    rng.choice([turn] * 8 + [turn + 3, None]),
                    rng.choice(ROLES),
                    text,
                )
            )
    rows += [(0, 7, "user", "Again.")] * 200
    rng.shuffle(rows)
    assert_repaired(
        repair_conversations(create_literal_table(spark, rows, SCHEMA).coalesce(3)),
        rows,
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, "user", generate_text(0, 200_000) + "."),
        (1, 2, "user", "Hello?"),
        (2, None, None, None),
    ]
    rows += [(3, 0, "a", "b.")] * 2
    result = repair_conversations(
        with_conflicting_columns(create_literal_table(spark, rows, SCHEMA), "position")
    )
    assert_repaired(result, rows)
    actual = sorted(
        result.turns.select(
            "conv_id", "position", "edit", "turn", "`a.b`", "key"
        ).collect()
    )
    preserved, nulls = ("mine", "mine"), (None, None)
    assert actual == [
        (1, 0, "K", 0, *preserved),
        (1, 1, "R", 2, *preserved),
        (3, 0, "I", None, *nulls),
        (3, 1, "K", 0, *preserved),
    ]


def test_empty_table(spark):
    assert_repaired(repair_conversations(create_literal_table(spark, [], SCHEMA)), [])
