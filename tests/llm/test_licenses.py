"""Tests for license phrase matching, SPDX tag detection and SPDX expression parsing."""

import random

import pytest

from tastemate.llm.license_terms import TERMS, parse_expression
from tastemate.llm.licenses import scan_licenses
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("expression", "bracketed", "terms"),
    [
        ("MIT */", "MIT", "permissive"),
        ("GPL-2.0+ or MIT.", "(GPL-2.0+ OR MIT)", "permissive"),
        (
            "MIT OR GPL-3.0-only AND CC-BY-NC-4.0",
            "(MIT OR (GPL-3.0-only AND CC-BY-NC-4.0))",
            "permissive",
        ),
        (
            "(MIT OR GPL-3.0-only) AND CC-BY-NC-SA-4.0",
            "((MIT OR GPL-3.0-only) AND CC-BY-NC-SA-4.0)",
            "restricted",
        ),
        (
            "ISC AND GPL-2.0 WITH GCC-exception-2.0",
            "(ISC AND (GPL-2.0 WITH GCC-exception-2.0))",
            "weak-copyleft",
        ),
        (
            "GPL-2.0 WITH Font-exception-2.0",
            "(GPL-2.0 WITH Font-exception-2.0)",
            "copyleft",
        ),
        (
            "CC0-1.0 AND LicenseRef-own AND MIT) rest",
            "((CC0-1.0 AND LicenseRef-own) AND MIT)",
            "unknown",
        ),
        ("Apache-2.0\nAND GPL-3.0", "Apache-2.0", "permissive"),
        ("MIT and is free", "MIT", "permissive"),
        ("MIT with no warranty", "MIT", "permissive"),
        ("MIT and Artistic-2.0", "(MIT AND Artistic-2.0)", "unknown"),
    ],
)
def test_parses_expressions(expression, bracketed, terms):
    parsed = parse_expression(expression)
    assert (parsed.text, parsed.terms) == (bracketed, terms)


def test_resolves_least_restrictive_terms_that_satisfy_expression():
    rng = random.Random(0)
    ranks = {"CC0": 0, "MIT": 1, "MPL": 2, "GPL": 3, "BUSL": 4}

    def generate_expression(depth: int) -> str:
        if not depth or rng.random() < 0.2:
            return rng.choice(list(ranks))
        compound = f"{generate_expression(depth - 1)} {rng.choice(['and', 'or'])} {generate_expression(depth - 1)}"
        return rng.choice([compound, f"({compound})"])

    for expression in (generate_expression(4) for _ in range(500)):
        # Python's `and` and `or` have the same precedence as the SPDX operators, so eval serves as the reference.
        is_satisfied = [
            eval(expression, {name: rank <= max_rank for name, rank in ranks.items()})
            for max_rank in range(5)
        ]
        assert parse_expression(expression).terms == TERMS[is_satisfied.index(True)]


def test_named_license_overrides_all_rights_reserved(spark):
    header = "Copyright 2020. All rights reserved.\nSPDX-License-Identifier: "
    rows = scan_licenses(
        documents(spark, [(0, header + "BSD-3-Clause"), (1, header + "(")])
    ).collect()
    assert [row.terms for row in sorted(rows)] == ["permissive", "proprietary"]


def test_deeply_nested_parentheses_do_not_hit_recursion_limit():
    assert parse_expression("(" * 5000 + "MIT" + ")" * 5000).text == "MIT"


@pytest.mark.parametrize(
    "expression",
    ["", "AND MIT", "MIT OR", "(MIT", "()", "(MIT OR ISC) WITH x", "MIT AND OR ISC"],
)
def test_malformed_expressions(expression):
    assert parse_expression(expression) is None


def test_scan_licenses(spark):
    rows = [
        (0, "Für alle: GNU General\nPublic LICENSE; images CC-BY-NC."),
        (1, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only)\ncode"),
        (2, "SPDX-License-Identifier: (MIT OR"),
        (3, "They permit licenses and submit license forms."),
        (4, None),
        (5, ""),
        (6, generate_text(0, 300_000) + " All rights reserved"),
        (None, "mit license"),
        (None, "mit license"),
    ]
    actual = collect_and_check_passthrough(
        scan_licenses(
            with_conflicting_columns(documents(spark, rows), "labels", "score")
        )
    )
    assert [(row["labels"], row["terms"]) for row in actual] == [
        (["cc-by", "cc-by-nc", "gpl"], "restricted"),
        (["gpl", "mit"], "permissive"),
        ([], "unknown"),
        *[([], None)] * 3,
        (["all-rights-reserved"], "proprietary"),
        *[(["mit"], "permissive")] * 2,
    ]
    matched_phrases = [
        (finding["word"], rows[0][1][finding["start"] : finding["end"]])
        for finding in actual[0]["findings"]
    ]
    assert matched_phrases == [
        (2, "GNU General\nPublic LICENSE"),
        (7, "CC-BY"),
        (7, "CC-BY-NC"),
    ]
    assert [row["score"] for row in actual[:6]] == pytest.approx(
        [0.973, 0.95, 0.3, 0, 0, 0]
    )
    assert scan_licenses(documents(spark, [])).count() == 0
