"""Tests for text quality metrics, beta prior fitting and host-level filtering."""

import numpy as np
import pytest

from tastemate.llm.quality import (
    METRIC_COLUMNS,
    BetaPrior,
    QualityRules,
    apply_quality_rules,
    compute_text_metrics,
)
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
)


def test_metrics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0, 0),
        " \n\n ": (0, 0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 1, 0, 0),
        "a a a a": (4, 4, 0, 1, 0, 4),
        "a b c x A b c y a b c": (11, 11, 0, 1, 0, 6),
        "<é😀> #1\n\n<é😀> #1\n<é😀> #1 \n\n": (6, 18, 9, 3, 1, 6),
        "go on " * 100_000 + "end": (200_001, 400_003, 0, 1, 0, 200_000),
    }
    rows = compute_text_metrics(create_numbered_documents(spark, cases)).collect()
    assert {
        row.text: tuple(row[name] for name in METRIC_COLUMNS) for row in rows
    } == cases


def test_prior_recovers_host_failure_rate_distribution():
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    prior = BetaPrior.fit(
        len(doc_counts),
        doc_counts.sum(),
        (doc_counts**2).sum(),
        failure_counts.sum(),
        (failure_counts**2 / doc_counts).sum(),
    )
    assert prior == pytest.approx((0.2, 10), rel=0.08)


@pytest.mark.parametrize("hot_key_rows", [100_000, 20])
def test_rejects_low_quality_hosts(spark, set_limits, hot_key_rows, capsys):
    set_limits(hot_key_rows=hot_key_rows)
    valid_text = generate_text(0, 50)
    pages = [("too short", "http://www.Spam.example:80/a")] * 27 + [
        (valid_text, "spam.example")
    ] * 3
    pages += [
        ("too short" if n < 2 else valid_text, f"site{host}.example")
        for host in range(30)
        for n in range(20)
    ]
    pages += [("too short", "new.example")] * 2 + [
        (valid_text, "new.example"),
        (valid_text, None),
        (None, None),
    ]
    pages += [(valid_text.replace(" ", "### "), ""), (valid_text + "\nmenu" * 5, "")]
    docs = documents(
        spark,
        [
            (doc_id or None, text, None, source)
            for doc_id, (text, source) in enumerate(pages)
        ],
    )
    result_df = apply_quality_rules(
        with_conflicting_columns(docs, "kept", "domain", "n_words")
    )
    rows = collect_and_check_passthrough(result_df)

    assert len(rows) == len(pages)
    assert {row["domain"] for row in rows if row["host_rejected"]} == {"spam.example"}
    assert sum(row["kept"] for row in rows) == 30 * 18 + 2
    small_host_rate = next(
        row["host_rates"]["any"] for row in rows if row["domain"] == "new.example"
    )
    assert 0.15 < small_host_rate < 0.5
    null_host_failures = [
        row["failed_rules"]
        for row in rows
        if row["domain"] is None and row["host_rates"] is None
    ]
    assert null_host_failures == [[], ["short"], ["symbols"], ["dup_lines"]]
    result_df.explain()
    compute_text_metrics(docs).explain()
    assert "Python" not in capsys.readouterr().out


def test_host_rates_match_python_reference(spark):
    rng = np.random.default_rng(0)
    valid_text = generate_text(0, 50)
    failures_by_host = {
        f"host{i}": rng.random(rng.integers(1, 40)) < rng.beta(2, 3) for i in range(60)
    }
    doc_counts, rates = np.array(
        [(len(failures), failures.mean()) for failures in failures_by_host.values()]
    ).T
    prior_mean = doc_counts @ rates / doc_counts.sum()
    overdispersion = (
        doc_counts @ (rates - prior_mean) ** 2 / (prior_mean * (1 - prior_mean)) - 59
    )
    prior_strength = (
        doc_counts @ (1 - doc_counts / doc_counts.sum()) - 59
    ) / overdispersion - 1
    expected = dict(
        zip(
            failures_by_host,
            (doc_counts * rates + prior_mean * prior_strength)
            / (doc_counts + prior_strength),
        )
    )

    rows = [
        (0, "too short" if failed else valid_text, None, host)
        for host, failures in failures_by_host.items()
        for failed in failures
    ]
    actual = apply_quality_rules(documents(spark, rows)).collect()
    assert {row.domain: row.host_rates.any for row in actual} == pytest.approx(expected)
    assert all(
        row.kept == (row.n_words == 50 and expected[row.domain] <= 0.5)
        for row in actual
    )
    assert 5 < sum(rate > 0.5 for rate in expected.values()) < 30


def test_max_host_rate_is_inclusive(spark):
    docs = documents(
        spark, [(0, "too short", None, "host"), (1, generate_text(0, 50), None, "host")]
    )
    for threshold, expected_rejected in ((0.5, False), (0.49, True)):
        assert (
            apply_quality_rules(docs, rules=QualityRules(max_host_rate=threshold))
            .first()
            .host_rejected
            == expected_rejected
        )


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
