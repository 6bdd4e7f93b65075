"""Tests for language span detection on synthetic languages and accuracy on held-out documents."""

import math
import random
import re
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from tastemate.llm.language_id import identify_languages, train_language_model, viterbi
from tastemate.llm.queries import language_spans, read_corpus_table
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "aeioklmn", "bb": "aeuyrstz", "cc": "абвгдеиор"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(30)
    ]
    rows += [(None, None, "dd"), (1, "12 34", "ee"), (2, "no label", None)]
    return train_language_model(documents(spark, rows), sample_per_language=20)


def test_duplicates_do_not_shrink_training_sample(spark):
    rows = [
        (seed, generate_text(seed, 20, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(30)
    ]
    baseline_model, skewed_model = (
        train_language_model(
            documents(spark, rows + rows[:1] * n_duplicates), sample_per_language=20
        )
        for n_duplicates in (0, 1000)
    )
    assert skewed_model.languages == baseline_model.languages == tuple(ALPHABETS)
    assert np.array_equal(skewed_model.log_odds, baseline_model.log_odds)


def test_viterbi_finds_optimal_path():
    rng = np.random.default_rng(0)
    word_counts = np.array([3, 0, 6, 1, 6, 5])
    penalty = 1.5
    for _ in range(10):
        scores = -3 * rng.random((3, word_counts.sum()), np.float32)
        scores[rng.integers(0, 3, word_counts.sum()), np.arange(word_counts.sum())] = (
            -np.inf
        )
        actual = viterbi(scores, word_counts, penalty)
        for doc_scores, labels in zip(
            np.hsplit(scores, word_counts.cumsum()[:-1]),
            np.split(actual, word_counts.cumsum()[:-1]),
        ):
            paths = [tuple(labels), *product(range(3), repeat=len(labels))]
            emission_scores = [
                sum(doc_scores[language, word] for word, language in enumerate(path))
                for path in paths
            ]
            path_scores = [
                score - penalty * sum(a != b for a, b in pairwise(path))
                for score, path in zip(emission_scores, paths)
            ]
            assert path_scores[0] == pytest.approx(max(path_scores), abs=1e-4)


def reference_ngrams(word: str) -> list[tuple[int, str]]:
    return [
        (n, f"{word.lower()}$"[max(end - n, 0) : end])
        for n in (1, 2, 3)
        for end in range(1, len(word) + 2)
    ]


def reference_scores(ngram_freqs: dict[str, dict], word: str) -> dict[str, float]:
    """Compute naive Bayes scores from raw n-grams for each language that uses the word's script."""
    scores = {
        lang: 0.0
        for lang, alphabet in ALPHABETS.items()
        if alphabet.isascii() == word.isascii()
    }
    for ngram, lang in product(reference_ngrams(word), list(scores)):
        if pooled_freq := sum(
            lang_freqs.get(ngram, 0) for lang_freqs in ngram_freqs.values()
        ) / len(ngram_freqs):
            scores[lang] += (
                math.log(0.95 * ngram_freqs[lang].get(ngram, 0) / pooled_freq + 0.05)
                / 3
            )
    return {
        lang: max(score - max(scores.values()), -6) for lang, score in scores.items()
    }


def reference_labels(
    ngram_freqs: dict[str, dict], words: list[str], penalty: float
) -> list[str]:
    paths = [(0.0, [])]
    for word in words:
        paths = [
            max(
                (
                    path_score + score - penalty * (path[-1:] not in ([], [lang])),
                    [*path, lang],
                )
                for path_score, path in paths
            )
            for lang, score in reference_scores(ngram_freqs, word).items()
        ]
    return max(paths)[1]


def test_training_and_labelling_match_python_reference(spark):
    rows = [
        (seed, generate_text(seed, 100, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(20)
    ]
    ngram_counts = {lang: Counter() for lang in ALPHABETS}
    for _, text, lang in rows:
        ngram_counts[lang].update(
            ngram for word in text.split() for ngram in reference_ngrams(word)
        )
    ngram_freqs = {
        lang: dict(zip(counts, np.divide(list(counts.values()), counts.total())))
        for lang, counts in ngram_counts.items()
    }

    rng, penalty = random.Random(0), 7.3
    passages = [
        generate_text(500 + n, rng.randint(1, 9), rng.choice(list(ALPHABETS.values())))
        for n in range(200)
    ]
    texts = [
        ", 12 ".join(rng.sample(passages, rng.randint(1, 6))).capitalize()
        for _ in range(60)
    ]
    actual = identify_languages(
        create_numbered_documents(spark, texts),
        train_language_model(documents(spark, rows)),
        penalty,
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        words, expected_spans, letter_counts = (
            list(re.finditer(r"[^\W\d]+", row.text)),
            [],
            Counter(),
        )
        labels = reference_labels(ngram_freqs, [word[0] for word in words], penalty)
        for lang, run in groupby(zip(labels, words), lambda pair: pair[0]):
            run = [word for _, word in run]
            expected_spans.append((run[0].start(), run[-1].end(), lang))
            letter_counts[lang] += sum(len(word[0]) for word in run)
        assert (row.spans, row.lang_pred) == (
            expected_spans,
            max(sorted(letter_counts), key=letter_counts.get),
        )


def test_detects_spans_in_mixed_language_text(spark, model):
    aa_text = generate_text(100, 30, ALPHABETS["aa"])
    bb_text = generate_text(101, 12, ALPHABETS["bb"])
    with_loan_word = f"{aa_text} {generate_text(102, 1, ALPHABETS['bb'])} {aa_text}"
    texts = [
        f"😀 {aa_text}. {bb_text}!",
        with_loan_word,
        f"{aa_text} {'где'} {aa_text}",
    ]
    rows = sorted(
        identify_languages(create_numbered_documents(spark, texts), model).collect()
    )
    assert [
        [(span.lang, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ] == [
        [("aa", aa_text), ("bb", bb_text)],
        [("aa", with_loan_word)],
        [("aa", aa_text), ("cc", "где"), ("aa", aa_text)],
    ]
    assert [row.lang_pred for row in rows] == ["aa"] * 3
    assert 0.6 < rows[0].score < 0.8 and rows[1].score == pytest.approx(1)


def test_edge_case_rows(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    texts = [
        None,
        "",
        "12 + 34 \u0301",
        "中文",
        "klmn гдео",
        generate_text(7, 60_000, ALPHABETS["bb"]),
    ]
    docs = documents(
        spark,
        [*((*row, "cc") for row in enumerate(texts)), (None, "ГДЕ"), (None, "ГДЕ")],
    )
    rows = collect_and_check_passthrough(
        identify_languages(with_conflicting_columns(docs, "score", "spans"), model)
    )
    assert [row["lang_pred"] for row in rows] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
        "cc",
        "cc",
    ]
    assert [row["score"] for row in rows] == pytest.approx(
        [0, 0, 0, 0, 0.5, 1, 1, 1], abs=0.01
    )


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    empty_model = train_language_model(documents(spark, []))
    assert (
        identify_languages(
            create_numbered_documents(spark, ["some words"]), empty_model
        )
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir).select("doc_id", "lang")
    held_out = (
        language_spans(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 200
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.98
