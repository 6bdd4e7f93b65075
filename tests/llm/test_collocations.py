"""Tests that sharded phrase mining produces the same phrases and scores as brute-force n-gram counting."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from tastemate.llm import bloom, collocations
from tastemate.llm.bloom import bloom_filter
from tastemate.llm.collocations import (
    PhraseMiningConfig,
    mine_frequent_phrases,
    score_collocations,
    top_collocations,
)
from tastemate.llm.ngrams import COUNTS_SCHEMA, merge_counts
from tastemate.sources.tables import create_literal_table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

VOCABULARY = [
    "a",
    "B",
    "é",
    "É",
    "😀",
    "￿",
    "new york",
    "New\tYork  city hall",
    "x\xa0y",
    "\x00",
    ".",
    ",\n",
    "!",
]


def count_all_ngrams(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            spans = (
                (i, i + n)
                for i in range(len(words))
                for n in range(min(max_words, len(words) - i) + 1)
            )
            counts["und" if lang is None else lang].update(
                tuple(words[start:stop]) for start, stop in spans
            )
    return counts


def brute_force_collocations(
    rows: list[tuple], config: PhraseMiningConfig, n: int
) -> list[tuple]:
    top_rows = []
    for lang, freq in count_all_ngrams(rows, config.max_words).items():
        candidates, scored = [
            p for p in freq if len(p) > 1 and freq[p] >= config.min_count
        ], []
        for p in candidates:
            superphrases = (
                q
                for q in candidates
                if q != p and any(q[i : i + len(p)] == p for i in range(len(q)))
            )
            if not any(100 * freq[q] >= 80 * freq[p] for q in superphrases):
                score, k = min(
                    (2_000_000 * freq[p] // (freq[p[:k]] + freq[p[k:]]), k)
                    for k in range(1, len(p))
                )
                scored.append(
                    (
                        lang,
                        b" ".join(p).decode(),
                        freq[p],
                        freq[p[:k]],
                        freq[p[k:]],
                        freq[()],
                        score,
                    )
                )
        scored.sort(key=lambda row: (-row[6], -row[2], row[1].encode()))
        top_rows += [(*row, rank) for rank, row in enumerate(scored[:n], 1)]
    return sorted(top_rows)


def generate_random_corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = (
        " ".join(rng.choices(VOCABULARY, k=rng.randint(0, 80))) for _ in range(150)
    )
    return [
        (doc_id, text, rng.choice(["en", "en", "", "und", None]))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("mining", "n"),
    [(PhraseMiningConfig(6), 2000), (PhraseMiningConfig(4, 3, n_shards=5), 40)],
)
def test_collocations_match_brute_force(spark, set_limits, monkeypatch, mining, n):
    if n < 2000:
        set_limits(small_table_bytes=0, hot_key_rows=20)
        monkeypatch.setattr(collocations, "_BUCKET_TEXT_BYTES", 500)
        monkeypatch.setattr(collocations, "_FINGERPRINTS_AT_ONCE", 100)
        monkeypatch.setattr(collocations, "_COUNTS_AT_ONCE", 100)
        monkeypatch.setattr(collocations, "_COUNTS_HELD", 300)
    rows = generate_random_corpus(n)
    expected = brute_force_collocations(rows, mining, n)
    assert len(expected) > 100
    assert (
        sorted(
            map(tuple, top_collocations(documents(spark, rows), n, mining).collect())
        )
        == expected
    )


def test_finds_phrases_at_min_support_regardless_of_distribution(spark):
    rng = random.Random(0)
    texts = [generate_text(0, 3000), *[""] * 39]
    for phrase_id in range(300):
        for doc_id in rng.choices(
            rng.sample(range(40), rng.randint(1, 40)), k=29 + phrase_id % 2
        ):
            texts[doc_id] += f". p{phrase_id} q{phrase_id}"
    actual = (
        mine_frequent_phrases(documents(spark, enumerate(texts)))
        .filter("phrase LIKE '% %'")
        .collect()
    )
    assert sorted(actual) == sorted(
        ("und", f"p{phrase_id} q{phrase_id}", 30) for phrase_id in range(1, 300, 2)
    )


@pytest.mark.parametrize("n_held", [40, 1000])
def test_merge_counts_emits_each_phrase_once_unless_buffer_fills(n_held):
    rng = random.Random(0)
    phrases = [
        (rng.choice(["en", "de"]), b"x" * rng.randrange(50)) for _ in range(3000)
    ]
    tables = (
        pa.table([*zip(*phrases[i : i + 10]), [1] * 10], COUNTS_SCHEMA)
        for i in range(0, len(phrases), 10)
    )
    emitted = pa.concat_tables(merge_counts(tables, 30, n_held)).to_pylist()
    totals = Counter()
    for row in emitted:
        totals[row["lang"], row["phrase"]] += row["count"]
    assert totals == Counter(phrases)
    assert (len(emitted) == len(totals)) == (n_held > len(totals))


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 2**62 + 1
    counts = [
        ("", 2**63 - 1),
        ("a", large_count + 2),
        ("b", large_count + 5),
        ("a b", large_count),
    ]
    phrases = create_literal_table(
        spark,
        [("en", *row) for row in counts],
        "lang string, phrase string, count bigint",
    )
    assert score_collocations(phrases).first().score == 999_999


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None, "en"),
        (1, "", "de"),
        (2, "ha " * 300_000 + "x" * 100_000, "en"),
        *[(None, "To be", None)] * 30,
    ]
    actual = top_collocations(
        with_conflicting_columns(documents(spark, rows), "shard", "count"), 10
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_collocations(
        rows, PhraseMiningConfig(), 10
    )
    assert sorted(row.phrase for row in actual) == ["ha ha ha ha", "to be"]
    assert top_collocations(documents(spark, []), 10).count() == 0


def test_saturated_bloom_filter_has_more_false_positives_and_no_false_negatives(
    spark, monkeypatch
):
    keys = spark.range(60_000).select("id", xxhash64("id").alias("key"))

    def count_true_and_false_positives() -> tuple[int, int]:
        with bloom_filter(
            keys.filter("id < 30000").select("key"), 30_000
        ) as key_filter:
            assert key_filter.bitmap.value.nbytes <= bloom.MAX_FILTER_BYTES
            matches = keys.filter(key_filter.may_hold(keys.key))
            return matches.selectExpr(
                "count_if(id < 30000)", "count_if(id >= 30000)"
            ).first()

    default_counts = count_true_and_false_positives()
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 20_480)
    saturated_counts = count_true_and_false_positives()
    assert default_counts[0] == saturated_counts[0] == 30_000
    assert default_counts[1] < 100 < saturated_counts[1] < 30_000
