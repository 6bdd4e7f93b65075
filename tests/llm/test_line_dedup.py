"""Tests that fuzzy line deduplication matches a brute-force, all-pairs comparison by edit similarity."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemate.llm import edit_distance as banded
from tastemate.llm import line_buckets, linking
from tastemate.llm.edit_distance import may_be_similar, meets_edit_similarity
from tastemate.llm.line_dedup import FuzzyLineConfig, dedup_lines
from tastemate.llm.line_seeds import folding_table, normalise_lines
from tastemate.sources import scratch
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    apply_random_edits,
    find_connected_components,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
    words,
)

LINES = st.lists(st.text("abé", min_size=1, max_size=3), min_size=1, max_size=25).map(
    " ".join
)


def dp_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def bit_parallel_edit_distance(left: str, right: str) -> int:
    """Compute Levenshtein distance with Myers' algorithm, encoding each DP column as integer bit vectors."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    column_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = column_mask, 0
    for char in right:
        match_mask = char_masks.get(char, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = (vert_neg | (diag_zero | vert_pos) ^ column_mask) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | (diag_zero | horiz_pos) ^ column_mask) & column_mask
        vert_neg = horiz_pos & diag_zero & column_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def is_similar(left: str, right: str, min_percent: int) -> bool:
    max_length = max(len(left), len(right))
    return (
        100 * (max_length - bit_parallel_edit_distance(left, right))
        >= min_percent * max_length
    )


def inject_typos(
    line: str, rng: random.Random, typo_rate: float, typos: tuple[str, ...] = ("7",)
) -> str:
    """Replace a random fraction of characters with entries from ``typos``, where ``{}`` is the original character."""
    positions = set(rng.sample(range(len(line)), int(len(line) * typo_rate)))
    return "".join(
        rng.choice(typos).format(char) if i in positions else char
        for i, char in enumerate(line)
    )


def compute_match_rate(pairs: list[tuple[str, str]]) -> float:
    return FuzzyLineConfig().matches(*np.array(pairs, object).T).mean()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(LINES, LINES), max_size=3), st.integers(0, 100))
def test_edit_similarity_matches_dp_reference(pairs, percent):
    assert all(
        bit_parallel_edit_distance(*pair) == dp_edit_distance(*pair) for pair in pairs
    )
    actual = meets_edit_similarity(
        [a for a, _ in pairs], [b for _, b in pairs], percent
    )
    assert actual.tolist() == [is_similar(*pair, percent) for pair in pairs]


@pytest.mark.parametrize("narrow_band", [512, 4])
def test_edit_similarity_is_exact_for_long_lines_near_threshold(
    monkeypatch, narrow_band
):
    monkeypatch.setattr(banded, "_NARROW_BAND", narrow_band)
    rng = random.Random(0)
    lines = [
        generate_text(seed, 1 + seed // 2, "abcdé中😀"[: 3 + seed % 5])
        for seed in range(400)
    ]
    variants = [
        inject_typos(
            line[rng.randrange(1 + len(line) // 8) :], rng, 0.16, ("7", "", "{}7")
        )
        for line in lines
    ]
    expected = [is_similar(*pair, 80) for pair in zip(lines, variants)]
    assert 100 < sum(expected) < 300
    assert meets_edit_similarity(lines, variants, 80).tolist() == expected


@pytest.mark.parametrize("percent", [0, 60, 80, 100])
def test_prefilter_has_no_false_negatives(monkeypatch, percent):
    monkeypatch.setattr(banded, "_FEWEST_SCREENED", 1)
    rng = random.Random(0)
    lines = [
        generate_text(seed, 1 + seed // 2, "abcdé中😀"[: 3 + seed % 5])
        for seed in range(400)
    ]
    variants = [
        inject_typos(
            line[rng.randrange(1 + len(line) // 8) :], rng, 0.16, ("7", "", "{}7")
        )
        for line in lines
    ]
    variants += ["7" * (len(line) // 5) + line[len(line) // 5 :] for line in lines]
    all_lines = np.array(lines + variants, object)
    pairs = np.array([[*range(400)] * 2, range(400, 1200)])
    expected = np.array([is_similar(*pair, percent) for pair in all_lines[pairs].T])
    assert may_be_similar(all_lines, pairs, percent)[expected].all()


@settings(max_examples=200, deadline=None, database=None)
@given(LINES, LINES)
def test_prefilter_distance_matches_exact_edit_distance(left, right):
    code_points = np.array(
        [[*map(ord, line.ljust(256))] for line in (2 * left, 2 * right)], np.uint32
    )
    actual = banded._folded_edit_distances(
        code_points, np.array([[0], [1]]), 2 * np.array([[len(left)], [len(right)]])
    )
    assert actual.tolist() == [bit_parallel_edit_distance(2 * left, 2 * right)]


def test_shared_phrase_does_not_trigger_all_pairs_verification(spark):
    # Synthetic lines that share a boilerplate phrase, plus one near-duplicate.
    lines = [
        f"{generate_text(seed, 6)} {generate_text(0, 12)} {generate_text(1000 + seed, 6)}"
        for seed in range(1, 301)
    ]
    n_verified = spark.sparkContext.accumulator(0)
    original_matches = FuzzyLineConfig().matches

    class CountingConfig(FuzzyLineConfig):
        def matches(self, left_lines, right_lines):
            n_verified.add(len(left_lines))
            return original_matches(left_lines, right_lines)

    deduped_df = dedup_lines(
        create_numbered_documents(spark, [*lines, lines[7] + " too"]), CountingConfig()
    )
    assert [row.doc_id for row in deduped_df.collect() if row.removed_lines] == [300]
    assert 0 < n_verified.value < 10 * len(lines)


def test_matrix_sketch_comparison_matches_brute_force():
    rng = np.random.default_rng(0)
    indices = np.arange(700)
    sketches = rng.integers(0, 2**63, (700, 2)).astype(np.uint64)
    slack = rng.uniform(25, 32, 700).astype(np.float32)
    group_starts = np.repeat([0, 3, 600, 610], [3, 597, 10, 90])
    distances = np.bitwise_count(sketches[:, None] ^ sketches).sum(2)
    is_close = (
        (distances <= slack[:, None] + slack)
        & (group_starts[:, None] <= indices)
        & (indices < indices[:, None])
    )
    actual = np.hstack(
        [
            np.stack(pairs)
            for pairs in linking.find_close_pairs(
                sketches, slack, group_starts, indices - group_starts
            )
        ]
    )
    assert sorted(actual.T.tolist()) == [
        [a, b, distances[a, b]] for a, b in np.argwhere(is_close)
    ]


def test_large_near_duplicate_cluster_does_not_materialize_one_row_per_seed(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = line_buckets.materialize

    def materialize_and_count(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(line_buckets, "materialize", materialize_and_count)
    near_duplicates = [f"{generate_text(0, 60)} {i}" for i in range(2000)]
    assert (
        dedup_lines(create_numbered_documents(spark, ["\n".join(near_duplicates)]))
        .first()
        .text
        == near_duplicates[0]
    )
    assert max(row_counts) < 5 * len(near_duplicates)


def test_megabyte_line_with_added_prefix_uses_narrow_band(monkeypatch):
    band_widths = []
    original_within = banded._within
    long_text = generate_text(0, 160_000)
    monkeypatch.setattr(
        banded,
        "_within",
        lambda *args: band_widths.append(args[-1]) or original_within(*args),
    )
    assert (
        compute_match_rate(
            [
                (long_text, f"{generate_text(1, 12)} {long_text}"),
                (
                    long_text,
                    f"{generate_text(1, 12)} {apply_random_edits(long_text, 0, 500)}",
                ),
            ]
        )
        == 1
    )
    assert max(band_widths) < 100


@pytest.mark.parametrize("length", [12, 25, 60, 150, 400, 2000])
def test_recall_with_typos_exceeds_90_percent_down_to_threshold(length):
    rng = random.Random(length)
    lines = [generate_text(seed, length // 4)[:length] for seed in range(300)]
    assert (
        compute_match_rate([(line, inject_typos(line, rng, 0.10)) for line in lines])
        > 0.99
    )
    assert (
        compute_match_rate([(line, inject_typos(line, rng, 0.15)) for line in lines])
        > 0.97
    )
    assert (
        compute_match_rate([(line, inject_typos(line, rng, 0.19)) for line in lines])
        > 0.9
    )
    assert (
        compute_match_rate(
            [(line, inject_typos(line, rng, 0.10, ("7", "", "{}7"))) for line in lines]
        )
        > 0.9
    )


def test_matches_lines_of_repeated_words():
    assert (
        compute_match_rate(
            [
                (" ".join([word] * 200), " ".join([word] * 180 + ["more"]))
                for word in words(0, 50)
            ]
        )
        == 1
    )


def test_normalises_case_punctuation_and_whitespace():
    assert normalise_lines(folding_table(), "  Héllo,\tWORLD 42!\r\n--\n\n«a»") == [
        "héllo world 42",
        "",
        "",
        "a",
    ]


def brute_force_duplicate_lines(
    texts: list[str], config: FuzzyLineConfig
) -> list[list[int]]:
    lines = {
        (d, n): line
        for d, text in enumerate(texts)
        for n, line in enumerate(normalise_lines(folding_table(), text))
    }
    edges = (
        (a, b)
        for a, b in combinations(lines, 2)
        if is_similar(lines[a], lines[b], config.min_percent)
    )
    components = find_connected_components(lines, edges)
    return [
        [n for (d, n), root in components.items() if d == doc_id and root != (d, n)]
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(
    "method", [FuzzyLineConfig(), FuzzyLineConfig(min_percent=90, tile_members=2)]
)
def test_removed_lines_match_brute_force(spark, set_limits, monkeypatch, method):
    if method != FuzzyLineConfig():
        set_limits(small_table_bytes=0, hot_key_rows=20)
        monkeypatch.setattr(line_buckets, "CROWD_IN_BUNDLE", 12)
        monkeypatch.setattr(line_buckets, "CROWD", 25)
    rng = random.Random(0)
    lines = [
        apply_random_edits(generate_text(seed % 2, 40), seed, seed % 5)
        for seed in range(160)
    ]
    lines += ["Accept all cookies!", "accept ALL cookies"] * 30 + [
        generate_text(seed, 12) for seed in range(10, 40)
    ]
    lines += [" ".join(rng.sample(words(0, 40), 40)) for _ in range(6)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)]
    expected = brute_force_duplicate_lines(texts, method)
    assert sum(map(len, expected)) > len(lines) - len(set(lines)) + 50

    for row in dedup_lines(create_numbered_documents(spark, texts), method).collect():
        assert row.removed_lines == expected[row.doc_id]
        doc_lines = texts[row.doc_id].split("\n")
        assert row.text == "\n".join(
            line for i, line in enumerate(doc_lines) if i not in row.removed_lines
        )


def test_detects_isolated_pairs_down_to_threshold(spark):
    # Each synthetic line has a single variant, produced by word edits, truncation or typos.
    rng, pairs = random.Random(0), []
    for seed, (n_words, n_edits) in enumerate(
        [(5, 1), (10, 1), (10, 2), (20, 2), (20, 4), (100, 5), (100, 20)] * 10
    ):
        pairs.append(
            (
                generate_text(seed, n_words),
                apply_random_edits(generate_text(seed, n_words), seed, n_edits),
            )
        )
    for seed, length in enumerate([10, 15, 22, 40, 70, 200, 700, 2600] * 3, 100):
        line = generate_text(seed, length)[:length]
        typo_positions = set(
            rng.sample(range(length), length // (5 if length < 20 else 10))
        )
        variant = "".join(
            str(i % 10) if i in typo_positions else char for i, char in enumerate(line)
        )
        pairs += [(line, variant), (line[::-1], line[::-1][length // 5 :])]
    texts = ["\n".join(pair) for pair in pairs]
    expected = [
        brute_force_duplicate_lines([text], FuzzyLineConfig())[0] for text in texts
    ]
    assert 100 < expected.count([1]) < len(texts)
    assert [
        row.removed_lines
        for row in sorted(
            dedup_lines(create_numbered_documents(spark, texts)).collect()
        )
    ] == expected


def test_transitively_similar_lines_form_one_cluster(spark):
    line = generate_text(0, 200).replace(" ", "")
    prefixes = [line[: int(12 * 1.2**step)] for step in range(24)]
    assert (
        dedup_lines(create_numbered_documents(spark, ["\n".join(prefixes)]))
        .first()
        .text
        == prefixes[0]
    )


def test_no_table_is_materialized_before_seed_shuffle(spark, monkeypatch, tmp_path):
    folder_ids = iter(range(1000))
    original_seeds = FuzzyLineConfig().seeds
    monkeypatch.setattr(
        scratch,
        "new_folder",
        lambda spark, name: str(tmp_path / f"{name}-{next(folder_ids)}"),
    )

    class ScratchCheckingConfig(FuzzyLineConfig):
        def seeds(self, folding, texts):
            if list(tmp_path.glob("*/_SUCCESS")):
                raise RuntimeError("A table was stored before the seeds.")
            return original_seeds(folding, texts)

    assert (
        dedup_lines(
            create_numbered_documents(spark, ["one line\nOne line!"]),
            ScratchCheckingConfig(),
        )
        .first()
        .text
        == "one line"
    )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    repeated_lines = "\n".join(["same again"] * 40_000)
    rows = [
        (None, "Shared line.\nonly here"),
        (1, None),
        (2, ""),
        (3, "shared line\n\n---\nSHARED  LINE\n---\n"),
        (4, "twice"),
        (4, "twice"),
        (5, "Twice!"),
        (6, long_text),
        (7, apply_random_edits(long_text, 0, 30)),
        (8, repeated_lines),
    ]
    actual = collect_and_check_passthrough(
        dedup_lines(with_conflicting_columns(documents(spark, rows), "n_lines"))
    )
    expected_texts = [
        None,
        "",
        "shared line\n\n---\n---\n",
        "twice",
        "twice",
        "",
        long_text,
        "",
        "same again",
        "only here",
    ]
    assert [row["text"] for row in actual] == expected_texts
    assert [row["n_lines"] for row in actual] == [0, 1, 6, 1, 1, 1, 1, 1, 40_000, 2]


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
