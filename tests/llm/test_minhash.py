"""Tests that MinHash near-duplicate groups match an all-pairs comparison, regardless of bucket assignment."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tastemate.llm.linking import connect_buckets
from tastemate.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tastemate.sources.scratch import materialize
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


def brute_force_clusters(texts: list[str], shingle_size: int) -> dict[int, int]:
    tokenized = [text.split() for text in texts]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        for tokens in tokenized
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return find_connected_components(range(len(texts)), edges)


@pytest.mark.parametrize(("width", "tile_members"), [(2, 512), (5, 8)])
def test_groups_match_brute_force(spark, set_limits, width, tile_members):
    if tile_members < 512:
        set_limits(small_table_bytes=0, hot_key_rows=40)
    source_words = words(1, 400)
    texts = [
        apply_random_edits(generate_text(0, 100), seed, seed % 9) for seed in range(90)
    ]
    texts += [
        " ".join(source_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts += [generate_text(2, 60)] * 70 + [
        generate_text(seed, 50) for seed in range(10, 30)
    ]
    expected = brute_force_clusters(texts, width)
    assert 22 < len(set(expected.values())) < 100

    actual = near_duplicate_groups(
        create_numbered_documents(spark, texts),
        MinHashConfig(width, tile_members=tile_members),
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == expected
    assert {row.doc_id for row in actual if row.kept} == set(expected.values())


def test_finds_edges_missed_by_bucket_centre_without_comparing_all_pairs(spark):
    n_nodes = 600
    n_verified = spark.sparkContext.accumulator(0)

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_verified.add(len(left))
        return left == right

    nodes_df = spark.range(n_nodes).toDF("node")
    members_df = materialize(
        nodes_df.selectExpr("1L AS bucket", "node", "0L AS centre")
    )
    items_df = nodes_df.selectExpr(
        "node", "sign(node) AS content", "X'0000000000000000' AS bits", "1D AS slack"
    )
    components_df = connect_buckets(
        members_df, materialize(items_df), verify_pairs, tile_members=64
    )
    assert sorted(
        row["count"] for row in components_df.groupBy("component").count().collect()
    ) == [1, n_nodes - 1]
    assert n_verified.value < 5 * n_nodes


@pytest.mark.parametrize("size", [10, 100, 2000])
def test_signature_match_rate_estimates_jaccard_similarity(size):
    config = MinHashConfig(shingle_words=1)
    match_rates = []
    for seed in range(60):
        vocabulary = [f"{seed}-{i}" for i in range(size)]
        left, right = config.shingle_sets(
            pa.array(
                [
                    " ".join(vocabulary[: size * 8 // 10]),
                    " ".join(vocabulary[size // 5 :]),
                ]
            )
        )
        assert set(config.signature(left)) <= set(left)
        match_rates.append(np.mean(config.signature(left) == config.signature(right)))
    assert np.mean(match_rates) == pytest.approx(0.6, abs=0.02)


LONG_TEXT = generate_text(5, 200_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, " \t\n"),
    (5, "One"),
    (6, " oNE\r\n"),
    (7, "Émile"),
    (8, "émile"),
    (9, "a b c d e"),
    (9, "a b c d e"),
    (10, "a b c d e f"),
    (11, "a b c d"),
    (12, LONG_TEXT),
    (13, apply_random_edits(LONG_TEXT, 1, 50)),
    (None, "one"),
    (None, "alone without an id"),
]


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "kept", "N_SHINGLES"
    )
    rows = collect_and_check_passthrough(
        near_duplicate_groups(docs, MinHashConfig(shingle_words=2))
    )
    assert [row["component_id"] for row in rows[:14]] == [
        1,
        2,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        9,
        9,
        11,
        12,
        12,
    ]
    assert [row["n_shingles"] for row in rows[:12]] == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        4,
        4,
        5,
        3,
    ]
    assert {(row["component_id"], row["kept"]) for row in rows[14:]} == {
        (5, False),
        (None, True),
    }

    deduped_rows = collect_and_check_passthrough(
        drop_near_duplicates(docs, MinHashConfig(shingle_words=2))
    )
    assert [row["doc_id"] for row in deduped_rows] == [
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        11,
        12,
        None,
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_unselected_text_column_is_pruned_from_join(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = (
        near_duplicate_groups(docs)
        .select("doc_id", "kept")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    while plan.nodeName() != "Join":
        plan = plan.child()
    assert "text" not in plan.schema().toDDL()
