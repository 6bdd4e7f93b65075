"""Test that sharding balances bytes, tokens and rows, co-locates duplicates, and assigns contiguous slots."""

import random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tastemate.llm.sharding import assign_shards, measure_documents, place, write_shards
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
)


def generate_varied_texts(n: int) -> list[str]:
    """Generate texts with widely varying word counts and word lengths."""
    rng = random.Random(0)
    return [
        f"{i} " + ("x" * rng.choice([1, 4, 30]) + " ") * int(rng.lognormvariate(2.5, 1))
        for i in range(n)
    ]


def get_shard_assignments(spark, texts: list[str], **options) -> pd.DataFrame:
    assignments = assign_shards(
        measure_documents(create_numbered_documents(spark, texts)), 8, **options
    ).toPandas()
    assert sorted(assignments.doc_id) == list(range(len(texts)))
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in assignments.groupby("shard")
    )
    return assignments


def compute_shard_skew(assignments: pd.DataFrame) -> pd.Series:
    loads = (
        assignments.assign(n_rows=1)
        .groupby("shard")[["size", "n_tokens", "n_rows"]]
        .sum()
    )
    return (loads.max() - loads.min()) / loads.mean()


def test_assigns_group_to_shard_with_highest_dot_product():
    free_capacity = np.array([[1.0, 0.2, 1.0], [1.0, 1.0, 0.2], [0.05, 9.0, 9.0]])
    assert place(
        np.array([[0.1, 0.5, 0.0], [0.1, 0.0, 0.4]]), free_capacity
    ).tolist() == [1, 0]


@pytest.mark.parametrize("lane_groups", [10_000, 500])
def test_balances_loads_and_colocates_duplicates(spark, lane_groups):
    texts = generate_varied_texts(4000)
    assignments = get_shard_assignments(
        spark,
        texts + texts[:300] + [generate_text(1, 20)] * 200,
        lane_groups=lane_groups,
    )
    assert (assignments.groupby("text").shard.nunique() == 1).all()
    assert (compute_shard_skew(assignments) < [0.005, 0.05, 0.05]).all()


def test_splits_only_groups_larger_than_a_shard(spark):
    duplicate_text = generate_text(1, 30)
    assignments = get_shard_assignments(
        spark, generate_varied_texts(1500) + [duplicate_text] * 1500 + [""] * 1500
    )
    assert list(
        assignments.groupby("text").shard.nunique().loc[lambda n: n > 1].index
    ) == [duplicate_text]
    assert compute_shard_skew(assignments)["size"] < 0.005


@pytest.mark.parametrize(("share", "n_pieces"), [(0.127, 1), (0.135, 2)])
def test_splits_large_group_across_fewest_shards(spark, share, n_pieces):
    texts = generate_varied_texts(1500)
    duplicate_text = "a copied text"
    other_bytes = sum(len(text) + 1 for text in texts)
    assignments = get_shard_assignments(
        spark,
        texts
        + [duplicate_text]
        * round(other_bytes * share / (1 - share) / (len(duplicate_text) + 1)),
    )
    assert assignments[assignments.text == duplicate_text].shard.nunique() == n_pieces
    assert compute_shard_skew(assignments)["size"] < 0.025


def test_assignment_matches_sequential_bin_packing_regardless_of_row_order(spark):
    measured_df = measure_documents(
        create_numbered_documents(spark, generate_varied_texts(300))
    )
    rows = sorted(measured_df.collect(), key=lambda row: row.digest)
    loads = np.array([(row.size, row.n_tokens, 1) for row in rows]) * 1.0
    loads /= loads.sum(axis=0) / 3
    expected, free_capacity = {}, np.ones((3, 3))
    is_heavy = loads.max(axis=1) > 1 / 16
    for start_shard, batch in (
        (1, np.flatnonzero(is_heavy)),
        (0, np.flatnonzero(~is_heavy)),
    ):
        quota = free_capacity / free_capacity.sum(axis=0) * loads[batch].sum(axis=0)
        smallest_indices = sorted(batch, key=lambda i: loads[i].sum())[:6]
        for i in sorted(
            batch,
            key=lambda i: -(loads[i, 0] if i in smallest_indices else loads[i].max()),
        ):
            shard_order = [(start_shard + offset) % 3 for offset in range(3)]
            scores = {
                shard: quota[shard] @ (loads[i] * [16, 1, 1])
                for shard in shard_order
                if quota[shard, 0] >= loads[i, 0]
            }
            shard = (
                max(scores, key=scores.get)
                if scores
                else max(shard_order, key=quota[:, 0].__getitem__)
            )
            quota[shard], free_capacity[shard] = (
                quota[shard] - loads[i],
                free_capacity[shard] - loads[i],
            )
            expected[rows[i].doc_id] = shard
    assert (
        dict(
            assign_shards(measured_df.repartition(5), 3)
            .select("doc_id", "shard")
            .collect()
        )
        == expected
    )


def test_assigns_shards_to_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, "no id"),
        (4, generate_text(0, 200_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "shard", "size")
    actual = collect_and_check_passthrough(assign_shards(measure_documents(docs_df), 3))
    assert [row["size"] for row in actual[:4]] == [1, 1, 3, 3]
    assert (
        actual[0]["shard"] == actual[1]["shard"]
        and actual[2]["shard"] == actual[3]["shard"]
    )
    assert len({(row["shard"], row["slot"]) for row in actual}) == len(rows)
    assert [row["shard"] for row in actual].count(actual[4]["shard"]) == 1
    assert assign_shards(measure_documents(documents(spark, [])), 3).count() == 0


def test_writes_rows_in_slot_order(spark, tmp_path):
    texts = generate_varied_texts(200)
    write_shards(create_numbered_documents(spark, texts), str(tmp_path / "shards"), 4)
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}") for shard in range(4)
    ]
    assert all(
        shard["slot"].to_pylist() == list(range(shard.num_rows)) for shard in shards
    )
    assert sorted(
        text for shard in shards for text in shard["text"].to_pylist()
    ) == sorted(texts)


def test_writes_edge_case_and_empty_tables(spark, tmp_path):
    write_shards(
        documents(spark, [(None, None), (1, "twice"), (1, "twice")]),
        str(tmp_path / "odd"),
        4,
    )
    assert sorted(
        pq.read_table(shard_dir).num_rows
        for shard_dir in (tmp_path / "odd").glob("shard=*")
    ) == [1, 1, 1]
    write_shards(documents(spark, []), str(tmp_path / "empty"), 4)
    assert not list((tmp_path / "empty").glob("shard=*"))
