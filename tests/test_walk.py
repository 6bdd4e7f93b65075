"""Check that pruned traversal of sorted posting lists matches brute force with less work on long-tailed data."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemate.kernels import scoring
from tastemate.kernels import walk as kernel
from tastemate.operators import pruning, walk
from tastemate.operators.evaluate import sweep_k
from tastemate.operators.neighbours import Neighbourhood
from tastemate.operators.predict import predict
from tastemate.operators.similarity import cosine_similarity
from tastemate.session import run_in_parallel
from tests.compare import assert_rows_equal
from tests.dense import DenseModel
from tests.samples import create_ratings_df, build_rating_matrix
from tests.test_products import assert_neighbours


def generate_long_tail_ratings(
    n_users: int, n_movies: int, max_per_user: int
) -> list[tuple]:
    """Generate ratings with movie popularity proportional to 1 / (rank + 50)."""
    rng = random.Random(0)
    cum_weights = np.cumsum(1 / (np.arange(n_movies) + 50)).tolist()
    return [
        (user, movie, float(rng.randint(1, 5)))
        for user in range(1, n_users + 1)
        for movie in set(
            rng.choices(
                range(n_movies), cum_weights=cum_weights, k=rng.randint(1, max_per_user)
            )
        )
    ]


def vectors(values: np.ndarray, sizes: np.ndarray, threshold: float = 0.0) -> pa.Table:
    keys = [np.flatnonzero(row) for row in values]
    entries = {
        "keys": keys,
        "values": [row[row_keys] for row, row_keys in zip(values, keys)],
    }
    return pa.table(
        {
            "id": np.arange(len(values)),
            "size": sizes,
            "bar": np.full(len(values), threshold),
        }
        | entries
    )


@pytest.fixture
def walking(set_limits, monkeypatch):
    """Force pruned traversal on small tables, with no movies treated as hot keys."""
    set_limits(pruning_products=0)
    for name, value in {
        "_CROWD": 0,
        "_CROWD_PER_PLACE": 0,
        "_DOMINANT_SHARE": 2,
    }.items():
        monkeypatch.setattr(pruning, name, value)
    monkeypatch.setattr(walk, "_MIN_WORK_PER_ENTRY", 0)


@settings(deadline=None, derandomize=True, max_examples=60)
@given(
    st.integers(0, 10**6),
    st.sampled_from(list(scoring.ADDITIVE_MEASURES)),
    st.integers(1, 4),
    st.sampled_from([0.0, 0.5]),
)
def test_tile_search_returns_top_k_positive_scores_meeting_threshold(
    seed, measure, k, threshold
):
    rng = np.random.default_rng(seed)
    values = (
        rng.integers(-2, 3, (400, 12))
        * (rng.random((400, 12)) < rng.random((400, 1)) ** 2)
        * 1.0
    )
    if measure is scoring.cosine:
        values = values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1)
        sizes = np.ones(400)
    else:
        values, sizes = (values != 0) * 1.0, np.maximum((values != 0).sum(axis=1), 1.0)
    scores = measure(
        {
            "dot": values[:20] @ values.T,
            "left_size": sizes[:20, None],
            "right_size": sizes,
        }
    )
    top_k_cells = (
        (row, col)
        for row in range(20)
        for col in np.argsort(-scores[row], kind="stable")[:k]
    )
    operands = vectors(values[:20], sizes[:20], threshold), vectors(values, sizes)
    actual = pa.Table.from_batches(
        kernel.search_tile(measure, scoring.ADDITIVE_MEASURES[measure], k, *operands)
    ).to_pydict()
    expected = [
        (*cell, scores[cell])
        for cell in top_k_cells
        if scores[cell] > 0 and scores[cell] >= threshold
    ]
    assert list(zip(actual["row"], actual["col"], actual["score"])) == expected


def generate_unit_vectors(
    seed: int, n_users: int, density: np.ndarray | float, n_movies: int = 200
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(n_users, n_movies)) * (
        rng.random((n_users, n_movies)) < density
    )
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)


def verify_search_and_measure_cost(
    values: np.ndarray, n_rows: int, k: int, min_common: int = 1
) -> float:
    """Check a tile search against the dense product and return its cost relative to that product's multiplications."""
    rated = (values != 0) * 1.0
    sizes = np.ones(len(values))
    options = {
        "include_self": False,
        "positive_only": True,
        "min_common": (min_common,),
    }
    score_fn = partial(scoring.neighbour_score, scoring.cosine, **options)
    overlaps = rated[:n_rows] @ rated.T
    cells = {
        "row": np.arange(n_rows)[:, None],
        "col": np.arange(len(values)),
        "n_terms": overlaps,
    }
    scores = np.nan_to_num(score_fn(cells | {"dot": values[:n_rows] @ values.T}))
    top_k_cells = (
        (row, col)
        for row in range(n_rows)
        for col in np.argsort(-scores[row], kind="stable")[:k]
    )
    operands = vectors(values[:n_rows], sizes[:n_rows]), vectors(values, sizes)
    actual = pa.Table.from_batches(
        kernel.search_tile(
            score_fn, scoring.ADDITIVE_MEASURES[scoring.cosine], k, *operands
        )
    ).to_pydict()
    expected = [
        (*cell, scores[cell], overlaps[cell])
        for cell in top_k_cells
        if scores[cell] > 0
    ]
    assert (
        list(zip(actual["row"], actual["col"], actual["score"], actual["n_terms"]))
        == expected
    )
    return sum(actual["work"]) / overlaps.sum()


@pytest.mark.parametrize(("k", "min_common"), [(1, 1), (5, 1), (5, 3), (300, 1)])
def test_search_is_exact_for_light_and_heavy_users_in_small_batches(
    monkeypatch, k, min_common
):
    monkeypatch.setattr(kernel, "_SQUAD_ENTRIES", 300)
    monkeypatch.setattr(kernel, "_SCORED_AT_ONCE", 5000)
    activity = np.random.default_rng(1).random((2000, 1)) ** 6
    verify_search_and_measure_cost(
        generate_unit_vectors(0, 2000, activity), 200, k, min_common
    )


def test_high_overlap_search_has_low_overhead_versus_full_product():
    assert (
        verify_search_and_measure_cost(generate_unit_vectors(0, 3000, 0.5), 50, 10)
        < 1.1
    )


def test_ties_at_threshold_are_broken_by_id():
    verify_search_and_measure_cost(
        np.tile(generate_unit_vectors(0, 40, 0.3, 12), (50, 1)), 40, 70
    )


@pytest.mark.parametrize("bar", [0.05, 0.3, 0.9])
def test_upper_bound_of_pruned_entries_stays_within_slack(bar):
    # Equal weights give every step of a posting list the same priority, though only the last one lowers its bound.
    values = np.sign(generate_unit_vectors(0, 2000, 0.2, 20)) / 4
    sizes = np.ones(2000)
    operands = vectors(values[:100], sizes[:100], bar), vectors(values, sizes)
    tile = kernel.Tile(
        *operands, scoring.cosine, scoring.ADDITIVE_MEASURES[scoring.cosine], 3
    )
    batch = kernel.RowBatch(tile, slice(0, 100))
    _, bounds = batch._plan(tile.list_lengths[batch.list_no])
    assert (
        tile.slack * bar - 1 / 16
        < np.bincount(batch.row, bounds).max()
        < tile.slack * bar
    )


def test_sharded_search_is_exact_with_a_heavy_user(
    spark, set_limits, walking, multiplications
):
    ratings = generate_long_tail_ratings(900, 120, 10) + [
        (0, movie, 1.0 + movie % 5) for movie in range(300)
    ]
    set_limits(block_entries=2000, small_table_bytes=0, hot_key_rows=100)
    check = partial(
        assert_neighbours, build_rating_matrix(spark, ratings), DenseModel(ratings)
    )
    run_in_parallel(
        spark,
        lambda: check("cosine", Neighbourhood(7, include_self=True)),
        lambda: check("cosine", Neighbourhood(3, min_common=(2,))),
        lambda: check("jaccard", Neighbourhood(5)),
    )
    assert sum(used_traversal for _, used_traversal in multiplications) == 3


def test_negatively_correlated_user_still_gets_negative_neighbours(spark, walking):
    majority_ratings = [
        (user, movie, rating)
        for user in range(1, 80)
        for movie, rating in ((0, 5.0), (user, 1.0 + user % 4))
    ]
    ratings = [*majority_ratings, (99, 0, 1.0), (99, 99, 5.0)]
    assert_neighbours(
        build_rating_matrix(spark, ratings),
        DenseModel(ratings),
        "cosine",
        Neighbourhood(4),
    )


def test_search_cost_grows_sublinearly_with_pair_count(spark, walking, multiplications):
    search_costs, full_costs = [], []
    for n_users in (2000, 4000):
        ratings = generate_long_tail_ratings(n_users, 40, 6)
        matrix = build_rating_matrix(spark, ratings)
        multiplications.clear()
        assert_neighbours(
            matrix, DenseModel(ratings), "cosine", Neighbourhood(3, include_self=True)
        )
        search_costs.append(sum(cost for cost, _ in multiplications))
        full_costs.append(cosine_similarity(matrix).product.load.work)
    assert (
        search_costs[1] / full_costs[1] < 0.95 * search_costs[0] / full_costs[0] < 0.5
    )


def test_predictions_and_sweeps_search_only_for_test_set_users(
    spark, walking, multiplications
):
    ratings = generate_long_tail_ratings(1500, 100, 10)
    k_values = [2, 10, 40]
    test = [
        (user, movie, 3.0)
        for user in [*range(1, 100), 9999]
        for movie in (0, 1, 50, 9999)
    ]
    matrix = build_rating_matrix(spark, ratings)
    dense = DenseModel(ratings)

    def predict_dense(k: int, include_self: bool) -> np.ndarray:
        weights = dense.nearest(dense.cosine(), k, include_self)
        return np.array(
            [dense.predict(weights, user, movie) for user, movie, _ in test]
        )

    predictions_df, sweep_df = run_in_parallel(
        spark,
        lambda: predict(
            matrix,
            create_ratings_df(spark, test),
            cosine_similarity(matrix),
            Neighbourhood(10),
        ),
        lambda: sweep_k(
            matrix, create_ratings_df(spark, test), k_values, include_self=True
        ),
    )
    assert_rows_equal(
        predictions_df.drop("baseline", "n_support"),
        [(*row, p) for row, p in zip(test, predict_dense(10, False))],
    )
    assert_rows_equal(
        sweep_df.select("k", "mae"),
        [(k, np.abs(predict_dense(k, True) - 3).mean()) for k in k_values],
    )
    assert (
        sum(cost for cost, _ in multiplications)
        < cosine_similarity(matrix).product.load.work / 5
    )
