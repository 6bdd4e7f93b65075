"""Every execution strategy for the sparse product matches the dense brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemate.kernels.blocks import places
from tastemate.operators import pruning
from tastemate.operators.neighbours import Neighbourhood, nearest_neighbours
from tastemate.operators.predict import ALL_OTHER_RATERS, ALL_RATERS, predict
from tastemate.operators.similarity import cosine_similarity, jaccard_similarity
from tastemate.session import run_in_parallel
from tastemate.sources.scratch import materialize
from tests.compare import assert_rows_equal
from tests.dense import DenseModel
from tests.samples import (
    create_ratings_df,
    build_rating_matrix,
    generate_random_ratings,
)

NEIGHBOURS_SCHEMA = "user_id bigint, neighbour_id bigint, similarity double"

EXECUTION_STRATEGIES = {
    "one block": {},
    "many blocks and split lists": {"block_entries": 700, "list_entries": 4},
    "large rows by join": {
        "block_entries": 120,
        "list_entries": 7,
        "small_table_bytes": 0,
        "hot_key_rows": 15,
    },
}


def generate_ratings_with_popular_movies(
    seed: int, n_popular: int, per_user: int
) -> list[tuple]:
    """Generate sparse ratings plus popular movies rated by nearly all users."""
    rng = random.Random(seed)
    popular = [
        (user, -i, float(rng.randint(1, 5)))
        for i in range(n_popular)
        for user in range(5, 401)
    ]
    return generate_random_ratings(seed, 400, 300, per_user) + popular


def assert_neighbours(
    matrix, dense: DenseModel, measure: str, rule: Neighbourhood
) -> None:
    similarity = {"cosine": cosine_similarity, "jaccard": jaccard_similarity}[measure](
        matrix
    )
    scores = getattr(dense, measure)() * (
        dense.overlap() >= min(rule.min_common, default=0)
    )
    expected = dense.edges(scores, rule.k or len(dense.users), rule.include_self)
    assert_rows_equal(nearest_neighbours(similarity, rule), expected)


def assert_predictions_match(
    spark, matrix, dense: DenseModel, rule: Neighbourhood
) -> None:
    targets = [
        (user, movie, 3.0)
        for user in [*dense.users, 9999]
        for movie in [*dense.movies[:4], 9999]
    ]
    weights = dense.nearest(
        dense.cosine(), rule.k or len(dense.users), rule.include_self
    )
    predictions = predict(
        matrix, create_ratings_df(spark, targets), cosine_similarity(matrix), rule
    )
    expected = [
        (user, movie, dense.predict(weights, user, movie)) for user, movie, _ in targets
    ]
    assert_rows_equal(predictions.select("user_id", "movie_id", "prediction"), expected)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([-1, -0.5, 0, 0, 0.25, 0.25 + 1e-16, 1]),
            min_size=9,
            max_size=9,
        ),
        min_size=1,
    ),
    st.integers(1, 10),
)
def test_ranks_account_for_implicit_zeros(rows, k):
    scores = np.array(rows, float)
    scores[0, 0] = 1
    row_idx, col_idx = np.nonzero(scores)
    expected = (np.argsort(np.argsort(-scores, kind="stable")) + 1)[row_idx, col_idx]
    assert (
        places(row_idx, scores[row_idx, col_idx], k, 9).tolist()
        == np.where(expected <= k, expected, 0).tolist()
    )


@pytest.mark.parametrize("route", EXECUTION_STRATEGIES)
def test_execution_strategies_match_brute_force(spark, set_limits, route):
    ratings = generate_random_ratings(1, 40, 20, 8) + [
        (0, movie, 1.0 + movie % 5) for movie in range(1, 21)
    ]
    set_limits(**EXECUTION_STRATEGIES[route])
    matrix = build_rating_matrix(spark, ratings)
    dense = DenseModel(ratings)
    run_in_parallel(
        spark,
        lambda: assert_neighbours(matrix, dense, "cosine", Neighbourhood(30)),
        lambda: assert_neighbours(
            matrix, dense, "cosine", Neighbourhood(None, include_self=True)
        ),
        lambda: assert_neighbours(matrix, dense, "jaccard", Neighbourhood(3)),
        lambda: assert_predictions_match(spark, matrix, dense, Neighbourhood(5)),
        lambda: assert_predictions_match(spark, matrix, dense, ALL_RATERS),
    )


@pytest.mark.parametrize("measure", ["cosine", "jaccard"])
@pytest.mark.parametrize(
    "per_user", [1, 5], ids=["masses of equal weights", "varied weights"]
)
def test_popular_movie_does_not_cause_all_pairs_comparison(
    spark, set_limits, multiplications, measure, per_user
):
    ratings = generate_ratings_with_popular_movies(2, 1, per_user)
    set_limits(pruning_products=0)
    matrix = build_rating_matrix(spark, ratings)
    assert_neighbours(matrix, DenseModel(ratings), measure, Neighbourhood(3))
    full_product = {"cosine": cosine_similarity, "jaccard": jaccard_similarity}[
        measure
    ](matrix).product
    assert sum(cost for cost, _ in multiplications) < full_product.load.work / 4


@pytest.mark.parametrize(
    ("n_hits", "limits"),
    [(3, {}), (2, {"block_entries": 200})],
    ids=["in blocks", "partly by join"],
)
def test_pruning_multiple_popular_movies_is_exact(
    spark, set_limits, multiplications, n_hits, limits
):
    ratings = generate_ratings_with_popular_movies(3, n_hits, 4)
    set_limits(pruning_products=0, **limits)
    matrix = build_rating_matrix(spark, ratings)
    dense = DenseModel(ratings)
    run_in_parallel(
        spark,
        lambda: assert_neighbours(
            matrix, dense, "cosine", Neighbourhood(3, include_self=True)
        ),
        lambda: assert_neighbours(
            matrix, dense, "cosine", Neighbourhood(20, min_common=(2,))
        ),
        lambda: assert_neighbours(matrix, dense, "jaccard", Neighbourhood(8)),
        lambda: assert_predictions_match(spark, matrix, dense, Neighbourhood(10)),
        lambda: assert_predictions_match(spark, matrix, dense, ALL_RATERS),
    )
    assert sum(was_pruned for _, was_pruned in multiplications) >= 5


@pytest.mark.parametrize(
    "limits", [{}, {"block_entries": 30}], ids=["in blocks", "partly by join"]
)
def test_predicting_from_all_raters_of_popular_movie_avoids_all_pairs(
    spark, set_limits, multiplications, limits
):
    ratings = generate_ratings_with_popular_movies(9, 1, 5)
    test = ratings[::5]
    train = [rating for i, rating in enumerate(ratings) if i % 5]
    set_limits(pruning_products=0, **limits)
    matrix = build_rating_matrix(spark, train)
    dense = DenseModel(train)
    weights = dense.nearest(dense.jaccard(), len(dense.users))
    predictions = predict(
        matrix,
        create_ratings_df(spark, test),
        jaccard_similarity(matrix),
        ALL_OTHER_RATERS,
    )
    assert_rows_equal(
        predictions.drop("baseline"),
        [(*row, dense.predict(weights, *row[:2])) for row in test],
    )
    assert sum(cost for cost, _ in multiplications) < 10 * len(ratings)


def generate_clustered_popular_ratings(n_users: int, n_popular: int) -> list[tuple]:
    """Generate ratings for user clusters that each agree on a subset of popular movies, plus a few long-tail movies."""
    rng = random.Random(n_popular)
    profiles = [
        {
            -i: rng.randint(1, 5)
            for i in rng.sample(range(n_popular), min(n_popular, 10))
        }
        for _ in range(40)
    ]
    popular = [
        (user, movie, float(rng.randint(1, 5) if rng.random() < 0.1 else rating))
        for user in range(1, n_users + 1)
        for movie, rating in profiles[user % len(profiles)].items()
    ]
    return popular + generate_random_ratings(n_popular, n_users, n_users, 3)


@pytest.mark.parametrize(
    ("n_hits", "measure"), [(5, "cosine"), (5, "jaccard"), (50, "cosine")]
)
def test_many_popular_movies_use_cone_search(
    spark, set_limits, multiplications, n_hits, measure
):
    ratings = generate_clustered_popular_ratings(2500, n_hits)
    set_limits(pruning_products=0)
    matrix = build_rating_matrix(spark, ratings)
    assert_neighbours(matrix, DenseModel(ratings), measure, Neighbourhood(5))
    full_product = {"cosine": cosine_similarity, "jaccard": jaccard_similarity}[
        measure
    ](matrix).product
    assert sum(cost for cost, _ in multiplications) < full_product.load.work / 10


@pytest.mark.parametrize(
    ("n_hits", "limits"),
    [(1, {}), (2, {"block_entries": 60})],
    ids=["in blocks", "by join"],
)
def test_popular_movie_in_train_and_test_uses_equivalence_classes(
    spark, set_limits, multiplications, n_hits, limits
):
    ratings = [
        *generate_ratings_with_popular_movies(9, n_hits, 2),
        (900, 0, 5.0),
        (900, -1, 1.0),
        (901, 0, 3.0),
    ]
    test = [rating for rating in ratings if rating[1] <= 0]
    set_limits(pruning_products=0, **limits)
    matrix = build_rating_matrix(spark, ratings)
    dense = DenseModel(ratings)

    def check_predictions(similarity, scores: np.ndarray, rule: Neighbourhood) -> None:
        weights = dense.nearest(scores, len(dense.users), rule.include_self)
        predictions = predict(matrix, create_ratings_df(spark, test), similarity, rule)
        assert_rows_equal(
            predictions.drop("baseline"),
            [(*row, dense.predict(weights, *row[:2])) for row in test],
        )

    run_in_parallel(
        spark,
        lambda: check_predictions(
            cosine_similarity(matrix), dense.cosine(), ALL_RATERS
        ),
        lambda: check_predictions(
            jaccard_similarity(matrix), dense.jaccard(), ALL_OTHER_RATERS
        ),
    )
    all_pairs_cost = 2 * 2 * n_hits * 400**2
    assert sum(cost for cost, _ in multiplications) < all_pairs_cost / (
        20 if n_hits == 1 else 4
    )


def test_pruning_placeholder_with_same_id_as_row_still_triggers_recheck(
    spark, set_limits
):
    fans = [
        (user, movie, rating)
        for user in range(10, 90)
        for movie, rating in ((0, 5.0), (user, 1.0))
    ]
    outliers = [
        (user, movie, rating)
        for user in range(1, 8)
        for movie, rating in ((0, 1.0), (user, 5.0), (-user, 4.0))
    ]
    set_limits(pruning_products=0)
    assert_neighbours(
        build_rating_matrix(spark, fans + outliers),
        DenseModel(fans + outliers),
        "cosine",
        Neighbourhood(1),
    )


def test_pruning_finds_negative_neighbours_of_single_outlier(
    spark, set_limits, multiplications
):
    fans = [
        (user, movie, rating)
        for user in range(1, 80)
        for movie, rating in ((0, 5.0), (user, 1.0 + user % 4))
    ]
    ratings = [*fans, (99, 0, 1.0), (99, 99, 5.0)]
    set_limits(pruning_products=0)
    assert_neighbours(
        build_rating_matrix(spark, ratings),
        DenseModel(ratings),
        "cosine",
        Neighbourhood(4),
    )
    assert [was_pruned for _, was_pruned in multiplications] == [True, False]


def test_identical_users_do_not_cause_all_pairs_comparison(
    spark, set_limits, multiplications, monkeypatch
):
    profile = {movie: 1.0 + movie % 5 for movie in range(1, 9)}
    duplicates = [
        (user, movie, rating)
        for user in range(100, 500)
        for movie, rating in profile.items()
    ]
    outlier = [(999, movie, 6 - rating) for movie, rating in profile.items()]
    ratings = [
        *duplicates,
        *outlier,
        (1, 4, 5.0),
        (1, 5, 2.0),
        (2, 4, 1.0),
        (2, 9, 2.0),
    ]
    set_limits(pruning_products=0)
    monkeypatch.setattr(pruning, "_CROWD", 100)
    matrix = build_rating_matrix(spark, ratings)
    dense = DenseModel(ratings)
    run_in_parallel(
        spark,
        lambda: assert_neighbours(matrix, dense, "cosine", Neighbourhood(6)),
        lambda: assert_neighbours(matrix, dense, "jaccard", Neighbourhood(3)),
        lambda: assert_predictions_match(
            spark, matrix, dense, Neighbourhood(5, include_self=True)
        ),
    )
    assert (
        sum(cost for cost, _ in multiplications)
        < cosine_similarity(matrix).product.load.work / 10
    )


def test_unskewed_workload_is_not_pruned(spark, set_limits):
    set_limits(pruning_products=0)
    product = cosine_similarity(
        build_rating_matrix(spark, generate_random_ratings(4, 100, 20, 8))
    ).product
    assert pruning.find_dominant_keys(product, n_keys=3, min_length=1) == []
