"""Test that aggregates over the raters of popular movies match brute force without enumerating all user pairs."""

import random

import numpy as np
import pytest

from tastemate.operators import pruning
from tastemate.operators.neighbours import compute_votes_with_pair_stats
from tastemate.operators.predict import (
    ALL_OTHER_RATERS,
    ALL_RATERS,
    predict,
    with_baseline,
    with_predictions,
)
from tastemate.operators.similarity import cosine_similarity, jaccard_similarity
from tastemate.operators.statistics import compute_control_totals, describe_overlaps
from tastemate.session import run_in_parallel
from tests.compare import assert_rows_equal
from tests.dense import DenseModel
from tests.samples import create_ratings_df, build_rating_matrix


def generate_ratings_with_popular_movies(
    n_users: int, n_popular: int, rater_fraction: float, sample_rating
) -> list[tuple]:
    """Generate ratings where movies 0, -1, ... are each rated by about ``rater_fraction`` of the users.

    Every user also rates a few long-tail movies.
    """
    rng = random.Random(n_popular)
    popular_pairs = [
        (user, -i)
        for user in range(1, n_users + 1)
        for i in range(n_popular)
        if rng.random() < rater_fraction
    ]
    long_tail_pairs = {
        (user, rng.randint(1, n_users))
        for user in range(1, n_users + 1)
        for _ in range(1 + user % 4)
    }
    return [
        (*pair, float(sample_rating(rng)))
        for pair in [*popular_pairs, *sorted(long_tail_pairs)]
    ]


def any_stars(dice: random.Random) -> float:
    """Sample a continuous rating so that normalized weights differ between users."""
    return dice.uniform(1, 5)


def whole_stars(dice: random.Random) -> float:
    return dice.randint(1, 5)


def assert_predictions_match(
    predictions_df, dense: DenseModel, weights: np.ndarray, test_ratings: list[tuple]
) -> None:
    expected = [
        (user, movie, dense.predict(weights, user, movie))
        for user, movie, _ in test_ratings
    ]
    assert_rows_equal(
        predictions_df.select("user_id", "movie_id", "prediction"), expected
    )


def assert_overlap_stats_match(stats_df, dense: DenseModel) -> None:
    pairs = np.triu_indices(len(dense.users))
    overlaps = dense.overlap()[pairs].astype(int)
    n_positive = (dense.cosine()[pairs] > 0).sum()
    expected = (
        (overlaps > 0).sum(),
        overlaps.min(),
        overlaps.max(),
        overlaps.mean(),
        overlaps.std(ddof=1),
        16 * n_positive,
    )
    assert_rows_equal(stats_df, [expected])


def test_popular_movie_votes_have_linear_cost_with_distinct_weights(
    spark, set_limits, multiplications
):
    ratings = generate_ratings_with_popular_movies(2000, 1, 0.9, any_stars)
    test_ratings = [rating for rating in ratings if rating[1] == 0]
    set_limits(pruning_products=0)
    matrix = build_rating_matrix(spark, ratings)
    dense = DenseModel(ratings)
    predictions_df = predict(
        matrix,
        create_ratings_df(spark, test_ratings),
        cosine_similarity(matrix),
        ALL_RATERS,
    )
    assert_predictions_match(predictions_df, dense, dense.cosine(), test_ratings)
    assert sum(cost for cost, _ in multiplications) < 10 * len(ratings)


def test_jaccard_votes_on_five_popular_movies_are_aggregated_by_mask(
    spark, set_limits, multiplications
):
    ratings = generate_ratings_with_popular_movies(1500, 5, 0.9, whole_stars)
    test_ratings = ratings[::7]
    set_limits(pruning_products=0)
    matrix = build_rating_matrix(spark, ratings)
    dense = DenseModel(ratings)
    jaccard = jaccard_similarity(matrix)
    predictions_df = predict(
        matrix, create_ratings_df(spark, test_ratings), jaccard, ALL_OTHER_RATERS
    )
    assert_predictions_match(
        predictions_df,
        dense,
        dense.nearest(dense.jaccard(), len(dense.users)),
        test_ratings,
    )
    assert sum(cost for cost, _ in multiplications) < jaccard.overlaps.load.work / 10


def test_statistics_avoid_enumerating_rater_pairs_of_popular_movie(
    spark, set_limits, multiplications
):
    # These users' weights on the popular movie are so small that some of their cosine similarities round to 0.
    low_weight_ratings = [
        (-i, *movie_rating)
        for i in range(1, 9)
        for movie_rating in ((0, 3 + i * 1e-9), (-i, 5.0), (-i - 9, 1.0))
    ]
    ratings = (
        generate_ratings_with_popular_movies(1500, 1, 0.9, any_stars)
        + low_weight_ratings
    )
    set_limits(pruning_products=0)
    matrix = build_rating_matrix(spark, ratings)
    dense = DenseModel(ratings)
    scores = dense.cosine()[np.triu_indices(len(dense.users))]
    expected_totals = (
        dense.deviations.sum(),
        scores.sum(),
        np.abs(scores).sum(),
        (scores > 0).sum(),
        (scores < 0).sum(),
    )
    run_in_parallel(
        spark,
        lambda: assert_rows_equal(
            compute_control_totals(matrix), [expected_totals], tolerance=1e-5
        ),
        lambda: assert_overlap_stats_match(describe_overlaps(matrix), dense),
    )
    assert (
        sum(cost for cost, _ in multiplications)
        < cosine_similarity(matrix).overlaps.load.work / 10
    )


@pytest.mark.parametrize(
    ("share", "limits"),
    [(1.0, {}), (0.4, {"block_entries": 1000})],
    ids=["whole", "in tiles"],
)
def test_prunes_votes_and_pair_stats_for_five_popular_movies(
    spark, set_limits, multiplications, monkeypatch, share, limits
):
    ratings = generate_ratings_with_popular_movies(400, 5, share, whole_stars)
    test_ratings = ratings[::5]
    set_limits(pruning_products=0, **limits)
    monkeypatch.setattr(pruning, "_CROWD", 100)
    matrix = build_rating_matrix(spark, ratings)
    dense = DenseModel(ratings)
    votes, pair_stats = compute_votes_with_pair_stats(
        cosine_similarity(matrix), ALL_RATERS, create_ratings_df(spark, test_ratings)
    )
    assert_predictions_match(
        with_predictions(
            with_baseline(create_ratings_df(spark, test_ratings), matrix), votes
        ),
        dense,
        dense.cosine(),
        test_ratings,
    )
    assert_overlap_stats_match(describe_overlaps(matrix, pair_stats), dense)
    assert sum(cost for cost, was_pruned in multiplications if not was_pruned) < len(
        ratings
    )
