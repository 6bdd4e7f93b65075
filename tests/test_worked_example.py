"""Tests on a model small enough to verify by hand. User 4 always rates 3; user 6 and movie 19 are unknown."""

import pytest

from tastemate.constants import BASELINE_MAE
from tastemate.operators.evaluate import sweep_k, with_capacity
from tastemate.operators.likes import summarize_likes, mark_likes
from tastemate.operators.neighbours import Neighbourhood
from tastemate.operators.predict import ALL_OTHER_RATERS, ALL_RATERS, predict
from tastemate.operators.similarity import (
    compute_cosine_pairs,
    cosine_similarity,
    compute_jaccard_pairs,
    jaccard_similarity,
    similarity_of,
)
from tastemate.operators.statistics import describe_overlaps
from tastemate.sources.tables import create_literal_table
from tests.compare import assert_rows_equal
from tests.samples import create_ratings_df, build_rating_matrix

TOLERANCE = 1e-6

RATINGS_BY_USER = {
    1: {10: 5, 11: 3, 12: 4, 13: 1},
    2: {10: 4, 11: 2, 12: 5, 14: 1},
    3: {10: 1, 11: 5, 13: 4, 14: 2},
    4: {12: 3, 14: 3},
    5: {11: 2, 12: 4, 13: 3, 14: 5},
}
TEST_RATINGS = [
    (1, 14, 2),
    (2, 13, 3),
    (3, 12, 2),
    (5, 10, 4),
    (4, 10, 5),
    (6, 10, 3),
    (1, 19, 4),
]


@pytest.fixture(scope="module")
def matrix(spark):
    return build_rating_matrix(
        spark,
        [
            (user, movie, rating)
            for user, user_ratings in RATINGS_BY_USER.items()
            for movie, rating in user_ratings.items()
        ],
    )


def test_means_and_norms(matrix):
    expected = [
        (1, 4, 3.25, 1.481897),
        (2, 4, 3, 1.581139),
        (3, 4, 3, 1.581139),
        (4, 2, 3, 0),
        (5, 4, 3.5, 1.229273),
    ]
    assert_rows_equal(matrix.users, expected, TOLERANCE)
    assert matrix.global_mean == pytest.approx(3.166667)


def test_likes(matrix):
    assert_rows_equal(summarize_likes(matrix), [(18, 0.333333, 7)], TOLERANCE)
    likes_df = mark_likes(matrix).filter("is_liked").select("user_id", "movie_id")
    assert_rows_equal(
        likes_df, [(1, 10), (1, 12), (2, 10), (2, 12), (3, 11), (3, 13), (5, 14)]
    )


def test_similarities(matrix):
    nonzero_pairs = [
        (1, 2, 0.420013),
        (1, 3, -0.687602),
        (1, 5, 0.224809),
        (2, 3, -0.2),
        (2, 5, -0.188648),
        (3, 5, -0.617395),
    ]
    constant_user_pairs = [(1, 4, 0, 1), (3, 4, 0, 1), (2, 4, 0, 2), (4, 5, 0, 2)]
    assert_rows_equal(
        compute_cosine_pairs(matrix),
        [(*pair, 3) for pair in nonzero_pairs] + constant_user_pairs,
        TOLERANCE,
    )
    assert_rows_equal(compute_jaccard_pairs(matrix), [(1, 2, 2, 2, 1)])
    assert describe_overlaps(matrix).first().similarity_bytes == 96


def test_similarity_lookup_is_symmetric_and_defaults_to_zero(spark, matrix):
    expected = [(1, 3, -0.687602), (3, 1, -0.687602), (2, 2, 1), (4, 4, 0), (1, 6, 0)]
    pairs_df = create_literal_table(
        spark, [pair[:2] for pair in expected], "user_a bigint, user_b bigint"
    )
    assert_rows_equal(
        similarity_of(cosine_similarity(matrix), pairs_df), expected, TOLERANCE
    )


@pytest.mark.parametrize(
    ("similarity", "rule", "expected"),
    [
        (cosine_similarity, ALL_RATERS, [3.445166, 1.807206, 2.069121, 4.588244]),
        (jaccard_similarity, ALL_OTHER_RATERS, [1, 1, 3, 3.5]),
        (cosine_similarity, Neighbourhood(2, include_self=True), [1, 1, 3, 5]),
        (cosine_similarity, Neighbourhood(3, include_self=True), [2.568865, 1, 1, 5]),
        (cosine_similarity, Neighbourhood(2), [2.568865, 1, 3, 5]),
    ],
)
def test_predictions(spark, matrix, similarity, rule, expected):
    fallbacks = [3, 3.166667, 3.25]
    predictions_df = predict(
        matrix, create_ratings_df(spark, TEST_RATINGS), similarity(matrix), rule
    )
    expected_rows = [
        (user, movie, value)
        for (user, movie, _), value in zip(
            TEST_RATINGS, expected + fallbacks, strict=True
        )
    ]
    assert_rows_equal(
        predictions_df.select("user_id", "movie_id", "prediction"),
        expected_rows,
        TOLERANCE,
    )


def test_full_neighbourhood_matches_all_raters_mae(spark, matrix):
    errors_df = sweep_k(
        matrix, create_ratings_df(spark, TEST_RATINGS), [2, 3, 5], include_self=True
    )
    assert_rows_equal(
        errors_df.select("k", "mae"),
        [(2, 1.130952), (3, 1.069362), (5, 0.887428)],
        TOLERANCE,
    )


def test_capacity_is_reported_for_smallest_k_that_beats_baseline(spark):
    errors_df = create_literal_table(
        spark,
        [(10, 0.84), (50, 0.7669), (100, 0.7562), (2000, 0.74)],
        "k int, mae double",
    )
    expected = [
        (10, 150880, None, None),
        (50, 754400, None, None),
        (100, 1508800, -0.0107, 5368709),
        (2000, 14227984, None, None),
    ]
    assert_rows_equal(with_capacity(errors_df, 943, BASELINE_MAE).drop("mae"), expected)


def test_invalid_parameters_raise_value_error(matrix):
    with pytest.raises(ValueError, match="at least one place"):
        Neighbourhood(0)
    with pytest.raises(ValueError, match="quantile"):
        summarize_likes(matrix, quantile=1.0)
