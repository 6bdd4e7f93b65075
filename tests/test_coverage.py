"""Test that the starter sheet matches greedy maximum coverage, using far fewer passes than selected movies.

All ratings are synthetic.
"""

from collections import defaultdict
from statistics import fmean

import pytest

from tastemate.operators import coverage
from tastemate.operators.coverage import select_max_coverage_movies
from tastemate.sources.tables import SCHEMAS, create_literal_table
from tests.compare import assert_rows_equal
from tests.samples import build_rating_matrix, generate_random_ratings


def reference_rating_sheet(
    ratings: list[tuple], titles: dict[int, str | None], max_movies: int
) -> list[tuple]:
    ratings_by_user = defaultdict(list)
    users_by_movie = {movie: set() for movie in titles}
    for user, _, rating in ratings:
        ratings_by_user[user].append(rating)
    for user, movie, rating in ratings:
        if movie in titles and abs(rating - fmean(ratings_by_user[user])) > 0.00001:
            users_by_movie[movie].add(user)
    rows, covered_users = [], set()
    for rank in range(1, max_movies + 1):
        best_movie = min(
            users_by_movie,
            key=lambda movie: (-len(users_by_movie[movie] - covered_users), movie),
        )
        if newly_covered := users_by_movie[best_movie] - covered_users:
            covered_users |= newly_covered
            rows.append(
                (
                    rank,
                    best_movie,
                    titles[best_movie],
                    len(newly_covered),
                    len(covered_users),
                    len(covered_users) / len(ratings_by_user),
                )
            )
    return rows


def assert_sheet_matches_reference(
    spark, ratings: list[tuple], titles: dict[int, str | None], max_movies: int
) -> list[tuple]:
    expected = reference_rating_sheet(ratings, titles, max_movies)
    movies_df = create_literal_table(spark, titles.items(), SCHEMAS["movies"])
    assert_rows_equal(
        select_max_coverage_movies(
            build_rating_matrix(spark, ratings), movies_df, max_movies
        ),
        expected,
    )
    return expected


@pytest.mark.parametrize("n_leaders", [1, 3])
def test_breaks_ties_with_movies_outside_top_candidates(
    spark, monkeypatch, set_limits, n_leaders
):
    monkeypatch.setattr(coverage, "N_LEADERS", n_leaders)
    set_limits(small_table_bytes=0, hot_key_rows=6)
    ratings = generate_random_ratings(n_leaders, 25, 14, 4) + [
        (0, movie, 1.0 + movie % 5) for movie in range(1, 15)
    ]
    titles = {movie: None if movie % 3 else f"Movie {movie}" for movie in range(3, 20)}
    assert 3 < len(assert_sheet_matches_reference(spark, ratings, titles, 50)) < 12


def test_selects_multiple_movies_per_pass(spark, monkeypatch):
    rows_per_pass = []
    original_highest_gains = coverage._highest_gains
    monkeypatch.setattr(
        coverage,
        "_highest_gains",
        lambda df: rows_per_pass.append(df.count()) or original_highest_gains(df),
    )
    assert (
        len(
            assert_sheet_matches_reference(
                spark,
                generate_random_ratings(0, 4000, 3000, 6),
                dict.fromkeys(range(3000), ""),
                50,
            )
        )
        == 50
    )
    assert len(rows_per_pass) <= 6
    assert rows_per_pass == sorted(set(rows_per_pass), reverse=True)


def test_zero_variance_users_are_not_covered(spark):
    assert (
        assert_sheet_matches_reference(
            spark,
            [(1, 1, 3.3), (1, 2, 3.3), (1, 3, 3.3), (2, 1, 5.0)],
            {1: "One", 2: "Two"},
            50,
        )
        == []
    )
