"""Check fitted models against closed-form solutions or holdout ratings."""

import numpy as np
import pytest

from tastemate.learning.factor_search import recommend_by_factors
from tastemate.learning.factors import FactorModel
from tastemate.learning.likes import LikeModel
from tastemate.learning.weights import fit_neighbour_weights
from tastemate.plans import learned
from tastemate.plans.inputs import load_matrix_and_holdout
from tastemate.session import run_in_parallel
from tastemate.sources.tables import read_table
from tests.compare import assert_rows_equal, assert_tables_equal, get_latest_ratings
from tests.dense import DenseModel, top_n_per_group
from tests.samples import (
    create_ratings_df,
    build_rating_matrix,
    generate_random_ratings,
)

HOT_KEY_SETTINGS = {"small_table_bytes": 0, "hot_key_rows": 12}


@pytest.fixture(scope="module")
def awkward(awkward_dir):
    return DenseModel(get_latest_ratings(awkward_dir)), get_latest_ratings(
        awkward_dir, "holdout_ratings"
    )


@pytest.mark.parametrize("limits", [{}, HOT_KEY_SETTINGS], ids=["plain", "hot keys"])
def test_bias_baseline_matches_ridge_solution(
    spark, set_limits, awkward_dir, awkward, limits
):
    dense, test_ratings = awkward
    user_idx, movie_idx = np.nonzero(dense.rated)
    design = np.hstack(
        [np.eye(len(dense.users))[user_idx], np.eye(len(dense.movies))[movie_idx]]
    )
    gram = design.T @ design + 5 * np.eye(design.shape[1])
    solution = np.linalg.solve(
        gram, design.T @ (dense.stars[dense.rated] - dense.global_mean)
    )
    user_bias = dict(zip(dense.users, solution, strict=False))
    movie_bias = dict(zip(dense.movies, solution[len(dense.users) :], strict=True))
    expected = [
        (
            u,
            i,
            r,
            np.clip(
                dense.global_mean + user_bias.get(u, 0) + movie_bias.get(i, 0), 1, 5
            ),
        )
        for u, i, r in test_ratings
    ]
    set_limits(**limits)
    assert_rows_equal(
        learned.bias_baseline(spark, awkward_dir), expected, tolerance=1e-7
    )


def test_blend_matches_ridge_solution(spark, awkward_dir, awkward, tmp_path):
    dense, test_ratings = awkward
    n_users = len(dense.users)
    weight_matrices = [
        np.zeros((n_users, n_users)),
        np.ones((n_users, n_users)),
        dense.cosine(),
        dense.nearest(dense.jaccard(), n_users),
        dense.nearest(dense.cosine(), 30),
    ]
    features = np.array(
        [
            [1, *(dense.predict(weights, u, i) for weights in weight_matrices)]
            for u, i, _ in test_ratings
        ]
    )
    is_train = np.array([(u + i) % 2 == 0 for u, i, _ in test_ratings])
    labels = np.array([r for _, _, r in test_ratings])
    weights = np.linalg.solve(
        features[is_train].T @ features[is_train] + np.eye(6),
        features[is_train].T @ labels[is_train],
    )
    blended = np.clip(features @ weights, 1, 5)
    predictions_df = learned.blend_predictors(
        spark, awkward_dir, model_dir=str(tmp_path / "blend")
    )
    assert_rows_equal(
        predictions_df,
        [(*test_ratings[idx], blended[idx]) for idx in np.flatnonzero(~is_train)],
    )
    saved_weights = [
        row.weight for row in spark.read.parquet(str(tmp_path / "blend")).collect()
    ]
    assert sorted(saved_weights) == pytest.approx(sorted(weights))


@pytest.mark.parametrize(
    "limits", [{}, {"hot_key_rows": 5}], ids=["whole users", "split users"]
)
def test_neighbour_weights_match_per_user_ridge_solution(
    spark, set_limits, awkward_dir, awkward, limits
):
    dense, _ = awkward
    expected = []
    for u, similarities in enumerate(dense.nearest(dense.cosine(), 30)):
        neighbours = np.flatnonzero(similarities > 0)
        design = dense.deviations[neighbours][:, dense.rated[u]]
        weights = np.linalg.solve(
            design @ design.T + np.eye(len(neighbours)),
            design @ dense.deviations[u, dense.rated[u]],
        )
        expected += [
            (dense.users[u], dense.users[v], similarities[v], w)
            for v, w in zip(neighbours, weights, strict=True)
        ]
    set_limits(**limits)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        assert_rows_equal(
            learned.learned_neighbour_weights(spark, awkward_dir), expected
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_pruning_popular_movies_preserves_neighbour_weights(spark, set_limits):
    popular_ratings = [
        (user, -i, 1.0 + user * (i + 2) % 13 % 5)
        for user in range(1, 401)
        for i in range(4)
    ]
    matrix = build_rating_matrix(
        spark, generate_random_ratings(0, 400, 300, 3) + popular_ratings
    )
    unpruned_weights = fit_neighbour_weights(matrix).toArrow()
    set_limits(pruning_products=0)
    assert_tables_equal(fit_neighbour_weights(matrix), unpruned_weights)


def test_factor_model_outperforms_user_mean_and_can_be_reloaded(
    spark, medium_dir, tmp_path
):
    dense = DenseModel(get_latest_ratings(medium_dir))
    predictions_df = learned.factor_model_predictions(
        spark, medium_dir, model_dir=str(tmp_path)
    )
    rows = predictions_df.toPandas()
    user_means = rows.user_id.map(
        dict(zip(dense.users, dense.means, strict=True))
    ).fillna(dense.global_mean)
    is_known = rows.user_id.isin(dense.users) & rows.movie_id.isin(dense.movies)
    assert rows.is_known.equals(is_known) and rows.prediction.between(1, 5).all()
    assert np.allclose(rows.prediction[~is_known], user_means[~is_known])
    assert (rows.prediction - rows.rating)[is_known].abs().mean() <= 0.95 * (
        user_means - rows.rating
    )[is_known].abs().mean()
    test_df = create_ratings_df(
        spark, get_latest_ratings(medium_dir, "holdout_ratings")
    )
    assert_tables_equal(
        FactorModel.load(spark, str(tmp_path)).predict(test_df), predictions_df
    )


def test_factors_solve_normal_equations_regardless_of_partitioning_and_hot_keys(
    spark, awkward_dir, awkward, tmp_path
):
    dense, _ = awkward
    hot_key_session = spark.newSession()
    for setting, value in {
        "sql.shuffle.partitions": 5,
        **{f"tastemate.{k}": v for k, v in HOT_KEY_SETTINGS.items()},
    }.items():
        hot_key_session.conf.set(f"spark.{setting}", value)
    default_df, hot_key_df = run_in_parallel(
        spark,
        lambda: learned.factor_model_predictions(spark, awkward_dir, tolerance=0.01),
        lambda: learned.factor_model_predictions(
            hot_key_session, awkward_dir, tolerance=0.01, model_dir=str(tmp_path)
        ),
    )
    assert_tables_equal(hot_key_df, default_df)

    model = FactorModel.load(spark, str(tmp_path))
    hot_user_idx = dense.user_no[1]
    movies = (
        model.movies.toPandas()
        .set_index("movie_id")
        .loc[dense.movies][dense.rated[hot_user_idx]]
    )
    design = np.column_stack([np.ones(len(movies)), np.stack(movies.movie_factors)])
    targets = (
        dense.stars[hot_user_idx, dense.rated[hot_user_idx]]
        - dense.global_mean
        - movies.movie_offset
    )
    penalties = np.diag([3, *[2 + 0.1 * len(movies)] * 4])
    saved_user = model.users.where("user_id = 1").first()
    assert len(movies) > HOT_KEY_SETTINGS["hot_key_rows"]
    solution = np.linalg.solve(design.T @ design + penalties, design.T @ targets)
    assert [saved_user.user_offset, *saved_user.user_factors] == pytest.approx(solution)


def test_factor_recommendations_match_brute_force(
    spark, set_limits, awkward_dir, awkward, tmp_path
):
    dense, _ = awkward
    set_limits(**HOT_KEY_SETTINGS)
    recommendations_df = learned.factor_model_recommendations(
        spark, awkward_dir, model_dir=str(tmp_path)
    )
    model = FactorModel.load(spark, str(tmp_path))
    catalogue_df = read_table(spark, awkward_dir, "movies")
    users = model.users.collect()
    movies = model.movies.join(catalogue_df, "movie_id").collect()
    scores = [
        (
            u.user_id,
            m.movie_id,
            u.user_offset + m.movie_offset + np.dot(u.user_factors, m.movie_factors),
        )
        for u in users
        for m in movies
        if not dense.rated[dense.user_no[u.user_id], dense.movie_no[m.movie_id]]
    ]
    top_scores = top_n_per_group(scores, lambda score: (-score[2], score[1]), 5)
    expected = [
        (*row[:3], np.clip(model.global_mean + row[3], 1, 5)) for row in top_scores
    ]
    assert len(users) == len(dense.users)
    assert_rows_equal(recommendations_df.drop("title"), expected)
    ratings_df = create_ratings_df(spark, get_latest_ratings(awkward_dir))
    assert_rows_equal(
        recommend_by_factors(model, ratings_df, catalogue_df, block_movies=3), expected
    )


def test_like_model_outperforms_base_rate_and_can_be_reloaded(
    spark, medium_dir, tmp_path
):
    base_rate = np.mean(
        [rating >= 4 for _, _, rating in get_latest_ratings(medium_dir)]
    )
    predictions_df = learned.like_probability(
        spark, medium_dir, model_dir=str(tmp_path)
    )
    rows = predictions_df.toPandas()
    assert rows.probability.between(0, 1).all()
    assert ((rows.probability - rows.is_high) ** 2).mean() <= 0.95 * (
        (base_rate - rows.is_high) ** 2
    ).mean()
    reloaded_predictions_df = LikeModel.load(spark, str(tmp_path)).predict(
        load_matrix_and_holdout(spark, medium_dir)[1]
    )
    assert_tables_equal(
        reloaded_predictions_df.drop("rating"), predictions_df.drop("is_high")
    )


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], 0.5), ([(1, 1, 5.0), (2, 1, 4.0)], 1), ([(1, 1, 2.0)], 0)],
)
def test_like_probability_with_single_class_or_empty_training_data(
    spark, tmp_path, ratings, expected
):
    model = LikeModel.fit(create_ratings_df(spark, ratings), str(tmp_path))
    test_ratings = [(1, 1, 3.0), (2**62, -4, 5.0)]
    assert_rows_equal(
        model.predict(create_ratings_df(spark, test_ratings)),
        [(*row, expected) for row in test_ratings],
        tolerance=0.001,
    )


def test_empty_tables_return_empty_results(spark, empty_dir):
    queries = [
        learned.blend_predictors,
        learned.bias_baseline,
        learned.factor_model_predictions,
        learned.factor_model_recommendations,
        learned.like_probability,
        learned.learned_neighbour_weights,
    ]
    assert not any(
        run_in_parallel(
            spark,
            *(
                lambda query=query: query(spark, empty_dir).collect()
                for query in queries
            ),
        )
    )
