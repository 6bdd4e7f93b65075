"""Test that estimates and approximate similarity searches match brute force within their stated error bounds."""

import random

import numpy as np
import pytest

from tastemate.operators import estimates as estimators
from tastemate.operators import shortlists
from tastemate.operators.evaluate import sweep_k
from tastemate.plans import estimates
from tastemate.plans.inputs import load_matrix_and_holdout
from tests.compare import assert_rows_equal, assert_tables_equal, get_latest_ratings
from tests.dense import DenseModel
from tests.samples import generate_random_ratings, write_tables

K_VALUES = (10, 30, 100, 200)


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def tables(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, DenseModel(get_latest_ratings(data_dir))


@pytest.fixture(scope="module")
def popular(tmp_path_factory):
    """Build a skewed dataset in which a few popular movies dominate the computation cost."""
    rng = random.Random(6)
    popular_ratings = [
        (user, -i, float(rng.randint(1, 5)))
        for i in range(3)
        for user in rng.sample(range(1, 501), 300)
    ]
    ratings = generate_random_ratings(6, 500, 250, 14) + popular_ratings
    return write_tables(
        tmp_path_factory.mktemp("popular"), ratings=[(*r, None) for r in ratings]
    ), DenseModel(ratings)


@pytest.fixture
def checked_pairs(monkeypatch):
    """Record the number of candidate pairs in each exact similarity computation."""
    candidate_counts = []
    original_similarity_of = shortlists.similarity_of

    def similarity_spy(similarity, pairs):
        candidate_counts.append(pairs.count())
        return original_similarity_of(similarity, pairs)

    monkeypatch.setattr(shortlists, "similarity_of", similarity_spy)
    return candidate_counts


def find_similar_pairs(dense: DenseModel, similarity: np.ndarray) -> list[tuple]:
    index_pairs = zip(*np.nonzero(np.triu(similarity >= 0.3, 1)), strict=True)
    return [(dense.users[u], dense.users[v], similarity[u, v]) for u, v in index_pairs]


def assert_high_neighbour_recall(neighbours_df, dense: DenseModel, k: int) -> None:
    cosine = dense.cosine()
    exact_knn = np.maximum(dense.nearest(cosine, k), 0)
    rows = neighbours_df.toPandas()
    u = rows.user_id.map(dense.user_no)
    v = rows.neighbour_id.map(dense.user_no)
    assert (
        np.allclose(rows.similarity, cosine[u, v])
        and (rows.similarity > 0).all()
        and (u != v).all()
    )
    assert (
        u.value_counts().max() <= k
        and not rows.duplicated(["user_id", "neighbour_id"]).any()
    )
    min_similarity = np.where(exact_knn > 0, exact_knn, np.inf).min(axis=1)
    assert (cosine[u, v] >= min_similarity[u]).sum() >= 0.9 * np.count_nonzero(
        exact_knn
    )


def test_like_threshold(spark, tables):
    data_dir, dense = tables
    deviations = dense.deviations[dense.rated].round(9)
    n_ratings, threshold = estimates.approx_like_threshold(spark, data_dir).first()
    assert n_ratings == len(deviations)
    assert (deviations < round(threshold, 9)).sum() <= 0.601 * n_ratings + 1
    assert (deviations <= round(threshold, 9)).sum() >= 0.599 * n_ratings - 1


def test_model_size(spark, tables):
    data_dir, dense = tables
    size = estimates.approx_model_size(spark, data_dir).first()
    assert (size.est_users, size.est_movies) == dense.rated.shape
    assert size.est_pairs == pytest.approx(
        np.count_nonzero(np.triu(dense.overlap(), 1)), rel=0.1
    )
    assert size.est_bytes == 16 * size.est_pairs


def test_similar_pairs_and_nearest_neighbours(spark, tables):
    data_dir, dense = tables
    assert_rows_equal(
        estimates.approx_cosine_pairs(spark, data_dir),
        find_similar_pairs(dense, dense.cosine()),
    )
    assert_rows_equal(
        estimates.approx_jaccard_pairs(spark, data_dir),
        find_similar_pairs(dense, dense.jaccard()),
    )
    assert_high_neighbour_recall(estimates.approx_knn(spark, data_dir), dense, 30)


def test_pruning_popular_movies_preserves_all_similar_pairs(
    spark, popular, checked_pairs
):
    data_dir, dense = popular
    cosine_pairs_df = estimates.approx_cosine_pairs(
        spark, data_dir, list_length=25, lookup_cost=0
    )
    jaccard_pairs_df = estimates.approx_jaccard_pairs(
        spark, data_dir, list_length=15, lookup_cost=0
    )
    assert_rows_equal(cosine_pairs_df, find_similar_pairs(dense, dense.cosine()))
    assert_rows_equal(jaccard_pairs_df, find_similar_pairs(dense, dense.jaccard()))
    assert (
        len(checked_pairs) == 2
        and max(checked_pairs) < np.count_nonzero(np.triu(dense.overlap(), 1)) / 3
    )


def test_knn_from_top_weighted_raters_has_high_recall(spark, popular, checked_pairs):
    data_dir, dense = popular
    assert_high_neighbour_recall(
        estimates.approx_knn(spark, data_dir, k=5, list_length=4, lookup_cost=0),
        dense,
        5,
    )
    assert checked_pairs


def test_skips_candidate_generation_when_verification_costs_more(
    spark, popular, checked_pairs
):
    data_dir, dense = popular
    high_cost_options = {"list_length": 25, "lookup_cost": 1000}
    assert_rows_equal(
        estimates.approx_cosine_pairs(spark, data_dir, **high_cost_options),
        find_similar_pairs(dense, dense.cosine()),
    )
    assert_high_neighbour_recall(
        estimates.approx_knn(spark, data_dir, k=5, **high_cost_options), dense, 5
    )
    assert not checked_pairs


def test_sample_size_depends_on_max_error(spark, medium_dir, monkeypatch):
    matrix, test_df = load_matrix_and_holdout(spark, medium_dir)
    exact_mae = (
        sweep_k(matrix, test_df, K_VALUES)
        .selectExpr("k", "n_test", "mae AS est_mae")
        .toArrow()
    )
    sample_sizes = []

    def sweep_k_spy(matrix, sample_df, *args, **kwargs):
        sample_sizes.append(sample_df.count())
        return sweep_k(matrix, sample_df, *args, **kwargs)

    monkeypatch.setattr(estimators, "sweep_k", sweep_k_spy)
    assert_tables_equal(
        estimates.approx_knn_mae(spark, medium_dir, max_error=0.0), exact_mae
    )
    assert_tables_equal(
        estimates.approx_knn_mae(spark, medium_dir), exact_mae, tolerance=0.02
    )
    assert_tables_equal(
        estimates.approx_knn_mae(spark, medium_dir, max_error=0.1),
        exact_mae,
        tolerance=0.1,
    )
    assert test_df.count() == sample_sizes[0] > sample_sizes[1] > 4 * sample_sizes[2]


def test_empty_tables(spark, empty_dir):
    assert_rows_equal(estimates.approx_like_threshold(spark, empty_dir), [(0, None)])
    assert_rows_equal(estimates.approx_model_size(spark, empty_dir), [(0, 0, 0, 0)])
    assert_rows_equal(
        estimates.approx_knn_mae(spark, empty_dir), [(k, 0, None) for k in K_VALUES]
    )
    for query in (
        estimates.approx_knn,
        estimates.approx_cosine_pairs,
        estimates.approx_jaccard_pairs,
    ):
        assert_rows_equal(query(spark, empty_dir), [])
