"""Check that large searches that shuffle user vectors by movie match the dense brute-force reference."""

import random
from dataclasses import replace

import numpy as np
import pytest

from tastemate.learning import weights as learning
from tastemate.operators import evaluate, model, similarity
from tastemate.operators import predict as prediction
from tastemate.operators import visits as visiting
from tastemate.operators.neighbours import (
    Neighbourhood,
    nearest_neighbours,
    neighbour_votes,
)
from tastemate.operators.predict import ALL_OTHER_RATERS, ALL_RATERS, predict
from tastemate.operators.products import Product
from tastemate.operators.similarity import (
    Similarity,
    cosine_similarity,
    jaccard_similarity,
    similarity_of,
)
from tastemate.operators.visits import Visits
from tastemate.operators.workload import Workload
from tastemate.sources.scratch import materialize
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.dense import DenseModel
from tests.samples import (
    generate_clustered_ratings,
    create_ratings_df,
    build_rating_matrix,
)

GUEST_USER_IDS = (1, -(2**63))
NEIGHBOURHOOD = Neighbourhood(9)


def build_sparse_similarity(measure: str, matrix) -> Similarity:
    """Build a similarity that declares extra users with no ratings to mimic the sparsity of a large table."""
    return {"cosine": cosine_similarity, "jaccard": jaccard_similarity}[measure](
        matrix
    ).with_declared_users(9000)


@pytest.fixture(scope="module")
def ratings() -> list[tuple]:
    """Generate clustered ratings with random noise, two heavy users who rate most movies, and 64-bit boundary IDs."""
    rng = random.Random(0)
    clustered = generate_clustered_ratings(8, n_members=40)
    users, movies = (sorted({rating[i] for rating in clustered}) for i in (0, 1))
    noise_pairs = [
        (user, rng.choice([*movies, -3, 2**63 - 1]))
        for user in [*users, *users, *[2**63 - 1] * 5, 0]
    ]
    heavy_user_pairs = [
        (user, movie) for user in GUEST_USER_IDS for movie in rng.sample(movies, 130)
    ]
    rating_by_pair = {
        pair: rng.randint(2, 10) / 2 for pair in noise_pairs + heavy_user_pairs
    } | {row[:2]: row[2] for row in clustered}
    return [(*pair, rating) for pair, rating in rating_by_pair.items()]


@pytest.fixture(scope="module")
def matrix(spark, ratings):
    return build_rating_matrix(spark, ratings)


@pytest.fixture(scope="module")
def targets(ratings) -> list[tuple]:
    """Generate prediction targets covering rated and unrated movies for known and unknown users."""
    rng = random.Random(1)
    movies = [*sorted({movie for _, movie, _ in ratings}), -99]
    pairs = {(user, rng.choice(movies)) for user, _, _ in [*ratings, (-99, 0, 0)]} | {
        r[:2] for r in ratings[::9]
    }
    return [(*pair, 3.0) for pair in sorted(pairs)]


@pytest.fixture
def as_if_large(set_limits, monkeypatch):
    """Return a function that forces the large-table path and fails searches that shuffle posting lists to blocks."""

    def apply() -> None:
        set_limits(block_entries=20_000, list_entries=100)
        monkeypatch.setattr("tastemate.operators.workload.Workload.row_limit", 1000)
        monkeypatch.setattr("tastemate.operators.visits.core_count", lambda spark: 4)
        monkeypatch.setattr(
            Product,
            "_deliveries",
            lambda *args: pytest.fail("Lists were sent to blocks."),
        )

    return apply


@pytest.mark.parametrize(
    ("measure", "include_self"),
    [("cosine", False), ("cosine", True), ("jaccard", False)],
)
def test_nearest_neighbours_avoid_posting_list_shuffle(
    ratings, matrix, as_if_large, measure, include_self
):
    as_if_large()
    dense = DenseModel(ratings)
    edges_df = nearest_neighbours(
        build_sparse_similarity(measure, matrix), Neighbourhood(6, include_self)
    )
    assert_rows_equal(edges_df, dense.edges(getattr(dense, measure)(), 6, include_self))


@pytest.mark.parametrize(
    ("measure", "rule"),
    [
        ("cosine", NEIGHBOURHOOD),
        ("cosine", ALL_RATERS),
        ("jaccard", NEIGHBOURHOOD),
        ("jaccard", ALL_OTHER_RATERS),
    ],
)
def test_predictions_avoid_posting_list_shuffle(
    spark, ratings, matrix, targets, as_if_large, measure, rule
):
    as_if_large()
    dense = DenseModel(ratings)
    weights = dense.nearest(
        getattr(dense, measure)(), rule.k or len(dense.users), rule.include_self
    )
    predictions_df = predict(
        matrix,
        create_ratings_df(spark, targets),
        build_sparse_similarity(measure, matrix),
        rule,
    )
    expected = [
        (user, movie, dense.predict(weights, user, movie)) for user, movie, _ in targets
    ]
    assert_rows_equal(
        predictions_df.select("user_id", "movie_id", "prediction"), expected
    )


def test_votes_preserve_rank_variant_and_extra_columns(
    spark, matrix, targets, as_if_large
):
    targets_df = create_ratings_df(spark, targets).selectExpr(
        "user_id", "movie_id", "double(movie_id % 7) AS note"
    )
    args = (
        Neighbourhood(5, min_common=(1, 2, 6)),
        targets_df,
        "place",
        "variant",
        "neighbour_rating",
        "note",
    )
    expected = neighbour_votes(cosine_similarity(matrix), *args).toArrow()
    as_if_large()
    assert_tables_equal(
        neighbour_votes(build_sparse_similarity("cosine", matrix), *args), expected
    )


def test_nearest_neighbours_are_exact_without_heavy_users(spark, ratings, as_if_large):
    as_if_large()
    light_user_ratings = [
        rating for rating in ratings if rating[0] not in GUEST_USER_IDS
    ]
    dense = DenseModel(light_user_ratings)
    edges_df = nearest_neighbours(
        build_sparse_similarity(
            "cosine", build_rating_matrix(spark, light_user_ratings)
        ),
        Neighbourhood(20),
    )
    assert_rows_equal(edges_df, dense.edges(dense.cosine(), 20, False))


@pytest.mark.parametrize("measure", ["cosine", "jaccard"])
def test_bulk_scoring_of_materialized_pairs_avoids_per_movie_join(
    ratings, matrix, as_if_large, monkeypatch, measure
):
    as_if_large()
    dense = DenseModel(ratings)
    lookup_counts = []
    original_lookup = similarity._looked_up
    monkeypatch.setattr(
        similarity,
        "_looked_up",
        lambda sim, df: lookup_counts.append(df.count()) or original_lookup(sim, df),
    )
    users_df = matrix.users.select("user_id")
    pairs_df = materialize(users_df.toDF("user_a").crossJoin(users_df.toDF("user_b")))
    scores = getattr(dense, measure)()
    expected = [
        (a, b, scores[i, j])
        for i, a in enumerate(dense.users)
        for j, b in enumerate(dense.users)
    ]
    assert_rows_equal(
        similarity_of(build_sparse_similarity(measure, matrix), pairs_df), expected
    )
    assert sum(lookup_counts) <= len(GUEST_USER_IDS) ** 2


@pytest.fixture
def shuffled(monkeypatch) -> list:
    """Capture the DataFrames that `Visits` shuffles to blocks."""
    captured_dfs, original_meet = [], Visits._meet
    monkeypatch.setattr(
        Visits,
        "_meet",
        lambda self, rows, *args: captured_dfs.append(rows)
        or original_meet(self, rows, *args),
    )
    return captured_dfs


def test_shuffled_vectors_are_packed_and_only_probes_include_heavy_user_data(
    spark, ratings, matrix, as_if_large, shuffled
):
    as_if_large()
    user, movie, _ = ratings[0]
    predictions_df = predict(
        matrix,
        create_ratings_df(spark, ratings[:1]),
        build_sparse_similarity("cosine", matrix),
        ALL_RATERS,
    )
    dense = DenseModel(ratings)
    shuffled_rows = shuffled[0].toArrow()
    assert_rows_equal(
        predictions_df.select("prediction"),
        [(dense.predict(dense.cosine(), user, movie),)],
    )
    assert shuffled_rows.nbytes < 200 * len(shuffled_rows)
    assert shuffled_rows.filter(shuffled_rows["riding"].is_valid())[
        "col"
    ].to_pylist() == [user]


@pytest.mark.parametrize("measure", ["cosine", "jaccard"])
def test_large_neighbourhoods_avoid_posting_list_shuffle(
    ratings, matrix, as_if_large, measure
):
    as_if_large()
    dense = DenseModel(ratings)
    edges_df = nearest_neighbours(
        build_sparse_similarity(measure, matrix), Neighbourhood(70, include_self=True)
    )
    assert_rows_equal(edges_df, dense.edges(getattr(dense, measure)(), 70, True))


def test_error_curve_shuffles_only_heavy_user_votes(
    spark, ratings, matrix, targets, as_if_large, monkeypatch
):
    as_if_large()
    captured_dfs = []
    original_error_changes = evaluate._error_changes
    dense = DenseModel(ratings)
    sampled_targets = targets[::7]
    monkeypatch.setattr(
        evaluate,
        "_error_changes",
        lambda votes: captured_dfs.append(votes) or original_error_changes(votes),
    )
    curve_df = evaluate.sweep_every_k(
        replace(matrix, n_users=9000), create_ratings_df(spark, sampled_targets), 60
    )
    weights_by_k = {k: dense.nearest(dense.cosine(), k) for k in range(1, 61)}
    errors = {
        k: [
            abs(rating - dense.predict(weights_by_k[k], *pair))
            for *pair, rating in sampled_targets
        ]
        for k in weights_by_k
    }
    assert_rows_equal(curve_df, [(k, np.mean(errors[k])) for k in weights_by_k])
    assert {vote.user_id for vote in captured_dfs[0].collect()} == set(GUEST_USER_IDS)


def test_weight_fitting_shuffles_only_heavy_user_votes(
    ratings, matrix, as_if_large, monkeypatch
):
    captured_dfs = []
    original_fit = learning._fit_in_parts
    sparse_matrix = replace(matrix, n_users=9000)
    targets_df = matrix.entries.selectExpr(
        "user_id", "movie_id", "deviation AS own_deviation", "2d AS n_parts"
    )
    rule = Neighbourhood(5, positive_only=True)
    extra_columns = ("place", "own_deviation", "n_parts")
    expected = original_fit(
        neighbour_votes(
            cosine_similarity(sparse_matrix), rule, targets_df, *extra_columns
        ),
        k=5,
        penalty=1,
        n_tasks=2,
    ).toArrow()
    as_if_large()
    monkeypatch.setattr(
        learning,
        "_fit_in_parts",
        lambda votes, **kwargs: captured_dfs.append(votes)
        or original_fit(votes, **kwargs),
    )
    assert_tables_equal(learning.fit_neighbour_weights(sparse_matrix, 5), expected)
    assert {vote.user_id for vote in captured_dfs[0].collect()} == set(GUEST_USER_IDS)


def test_vote_weighting_shuffles_only_heavy_user_votes(
    spark, matrix, targets, as_if_large, monkeypatch
):
    captured_dfs = []
    original_with_weights = model.with_vote_weights
    targets_df = create_ratings_df(spark, targets)
    expected = original_with_weights(
        neighbour_votes(
            cosine_similarity(matrix), NEIGHBOURHOOD, targets_df, "neighbour_rating"
        )
    ).toArrow()
    as_if_large()
    monkeypatch.setattr(
        model,
        "with_vote_weights",
        lambda votes: captured_dfs.append(votes) or original_with_weights(votes),
    )
    votes_df = model.compute_weighted_votes(
        build_sparse_similarity("cosine", matrix), NEIGHBOURHOOD, targets_df
    )
    assert_tables_equal(votes_df, expected.select(votes_df.columns))
    assert {vote.user_id for vote in captured_dfs[0].collect()} == set(GUEST_USER_IDS)


@pytest.fixture
def voters_sent(monkeypatch) -> set[int]:
    """Capture the IDs of users whose votes are shuffled for aggregation."""
    user_ids = set()
    original_vote_means = prediction._vote_means

    def vote_means_spy(votes, *args):
        user_ids.update(vote.user_id for vote in votes.collect())
        return original_vote_means(votes, *args)

    monkeypatch.setattr(prediction, "_vote_means", vote_means_spy)
    return user_ids


def compute_absolute_errors(
    dense: DenseModel, weights: np.ndarray, targets: list[tuple]
) -> np.ndarray:
    return np.array(
        [abs(rating - dense.predict(weights, *pair)) for *pair, rating in targets]
    )


def get_contributing_weights(
    dense: DenseModel, weights: np.ndarray, targets: list[tuple]
) -> np.ndarray:
    """Return a target-by-user matrix of similarity weights, with 0 for users who do not vote on the target."""
    contributing_weights = np.zeros((len(targets), len(dense.users)))
    for target_weights, (user, movie, _) in zip(contributing_weights, targets):
        if user in dense.user_no and movie in dense.movie_no:
            target_weights[:] = (
                weights[dense.user_no[user]] * dense.rated[:, dense.movie_no[movie]]
            )
    return contributing_weights


def test_overlap_sweep_shuffles_only_heavy_user_votes(
    spark, ratings, matrix, targets, as_if_large, voters_sent
):
    as_if_large()
    dense = DenseModel(ratings)
    min_overlaps = (1, 2, 6)
    sweep_df = evaluate.sweep_min_overlap(
        replace(matrix, n_users=9000),
        create_ratings_df(spark, targets),
        min_overlaps,
        5,
    )
    weights_by_overlap = {
        n: dense.nearest(dense.cosine() * (dense.overlap() >= n), 5)
        for n in min_overlaps
    }
    covered = {
        n: np.abs(get_contributing_weights(dense, weights_by_overlap[n], targets)).sum(
            axis=1
        )
        > 0.0001
        for n in min_overlaps
    }
    expected = [
        (
            n,
            compute_absolute_errors(dense, weights_by_overlap[n], targets).mean(),
            covered[n].sum(),
        )
        for n in min_overlaps
    ]
    assert_rows_equal(sweep_df.select("min_common", "mae", "n_covered"), expected)
    assert voters_sent == set(GUEST_USER_IDS)


def test_block_assignment_join_excludes_rating_values(
    spark, ratings, matrix, targets, as_if_large, monkeypatch
):
    as_if_large()
    captured_dfs = []
    original_join = visiting.salted_join
    dense = DenseModel(ratings)
    monkeypatch.setattr(
        visiting,
        "salted_join",
        lambda rows, *args, **kwargs: captured_dfs.append(rows)
        or original_join(rows, *args, **kwargs),
    )
    predictions_df = predict(
        matrix,
        create_ratings_df(spark, targets),
        build_sparse_similarity("cosine", matrix),
        ALL_RATERS,
    )
    cosine = dense.cosine()
    assert_rows_equal(
        predictions_df.select("prediction"),
        [(dense.predict(cosine, *pair),) for *pair, _ in targets],
    )
    assert captured_dfs and not any(
        dtype == "double" for df in captured_dfs for _, dtype in df.dtypes
    )


def test_errors_by_support_shuffle_only_heavy_user_votes(
    spark, ratings, matrix, targets, as_if_large, voters_sent
):
    as_if_large()
    dense = DenseModel(ratings)
    weights = dense.nearest(dense.cosine(), 9)
    errors = compute_absolute_errors(dense, weights, targets)
    support = np.count_nonzero(
        get_contributing_weights(dense, weights, targets), axis=1
    )
    errors_df = evaluate.compute_errors_by_support(
        replace(matrix, n_users=9000), create_ratings_df(spark, targets), 9
    )
    expected = [
        (n, (support == n).sum(), errors[support == n].mean())
        for n in np.unique(support).tolist()
    ]
    assert_rows_equal(errors_df.drop("baseline_mae"), expected)
    assert voters_sent == set(GUEST_USER_IDS)


def test_errors_by_activity_shuffle_only_heavy_user_votes(
    spark, ratings, matrix, targets, as_if_large, voters_sent
):
    as_if_large()
    dense = DenseModel(ratings)
    errors_df = evaluate.compute_errors_by_activity(
        replace(matrix, n_users=9000), create_ratings_df(spark, targets), 9
    )
    expected = [
        (
            len(targets),
            compute_absolute_errors(
                dense, dense.nearest(dense.cosine(), 9), targets
            ).sum(),
        )
    ]
    assert_rows_equal(
        errors_df.selectExpr("sum(n_test) AS n_test", "sum(n_test * mae) AS error"),
        expected,
    )
    assert voters_sent == set(GUEST_USER_IDS)


def test_rule_sweep_shuffles_only_heavy_user_votes(
    spark, ratings, matrix, targets, as_if_large, voters_sent
):
    as_if_large()
    dense, expected = DenseModel(ratings), []
    weights_by_rule = {
        include_self: dense.nearest(dense.cosine(), 9, include_self)
        for include_self in (True, False)
    }
    for skip_zero in (False, True):
        dense.rated = dense.deviations != 0 if skip_zero else dense.rated
        expected += [
            (
                include_self,
                skip_zero,
                compute_absolute_errors(dense, weights, targets).mean(),
            )
            for include_self, weights in weights_by_rule.items()
        ]
    sweep_df = evaluate.sweep_rule_choices(
        replace(matrix, n_users=9000), create_ratings_df(spark, targets), 9
    )
    assert_rows_equal(
        sweep_df.select("include_self", "skip_zero_deviation", "mae"), expected
    )
    assert voters_sent == set(GUEST_USER_IDS)


def test_k_sweep_shuffles_only_heavy_user_votes(
    spark, ratings, matrix, targets, as_if_large, voters_sent
):
    as_if_large()
    dense = DenseModel(ratings)
    k_values = (1, 9, 60)
    sampled_targets = targets[::7]
    sweep_df = evaluate.sweep_k(
        replace(matrix, n_users=9000),
        create_ratings_df(spark, sampled_targets),
        k_values,
    )
    expected = [
        (
            k,
            compute_absolute_errors(
                dense, dense.nearest(dense.cosine(), k), sampled_targets
            ).mean(),
        )
        for k in k_values
    ]
    assert_rows_equal(sweep_df.select("k", "mae"), expected)
    assert voters_sent == set(GUEST_USER_IDS)


@pytest.mark.parametrize("measure", ["cosine", "jaccard"])
def test_raters_are_counted_once_for_both_sides_of_a_similarity(
    matrix, monkeypatch, measure
):
    product = build_sparse_similarity(measure, matrix).overlaps
    probes_df = product.left.filter("row % 3 = 0").selectExpr("row", "key div 2 AS key")
    product = replace(
        product, left=product.left.unionByName(probes_df, allowMissingColumns=True)
    )
    expected = Workload.measure(product.left, product.right).keys
    monkeypatch.setattr(
        Workload,
        "measure",
        lambda *args, **kwargs: pytest.fail("Each side was counted."),
    )
    assert_tables_equal(product.load.keys, expected)
