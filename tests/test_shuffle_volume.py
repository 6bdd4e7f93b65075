"""Large jobs stay within bounds on shuffle volume and disk usage while matching brute-force results."""

import json
from uuid import uuid4

import pytest
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tastemate.learning.factors import FactorModel, FactorSettings
from tastemate.operators import model
from tastemate.operators.flocks import assign_row_groups
from tastemate.operators.neighbours import Neighbourhood, nearest_neighbours
from tastemate.operators.predict import ALL_RATERS, add_neighbour_predictions, predict
from tastemate.operators.products import Product
from tastemate.operators.similarity import cosine_similarity
from tastemate.operators.validation import backtest_quarters, cross_validate
from tastemate.sources import scratch
from tastemate.sources.tables import SCHEMAS, create_literal_table
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.dense import DenseModel
from tests.samples import (
    generate_clustered_ratings,
    day,
    create_ratings_df,
    build_rating_matrix,
    generate_random_ratings,
)


@pytest.fixture
def delivered(monkeypatch) -> list:
    """Record the posting lists that sparse products shuffle to their blocks."""
    posting_lists = []
    original_deliveries = Product._deliveries

    def deliveries_spy(*args):
        df = original_deliveries(*args)
        posting_lists.extend(df.collect())
        return df

    monkeypatch.setattr(Product, "_deliveries", deliveries_spy)
    return posting_lists


@pytest.fixture
def searches(spark, monkeypatch, tmp_path) -> list[tuple[int, str]]:
    """Record the scratch table count and the shuffle file cleanup setting at the start of each product."""
    calls, original_compute = [], Product.compute

    def compute_spy(product, request):
        calls.append(
            (len(list(tmp_path.iterdir())), spark.conf.get(scratch._DROP_SHUFFLES))
        )
        return original_compute(product, request)

    monkeypatch.setattr(
        scratch, "new_folder", lambda spark, name: str(tmp_path / uuid4().hex)
    )
    monkeypatch.setattr(Product, "compute", compute_spy)
    return calls


def assert_only_results_retained(searches: list[tuple[int, str]], n: int) -> None:
    assert searches[-n:] == [(searches[-n][0] + i, "true") for i in range(n)]


def test_raters_of_a_movie_are_colocated_in_few_row_groups(spark):
    ratings = generate_clustered_ratings(20, n_members=100)
    product = cosine_similarity(build_rating_matrix(spark, ratings)).overlaps
    assignments = product.left.join(product.load.flocks(product.left), "row")
    assert assignments.where("flock IS NOT NULL").count() == len(ratings)
    assert assignments.select("key", "flock").distinct().count() < 1.5 * 20 * 20


def test_popular_movie_does_not_put_all_users_in_one_row_group(spark, set_limits):
    ratings = generate_random_ratings(0, 300, 300, 3) + [
        (user, 0, 1.0 + user % 5) for user in range(1, 301)
    ]
    set_limits(block_entries=9000)
    product = cosine_similarity(build_rating_matrix(spark, ratings)).overlaps
    sizes = product.load.flocks(product.left).groupBy("flock").count().collect()
    assert all(
        group_id is not None and 300 * n_users <= product.load.row_limit
        for group_id, n_users in sizes
    )


def test_posting_lists_shuffle_only_required_columns(spark, delivered):
    ratings = generate_random_ratings(1, 40, 20, 8)
    matrix = build_rating_matrix(spark, ratings)
    dense = DenseModel(ratings)
    predictions = predict(
        matrix,
        create_ratings_df(spark, [(3, 7, 4.0)]),
        cosine_similarity(matrix),
        ALL_RATERS,
    )
    assert_rows_equal(
        predictions.select("prediction"), [(dense.predict(dense.cosine(), 3, 7),)]
    )
    assert [row.key for row in delivered if row.deviation] == [7]
    assert sum(len(row.col) for row in delivered) == len(ratings)


def test_packed_ids_preserve_all_64_bits(spark, delivered):
    ids = [
        0,
        1,
        255,
        256,
        65_536,
        2**31,
        2**40 + 1,
        2**56,
        2**63 - 1,
        -1,
        -(2**63),
        -256,
    ]
    ratings = [
        (ids[user - 1], movie, rating)
        for user, movie, rating in generate_random_ratings(2, len(ids), 30, 12)
    ]
    edges = nearest_neighbours(
        cosine_similarity(build_rating_matrix(spark, ratings)), Neighbourhood(20)
    ).collect()
    dense = DenseModel(ratings)
    assert sorted(edge[:2] for edge in edges) == sorted(
        edge[:2] for edge in dense.edges(dense.cosine(), 20, False)
    )
    assert len({row.id_bytes for row in delivered}) > 1


def test_large_predictors_run_sequentially_and_free_disk(spark, set_limits, searches):
    ratings = generate_random_ratings(3, 40, 20, 8)
    args = (
        build_rating_matrix(spark, ratings),
        create_ratings_df(spark, ratings[::4]),
        ("cosine", "jaccard", "knn"),
    )
    parallel_result = add_neighbour_predictions(*args).toArrow()
    set_limits(block_entries=3 * len(ratings) - 1)
    assert_tables_equal(add_neighbour_predictions(*args), parallel_result)
    assert_only_results_retained(searches, 3)


def test_large_folds_run_sequentially_and_free_disk(spark, set_limits, searches):
    rating_log = create_literal_table(
        spark,
        [(*rating, day(0)) for rating in generate_random_ratings(4, 100, 10, 8)],
        SCHEMAS["ratings"],
    )
    parallel_result = cross_validate(rating_log, [3], n_folds=2).toArrow()
    set_limits(block_entries=2 * rating_log.count() - 1)
    assert_tables_equal(cross_validate(rating_log, [3], n_folds=2), parallel_result)
    assert_only_results_retained(searches, 2)


def test_large_factor_model_shuffles_normal_equations_for_hot_keys_only(
    spark, set_limits, monkeypatch, tmp_path
):
    ratings = generate_clustered_ratings(3)
    hot_user_rows = [
        (1, movie, 1.0 + movie % 5) for movie in {movie for _, movie, _ in ratings}
    ]
    hot_movie_rows = [
        (user, 1, 1.0 + user % 5) for user in {1, *(user for user, _, _ in ratings)}
    ]
    matrix = build_rating_matrix(spark, ratings + hot_user_rows + hot_movie_rows)
    settings = FactorSettings(tolerance=0.1)
    pairs = create_ratings_df(spark, ratings + hot_user_rows + hot_movie_rows)
    expected = (
        FactorModel.fit(matrix, str(tmp_path / "small"), settings)
        .predict(pairs)
        .toArrow()
    )
    aggregated_keys = set()
    original_solve = FactorSettings.solve

    def solve_spy(settings, joined, key):
        aggregated_keys.update((key, row[key]) for row in joined.select(key).collect())
        return original_solve(settings, joined, key)

    monkeypatch.setattr(FactorSettings, "solve", solve_spy)
    set_limits(block_entries=2000, hot_key_rows=50)
    assert_tables_equal(
        FactorModel.fit(matrix, str(tmp_path / "large"), settings).predict(pairs),
        expected,
    )
    assert aggregated_keys == {("user_id", 1), ("movie_id", 1)}


def test_large_factor_model_shuffles_few_small_batches_per_iteration(
    spark, set_limits, monkeypatch, tmp_path
):
    matrix = build_rating_matrix(spark, generate_clustered_ratings(20, n_members=200))
    settings = FactorSettings(tolerance=0.9)
    FactorModel.fit(matrix, str(tmp_path / "small"), settings)
    shuffled = []
    original_apply = PandasCogroupedOps.applyInArrow

    def apply_spy(cogrouped, *args):
        shuffled.append(cogrouped._gd2._df.toArrow())
        return original_apply(cogrouped, *args)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_spy)
    set_limits(block_entries=20_000)
    FactorModel.fit(matrix, str(tmp_path / "large"), settings)
    assert max(map(len, shuffled)) < matrix.n_users / 20
    assert sum(table.nbytes for table in shuffled) < 48 * sum(
        sum(table["size"].to_pylist()) for table in shuffled
    )
    small, large = (
        json.loads((tmp_path / name / "model.json").read_text())
        for name in ("small", "large")
    )
    assert large["loss"] == pytest.approx(small["loss"], rel=1e-10)


def test_large_backtest_quarters_run_sequentially_and_free_disk(
    spark, set_limits, searches
):
    rows = [
        (*rating, day(i % 3 * 100))
        for i, rating in enumerate(generate_random_ratings(5, 100, 10, 8))
    ]
    rating_log = create_literal_table(spark, rows, SCHEMAS["ratings"])
    parallel_result = backtest_quarters(rating_log, 2).toArrow()
    set_limits(block_entries=2 * len(rows) - 1)
    assert_tables_equal(backtest_quarters(rating_log, 2), parallel_result)
    assert_only_results_retained(searches, 2)


@pytest.mark.parametrize(
    "limits", [{}, {"small_table_bytes": 0, "hot_key_rows": 12, "list_entries": 7}]
)
def test_saved_model_looks_up_each_neighbour_once_per_user(
    spark, set_limits, monkeypatch, limits
):
    ratings = generate_random_ratings(6, 40, 20, 10)
    matrix = build_rating_matrix(spark, ratings)
    dense = DenseModel(ratings)
    edges = scratch.materialize(
        nearest_neighbours(cosine_similarity(matrix), Neighbourhood(12))
    )
    pairs = [
        (user, movie)
        for user in range(42)
        for movie in range(22)
        if user % 9 == 1 or (user + movie) % 3 == 0
    ]
    pairs, joined_edges, original_join = pairs + pairs[::10], [], model.salted_join

    def join_spy(facts, lookup, on, **kwargs):
        joined_edges.extend(
            facts.select("user_id", "neighbour_id").collect()
            if on == "neighbour_id"
            else []
        )
        return original_join(facts, lookup, on, **kwargs)

    monkeypatch.setattr(model, "salted_join", join_spy)
    set_limits(**limits)
    saved_model = model.NeighbourModel(
        matrix.users, matrix.entries, edges, matrix.global_mean, 12
    )
    predictions = saved_model.predict(
        create_ratings_df(spark, [(*pair, 3.0) for pair in pairs])
    ).drop("rating", "baseline")
    weights = dense.nearest(dense.cosine(), 12)
    rated = {rating[:2] for rating in ratings}
    edge_rows = edges.collect()
    support = {
        pair: sum(
            edge[0] == pair[0] and (edge[1], pair[1]) in rated for edge in edge_rows
        )
        for pair in pairs
    }
    assert_rows_equal(
        predictions,
        [(*pair, dense.predict(weights, *pair), support[pair]) for pair in pairs],
    )
    assert 0 < len(joined_edges) == len(set(joined_edges))


def test_second_assignment_pass_merges_sparse_clusters_into_fewer_row_groups(spark):
    product = cosine_similarity(
        build_rating_matrix(
            spark, generate_clustered_ratings(5, n_members=300, n_movies=120)[::7]
        )
    ).overlaps
    left, load = product.left, product.load
    assignments = assign_row_groups(
        left, load.homes(left), load.row_limit / 3
    ), load.flocks(left)
    n_first_pass, n_final = (
        left.join(df, "row").select("key", "flock").distinct().count()
        for df in assignments
    )
    assert n_final < n_first_pass
