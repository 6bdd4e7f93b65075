"""A baseline predictor: the global mean plus jointly fitted user and movie offsets (biases)."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from tastemate.operators.frames import PAIR_KEYS, alias_columns
from tastemate.operators.matrix import RatingMatrix
from tastemate.operators.skew import find_hot_keys, repeated_join, salted_join
from tastemate.sources.scratch import (
    materialize,
    materialize_with_metrics,
    drop_scratch_tables,
)


@dataclass(frozen=True)
class Offsets:
    """Fitted offsets. ``users`` holds ``user_id, user_offset`` and ``movies`` holds ``movie_id, movie_offset``."""

    global_mean: float | None
    users: DataFrame
    movies: DataFrame

    def apply(self, pairs: DataFrame) -> DataFrame:
        """Join both tables to materialized pairs and add the ``expected`` rating. Unknown ids count as offset 0."""
        with_users = salted_join(pairs, self.users, "user_id", "left")
        joined = salted_join(
            with_users,
            self.movies,
            "movie_id",
            "left",
            find_hot_keys(pairs, "movie_id"),
        )
        expected = (
            lit(self.global_mean)
            + zeroifnull("user_offset")
            + zeroifnull("movie_offset")
        )
        return joined.withColumn("expected", expected)


def fit_offsets(
    matrix: RatingMatrix, penalty: float = 5.0, tolerance: float = 1e-7
) -> Offsets:
    """Minimize the squared errors plus ``penalty`` times the squared offsets, to within ``tolerance``.

    The optimal user offsets have a closed form given the movie offsets. Substituting them leaves one linear equation
    per movie. The conjugate gradient method solves this system in far fewer passes than alternating least squares.
    """
    mean = lit(matrix.global_mean).cast("double")
    shrinkage = 1 / (col("n_ratings") + penalty)
    base_user_offset = (col("mean_rating") - mean) * col("n_ratings") * shrinkage
    equations = matrix.entries.groupBy("movie_id").agg(
        *alias_columns(
            size=count("*") + penalty,
            diagonal=F.sum(1 - shrinkage) + penalty,
            row_sum=(F.sum(shrinkage) + 1) * penalty,
            residual=F.sum(col("rating") - mean - base_user_offset),
        )
    )
    edges = matrix.entries.select(*PAIR_KEYS, shrinkage.alias("shrink"))
    with repeated_join(edges, "movie_id") as join_movies, repeated_join(
        edges.select(*PAIR_KEYS), "user_id"
    ) as join_users:

        def weighted_sum_by_user(movies: DataFrame, value_column: str) -> DataFrame:
            by_user = join_movies(movies.select("movie_id", value_column)).groupBy(
                "user_id"
            )
            return by_user.agg(expr(f"sum({value_column} * shrink) AS absorbed"))

        def matvec(state: DataFrame) -> DataFrame:
            by_movie = join_users(weighted_sum_by_user(state, "direction")).groupBy(
                "movie_id"
            )
            totals = by_movie.agg(F.sum("absorbed").alias("absorbed")).hint(
                "shuffle_hash"
            )
            return state.join(totals, "movie_id").selectExpr(
                *state.columns, "size * direction - absorbed AS effect"
            )

        movies = _solve_conjugate_gradient(equations, matvec, tolerance).toDF(
            "movie_id", "movie_offset"
        )
        users = matrix.users.join(
            weighted_sum_by_user(movies, "movie_offset"), "user_id"
        )
        users = materialize(
            users.select(
                "user_id", (base_user_offset - col("absorbed")).alias("user_offset")
            )
        )
    return Offsets(matrix.global_mean, users, movies)


def _solve_conjugate_gradient(
    equations: DataFrame, matvec: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Solve the system by preconditioned conjugate gradient and return ``movie_id, solution``.

    ``matvec`` adds the column ``effect``: the product of the system matrix and the column ``direction``.

    The diagonal is the preconditioner, and each iteration's aggregates are collected while its state is materialized.
    The matrix is diagonally dominant, so the error is bounded by the largest ratio of a residual to its row sum.
    """
    static_columns = ["movie_id", "size", "diagonal", "row_sum"]
    state = previous_state = equations.selectExpr(
        "*", "0d AS solution", "residual / diagonal AS direction"
    )
    metric_exprs = {
        "misfit": expr("sum(residual * residual / diagonal)"),
        "curvature": expr("sum(direction * effect)"),
        "overlap": expr("sum(residual * effect / diagonal)"),
        "reach": expr("sum(effect * effect / diagonal)"),
        "error": expr("max(abs(residual) / row_sum)"),
    }
    while True:
        state, metrics = materialize_with_metrics(matvec(state), **metric_exprs)
        drop_scratch_tables(previous_state)
        previous_state = state
        alpha = (
            metrics["misfit"] / metrics["curvature"] if metrics["curvature"] else 0.0
        )
        solution = f"solution + {alpha!r}d * direction AS solution"
        if not alpha or metrics["error"] <= tolerance:
            return state.selectExpr("movie_id", solution)
        beta = (
            1
            - (2 * alpha * metrics["overlap"] - alpha**2 * metrics["reach"])
            / metrics["misfit"]
        )
        residual = f"(residual - {alpha!r}d * effect)"
        direction = f"{residual} / diagonal + {beta!r}d * direction AS direction"
        state = state.selectExpr(
            *static_columns, f"{residual} AS residual", solution, direction
        )
