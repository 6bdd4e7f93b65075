"""A latent-factor model: user and movie offsets (biases), plus a dot product of factors that models the residual.

It is fitted by alternating least squares (ALS). Each id's normal equations are sums over its ratings, which Spark
computes by partial aggregation, so the solution is exact for any number of ratings and independent of the cluster
configuration. In a large table only hot keys need this; the other ids are solved in blocks
(:mod:`tastemate.learning.factor_blocks`).
"""

import json
import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    xxhash64,
)

from tastemate.functions.ratings import clip_rating
from tastemate.functions.vectors import dot
from tastemate.kernels.linear import solve_block, solve_moments
from tastemate.learning.factor_blocks import (
    SOLUTION_SCHEMA,
    BlockedSide,
    Solver,
    assign_blocks,
    block_solver,
)
from tastemate.learning.offsets import Offsets
from tastemate.operators.frames import PAIR_KEYS, alias_columns, total
from tastemate.operators.matrix import RatingMatrix
from tastemate.operators.skew import repeated_join
from tastemate.session import Limits
from tastemate.sources.files import write_text_atomically, read_text
from tastemate.sources.scratch import (
    materialize_with_metrics,
    drop_scratch_tables,
    write_table,
)

# Partitioning the ratings into blocks pays off once their count exceeds this fraction of ``Limits.block_entries``.
_BLOCKING_THRESHOLD = 0.2


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters: model rank, L2 regularization and convergence tolerance.

    Attributes:
        rank: Number of latent factors per user and movie.
        offset_penalty: L2 penalty on each offset.
        factor_penalty: L2 penalty on each factor, plus ``penalty_per_rating`` for each rating of its user or movie.
        tolerance: Training stops when an iteration over both sides reduces the loss by less than this fraction.
    """

    rank: int = 4
    offset_penalty: float = 3.0
    factor_penalty: float = 2.0
    penalty_per_rating: float = 0.1
    tolerance: float = 0.001

    @property
    def penalties(self) -> tuple[float, float, float]:
        return self.offset_penalty, self.factor_penalty, self.penalty_per_rating

    def start(self, ratings: DataFrame) -> DataFrame:
        """Initialize the movie vectors (offset, then factors) deterministically from the movie ids."""
        factors = (xxhash64(lit(i), "movie_id") / 2.0**64 for i in range(self.rank))
        movies = ratings.select("movie_id").distinct()
        return movies.withColumns(
            {"vector": array(lit(0.0), *factors), "penalty_share": lit(0.0)}
        )

    def solve(self, ratings: DataFrame, key: str) -> DataFrame:
        """Solve for each ``key``'s ``vector`` and ``loss`` term, given ratings joined to the other side's vectors."""
        terms = [
            "1d",
            *(f"vector[{i}]" for i in range(1, self.rank + 1)),
            "(centred - vector[0])",
        ]
        moment_sums = ", ".join(
            f"sum({a} * {b})" for row, a in enumerate(terms) for b in terms[row:]
        )
        aggregates = alias_columns(
            moments=expr(f"array({moment_sums})"), others=F.sum("penalty_share")
        )
        penalties = self.penalties

        def solve_normal_equations(moments: pa.Array) -> pa.Array:
            return solve_moments(moments, *penalties)

        solution = arrow_udf(solve_normal_equations, SOLUTION_SCHEMA)("moments")
        solved = ratings.groupBy(key).agg(*aggregates).withColumn("solution", solution)
        return solved.selectExpr(
            key,
            "solution.vector",
            "solution.penalty_share",
            "solution.loss + others AS loss",
        )


@contextmanager
def _prepare_solvers(
    ratings: DataFrame, n_ratings: int, settings: FactorSettings
) -> Iterator[tuple[Solver, Solver, DataFrame]]:
    """Yield the user solver, the movie solver and the initial movie vectors, caching the ratings for the solvers."""
    rank = settings.rank
    penalties = settings.penalties

    def solve_in_task(block_ratings: pa.Table, other_vectors: pa.Table) -> pa.Table:
        return solve_block(block_ratings, other_vectors, rank, penalties)

    with ExitStack() as stack:

        def make_agg_solver(key: str, other_key: str) -> Solver:
            join_vectors = stack.enter_context(repeated_join(ratings, other_key))
            return lambda vectors: settings.solve(join_vectors(vectors), key)

        def make_block_solver(
            side: BlockedSide, other_side: BlockedSide
        ) -> tuple[Solver, DataFrame]:
            return stack.enter_context(
                block_solver(ratings, side, other_side, solve_in_task, settings.solve)
            )

        if (
            n_ratings
            <= _BLOCKING_THRESHOLD * Limits.of(ratings.sparkSession).block_entries
        ):
            yield make_agg_solver("user_id", "movie_id"), make_agg_solver(
                "movie_id", "user_id"
            ), settings.start(ratings)
        else:
            users, movies = assign_blocks(ratings, n_ratings)
            (solve_users, _), (solve_movies, routes) = make_block_solver(
                users, movies
            ), make_block_solver(movies, users)
            yield solve_users, solve_movies, settings.start(routes).join(
                routes, "movie_id"
            )


@dataclass(frozen=True)
class FactorModel(Offsets):
    """Extends ``Offsets`` with ``user_factors`` and ``mean_rating`` per user, and ``movie_factors`` per movie."""

    @classmethod
    def fit(
        cls,
        matrix: RatingMatrix,
        path: str,
        settings: FactorSettings = FactorSettings(),
    ) -> "FactorModel":
        """Fit offsets and factors jointly, and save the model to a new directory."""
        ratings = matrix.entries.select(
            *PAIR_KEYS, (col("rating") - lit(matrix.global_mean)).alias("centred")
        )

        def save(side: str, solved: DataFrame, *extra_columns: str) -> DataFrame:
            columns = (
                f"vector[0] AS {side}_offset",
                f"slice(vector, 2, {settings.rank}) AS {side}_factors",
            )
            return write_table(
                solved.selectExpr(f"{side}_id", *columns, *extra_columns),
                f"{path}/{side}s",
                side,
            )

        with _prepare_solvers(ratings, matrix.n_ratings, settings) as (
            solve_users,
            solve_movies,
            movies,
        ):
            loss = improvement = math.inf
            while math.isinf(improvement) or improvement > settings.tolerance * loss:
                # The loss is computed after the movie update, so only the user penalties need to be propagated.
                updated = solve_movies(solve_users(movies)).withColumn(
                    "penalty_share", lit(0.0)
                )
                updated, metrics = materialize_with_metrics(updated, loss=total("loss"))
                drop_scratch_tables(movies)
                movies, loss, improvement = (
                    updated,
                    metrics["loss"],
                    loss - metrics["loss"],
                )
            users = solve_users(movies).join(matrix.users, "user_id")
            tables = save("user", users, "mean_rating"), save("movie", movies)
        drop_scratch_tables(movies)
        metadata = {"global_mean": matrix.global_mean, "loss": loss, **asdict(settings)}
        write_text_atomically(
            ratings.sparkSession, f"{path}/model.json", json.dumps(metadata)
        )
        return cls(matrix.global_mean, *tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        global_mean = json.loads(read_text(spark, f"{path}/model.json"))["global_mean"]
        return cls(
            global_mean,
            spark.read.parquet(f"{path}/users"),
            spark.read.parquet(f"{path}/movies"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``is_known``. Unknown pairs fall back to the user's mean, then the global mean."""
        model_prediction = clip_rating(
            col("expected") + dot("user_factors", "movie_factors")
        )
        output_columns = alias_columns(
            prediction=coalesce(model_prediction, "mean_rating", lit(self.global_mean)),
            is_known=isnotnull("user_factors") & isnotnull("movie_factors"),
        )
        return self.apply(pairs).select(*pairs.columns, *output_columns)
