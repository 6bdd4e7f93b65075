"""Neighbour interpolation weights learned per user, in place of raw similarities (Bell and Koren, 2007)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemate.constants import DECIMALS, DEFAULT_K
from tastemate.functions.vectors import aggregate_elementwise
from tastemate.kernels.linear import fit_parts, fit_weights_from_partials, fit_whole
from tastemate.operators.frames import PAIR_KEYS
from tastemate.operators.matrix import RatingMatrix
from tastemate.operators.neighbours import Neighbourhood, aggregate_votes_by_user
from tastemate.operators.similarity import cosine_similarity
from tastemate.session import Limits, choose_task_count
from tastemate.sources.scratch import materialize

_EDGE = ["user_id", "neighbour_id", "similarity"]
_EDGE_SCHEMA = "user_id bigint, neighbour_id bigint, similarity double"


def fit_neighbour_weights(
    matrix: RatingMatrix, k: int = DEFAULT_K, penalty: float = 1.0
) -> DataFrame:
    """Return ``user_id, neighbour_id, similarity, weight`` for each user's ``k`` nearest positive neighbours.

    The weights come from a ridge regression of the user's deviations on those of the neighbours, with 0 for a movie
    that a neighbour has not rated. It is solved in the task that finds the neighbours. If a user's votes span several
    tasks, their movies are partitioned, and the normal equations are built per partition and then summed.
    """
    spark = matrix.entries.sparkSession
    n_parts_expr = (
        f"double(ceil(n_ratings / {Limits.of(spark).hot_key_rows})) AS n_parts"
    )
    user_ratings = matrix.entries.selectExpr(
        *PAIR_KEYS, "deviation AS own_deviation", n_parts_expr
    )
    weights = aggregate_votes_by_user(
        cosine_similarity(matrix),
        Neighbourhood(k, positive_only=True),
        user_ratings,
        "own_deviation",
        "n_parts",
        in_task=partial(fit_whole, k=k, penalty=penalty),
        across_tasks=partial(
            _fit_in_parts,
            k=k,
            penalty=penalty,
            n_tasks=choose_task_count(spark, matrix.n_ratings * k),
        ),
        schema=f"{_EDGE_SCHEMA}, weight double",
    )
    return weights.withColumn("weight", F.round("weight", DECIMALS))


def _fit_in_parts(
    votes: DataFrame, *, k: int, penalty: float, n_tasks: int
) -> DataFrame:
    votes = votes.selectExpr(
        "*",
        "pmod(xxhash64(movie_id), bigint(n_parts)) AS part",
        "n_parts > 1 AS is_split",
    )
    partitioned = votes.drop("n_parts").repartition(n_tasks, "user_id", "part")
    fitted = materialize(
        partitioned.sortWithinPartitions("user_id", "part", "movie_id").mapInArrow(
            partial(fit_parts, k=k, penalty=penalty),
            f"{_EDGE_SCHEMA}, place bigint, is_split boolean, weight double, equation array<double>",
        )
    )
    equation_sum = aggregate_elementwise("sum", "equation", k + 1).alias("equation")
    summed = (
        fitted.filter("is_split")
        .groupBy(*_EDGE, "place")
        .agg(equation_sum)
        .groupBy("user_id")
    )
    solved = summed.applyInArrow(
        lambda edges: fit_weights_from_partials(edges, penalty=penalty),
        f"{_EDGE_SCHEMA}, weight double",
    )
    return fitted.filter("NOT is_split").select(*_EDGE, "weight").union(solved)
