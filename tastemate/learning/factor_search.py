"""Exact top-N recommendations from a factor model, with pruning to avoid scoring every user-movie pair.

Movie blocks are scored in groups of increasing size, highest potential score first. A score is bounded by the
movie's offset plus the product of the two vector norms, so a user is pruned as soon as that upper bound, over the
remaining movies, falls below their current N-th best score (after Teflioudi, Gemulla and Mykytiuk, 2015).
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    desc,
    expr,
    greatest,
    hypot,
    lit,
)

from tastemate.constants import DEFAULT_TOP_N
from tastemate.functions.ratings import clip_rating
from tastemate.functions.vectors import length
from tastemate.kernels.linear import top_n_in_block
from tastemate.learning.factors import FactorModel
from tastemate.operators.frames import PAIR_KEYS, alias_columns, union_frames
from tastemate.operators.ranking import top_per_group, with_running_total
from tastemate.operators.skew import salted_join
from tastemate.session import choose_task_count
from tastemate.sources.scratch import (
    materialize_with_count,
    drop_scratch_tables,
    replace_materialized,
)
from tastemate.sources.tables import create_literal_table

# Number of movies and users passed to a single call of the scoring function.
_MOVIES_PER_BLOCK = 8_192
_USERS_PER_BLOCK = 20_000

# Approximate number of vectorized scores computed in the time Spark takes to process one row.
_SCORES_PER_ROW = 200


def recommend_by_factors(
    model: FactorModel,
    rated: DataFrame,
    catalogue: DataFrame,
    n: int = DEFAULT_TOP_N,
    block_movies: int = _MOVIES_PER_BLOCK,
) -> DataFrame:
    """Return each user's top ``n`` catalogue movies as ``user_id, place, movie_id, prediction``.

    Pairs in ``rated`` and movies unknown to the model are excluded.
    """
    users = model.users.select(
        "user_id",
        "user_factors",
        *alias_columns(reach=length("user_factors"), bar=lit(float("-inf"))),
    )
    n_users, mean_user_norm = users.agg(count("*"), avg("reach")).first()
    movies = model.movies.join(catalogue, "movie_id", "left_semi")
    movies = movies.withColumn("length", length("movie_factors"))
    priority = hypot(
        greatest("movie_offset", lit(0.0)), lit(mean_user_norm) * col("length")
    )
    ranked = with_running_total(
        movies.withColumn("one", lit(1)), [priority.desc(), "movie_id"], "one"
    )
    movies, n_movies = materialize_with_count(
        ranked.selectExpr("*", f"(running_total - 1) DIV {block_movies} AS block")
    )

    top_n = create_literal_table(
        rated.sparkSession,
        [],
        "user_id bigint, movie_id bigint, score double, place int",
    )
    pending = range(math.ceil(n_movies / block_movies))
    while n_users and pending:
        blocks = pending[: pending.start + 1]
        pending = pending[pending.start + 1 :]
        candidates = union_frames(
            [
                top_n.drop("place"),
                _score_block_group(users, n_users, rated, movies, blocks, n),
            ]
        )
        top_n = replace_materialized(
            top_n,
            top_per_group(candidates, ["user_id"], [desc("score"), "movie_id"], n),
        )
        if pending:
            unscored = movies.filter(col("block") >= pending.start)
            users = replace_materialized(
                users,
                _filter_improvable_users(users, top_n.filter(f"place = {n}"), unscored),
            )
            n_users = users.count()
    drop_scratch_tables(users, movies)
    prediction = clip_rating(
        lit(model.global_mean) + col("user_offset") + col("score")
    ).alias("prediction")
    return top_n.join(model.users, "user_id").select(
        "user_id", "place", "movie_id", prediction
    )


def _score_block_group(
    users: DataFrame,
    n_users: int,
    rated: DataFrame,
    movies: DataFrame,
    blocks: range,
    n: int,
) -> DataFrame:
    """Return each user's top ``n`` movies per block. Each (user group, movie block) tile is scored in one task."""
    n_tasks = choose_task_count(
        users.sparkSession, n_users * len(blocks) * _MOVIES_PER_BLOCK / _SCORES_PER_ROW
    )
    n_groups = max(
        math.ceil(n_users / _USERS_PER_BLOCK), math.ceil(n_tasks / len(blocks))
    )
    movies = movies.filter(col("block").between(blocks[0], blocks[-1]))
    rated_by_block = salted_join(
        rated.select(*PAIR_KEYS), movies.select("movie_id", "block"), "movie_id"
    )
    rated_by_block = rated_by_block.groupBy("user_id", "block").agg(
        collect_set("movie_id").alias("rated")
    )
    user_tiles = users.selectExpr(
        "*", f"explode(sequence({blocks[0]}L, {blocks[-1]}L)) AS block"
    )
    user_tiles = user_tiles.join(
        rated_by_block, ["user_id", "block"], "left"
    ).selectExpr(
        f"block * {n_groups} + pmod(xxhash64(user_id), {n_groups}) AS tile",
        *users.columns,
        "coalesce(rated, array()) AS rated",
    )
    tile_expr = (
        f"explode(sequence(block * {n_groups}, (block + 1) * {n_groups} - 1)) AS tile"
    )
    movie_tiles = movies.selectExpr(
        tile_expr, "movie_id", "movie_offset", "movie_factors"
    )

    def score_tile(users: pa.Table, movies: pa.Table) -> pa.Table:
        return top_n_in_block(users, movies, n)

    user_tiles, movie_tiles = (
        df.toDF(*df.columns).repartition(n_tasks, "tile")
        for df in (user_tiles, movie_tiles)
    )
    cogrouped = user_tiles.groupBy("tile").cogroup(movie_tiles.groupBy("tile"))
    return cogrouped.applyInArrow(
        score_tile, "user_id bigint, movie_id bigint, score double"
    )


def _filter_improvable_users(
    users: DataFrame, nth_scores: DataFrame, movies: DataFrame
) -> DataFrame:
    """Keep the users for whom one of ``movies`` could reach their N-th best score, which is tracked in ``bar``.

    The upper bound is computed from at most 65 buckets of movies by vector norm, using each bucket's maximum
    offset and norm.
    """
    norm_bucket = expr("least(greatest(ceil(4 * log2(length + 1e-9)), -40), 24)")
    bucket_maxima = movies.groupBy(norm_bucket).max("movie_offset", "length").collect()
    upper_bounds = ", ".join(
        f"{max_offset!r}d + {max_norm!r}d * reach"
        for _, max_offset, max_norm in bucket_maxima
    )
    with_threshold = users.join(
        nth_scores.select("user_id", "score"), "user_id", "left"
    )
    with_threshold = with_threshold.withColumn("bar", greatest("bar", "score")).drop(
        "score"
    )
    return with_threshold.filter(f"bar <= array_max(array({upper_bounds}))")
