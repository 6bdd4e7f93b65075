"""Ratings partitioned into blocks by user or by movie, for iterative training of a large factor model.

Aggregating normal equations across tasks shuffles a matrix for nearly every rating. Here they are aggregated within a
block, so an iteration only shuffles the other side's factor vectors, once to each block that needs them. Clustering
related ids keeps the number of those blocks small.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tastemate.kernels.linear import parcels
from tastemate.operators.flocks import assign_row_groups, with_key_clusters
from tastemate.operators.frames import alias_columns, union_frames
from tastemate.operators.skew import HotKeys, find_hot_keys_from_counts, salted_join
from tastemate.session import Limits, core_count
from tastemate.sources.scratch import materialize, drop_scratch_tables, scratch_scope

SOLUTION_SCHEMA = "vector array<double>, penalty_share double, loss double"

# Maps the factor vectors of one side to the optimal vectors of the other.
Solver = Callable[[DataFrame], DataFrame]

# Maps a block's ratings and the packed factor vectors it received to the block's optimal vectors.
BlockKernel = Callable[[pa.Table, pa.Table], pa.Table]


class BlockedSide(NamedTuple):
    """The partitioning of users or movies: the id column, a materialized id-to-``block`` table, and the hot keys."""

    key: str
    blocks: DataFrame
    n_blocks: int
    hot: HotKeys

    @property
    def is_hot(self) -> Column:
        return self.hot.matches if self.hot else lit(False)


def assign_blocks(
    ratings: DataFrame, n_ratings: int
) -> tuple[BlockedSide, BlockedSide]:
    """Partition the users and the movies into blocks by their row group (``flock``)."""
    spark = ratings.sparkSession
    n_cores = core_count(ratings.sparkSession)
    n_blocks = n_cores * math.ceil(n_ratings / Limits.of(spark).block_entries / n_cores)

    def build_row_groups(
        key: str, other_key: str, key_clusters: DataFrame
    ) -> DataFrame:
        entries = ratings.selectExpr(f"{key} AS row", f"{other_key} AS key")
        row_groups = assign_row_groups(
            entries,
            key_clusters.selectExpr("key", "n_left", "home", "1 AS weight"),
            n_ratings / n_blocks / 3,
        )
        return materialize(
            row_groups.selectExpr(f"row AS {key}", "work AS n_ratings", "flock")
        )

    def build_side(key: str, row_groups: DataFrame) -> BlockedSide:
        assignments = row_groups.selectExpr(key, f"pmod(flock, {n_blocks}) AS block")
        return BlockedSide(
            key,
            assignments,
            n_blocks,
            find_hot_keys_from_counts(row_groups, key, "n_ratings"),
        )

    with scratch_scope(spark) as retain:
        entries = ratings.selectExpr("user_id AS row", "movie_id AS key")
        key_counts = materialize(entries.groupBy("key").count()).selectExpr(
            "key", "count AS n_left", "count AS weight"
        )
        users = retain(
            build_row_groups(
                "user_id", "movie_id", with_key_clusters(entries, key_counts)
            )
        )
        movies = retain(
            build_row_groups("movie_id", "user_id", users.toDF("key", "n_left", "home"))
        )
    return build_side("user_id", users), build_side("movie_id", movies)


@contextmanager
def block_solver(
    ratings: DataFrame,
    own: BlockedSide,
    others: BlockedSide,
    solve_whole: BlockKernel,
    solve_hot: Callable[..., DataFrame],
) -> Iterator[tuple[Solver, DataFrame]]:
    """Yield the solver for one side and the routing table for its ids. The ratings are shuffled and cached once.

    Solvers accept and return vectors with their routing columns, so an iteration needs no join. ``targets`` lists the
    other side's blocks that hold an id's ``n_sent`` ratings; ``hot_ratings`` holds the rest, which belong to that
    side's hot keys.
    """
    key = own.key
    other_key = others.key
    n_blocks = own.n_blocks
    routed_ratings = salted_join(
        ratings, others.blocks.toDF(other_key, "target"), other_key, hot=others.hot
    )
    rating = struct(other_key, "centred")
    routing_aggs = alias_columns(
        targets=collect_set(when(~others.is_hot, col("target"))),
        n_sent=count_if(~others.is_hot),
        hot_ratings=collect_list(when(others.is_hot, rating)),
    )
    hot_routes = materialize(
        routed_ratings.filter(own.is_hot).groupBy(key).agg(*routing_aggs)
    )
    grouped = (
        routed_ratings.filter(~own.is_hot)
        .repartition(key)
        .groupBy(key)
        .agg(*routing_aggs, collect_list(rating).alias("all"))
    )
    grouped = grouped.withColumns(
        {"partners": col(f"all.{other_key}"), "centred": col("all.centred")}
    ).drop("all")
    partitioned = (
        grouped.join(own.blocks, key)
        .repartitionById(n_blocks, "block")
        .sortWithinPartitions("block", key)
        .persist()
    )
    routes = partitioned.select(*hot_routes.columns)
    schema = StructType([*routes.schema, *StructType.fromDDL(SOLUTION_SCHEMA)])

    def solve(vectors: DataFrame) -> DataFrame:
        messages = vectors.select(
            other_key, "vector", "penalty_share", "targets", "n_sent"
        )
        messages = messages.mapInArrow(
            partial(parcels, key=other_key),
            "block int, size int, planes array<binary>, penalty double",
        )
        sides = partitioned, messages.repartitionById(n_blocks, "block")
        ratings_by_block, messages_by_block = (
            side.toDF(*side.columns).groupBy("block") for side in sides
        )
        solved = ratings_by_block.cogroup(messages_by_block).applyInArrow(
            solve_whole, schema
        )
        if not own.hot:
            return solved
        hot_ratings = vectors.select("vector", "penalty_share", inline("hot_ratings"))
        return union_frames([solved, solve_hot(hot_ratings, key).join(hot_routes, key)])

    try:
        partitioned.count()
        yield solve, union_frames([routes, hot_routes])
    finally:
        partitioned.unpersist()
        drop_scratch_tables(hot_routes)
