"""Algorithms on the directed graph from users to their nearest neighbours.

``neighbours`` is always a table of at most ``k`` neighbours per user, all with positive similarity. In-degree is
unbounded, so the neighbour side is only used in aggregations and salted joins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, mode, zeroifnull

from tastemate.operators.components import find_component_roots
from tastemate.operators.frames import alias_columns
from tastemate.operators.matrix import RatingMatrix
from tastemate.operators.skew import repeated_join, with_key_totals
from tastemate.sources.scratch import (
    materialize,
    drop_scratch_tables,
    replace_materialized,
)
from tastemate.sources.tables import create_literal_table

# Number of iterations between checkpoints, which truncate the lineage.
_CHECKPOINT_INTERVAL = 5


def find_mutual_links(neighbours: DataFrame) -> DataFrame:
    """Return the edges ``a, b``, with ``a < b``, between users who are each other's neighbours."""
    pairs = neighbours.selectExpr(
        "least(user_id, neighbour_id) AS a", "greatest(user_id, neighbour_id) AS b"
    )
    return pairs.groupBy("a", "b").count().filter("count = 2").drop("count")


def connected_components(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``user_id, component_id, component_size`` for undirected edges ``a, b``. The id is the lowest member id."""
    members = users.join(
        find_component_roots(edges).toDF("user_id", "root"), "user_id", "left"
    )
    members = materialize(
        members.selectExpr("user_id", "coalesce(root, user_id) AS root")
    )
    aggregates = {"component_id": F.min("user_id"), "component_size": count("*")}
    return with_key_totals(
        members, "root", lambda df, attach: attach(df, **aggregates)
    ).drop("root")


def influence(
    matrix: RatingMatrix,
    neighbours: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return ``user_id, influence, n_followers`` using similarity-weighted PageRank. The scores sum to 1.

    Each score is a uniform base score plus contributions from the user's followers. Similarity is symmetric, so
    users without neighbours have no followers and hold only the base score. The mass that these dangling nodes
    redistribute to all users is therefore known without reading the scores.
    """
    edge_weight = col("similarity") / F.sum("similarity").over(
        Window.partitionBy("user_id")
    )
    edges = materialize(
        neighbours.select(
            "user_id", "neighbour_id", "place", edge_weight.alias("share")
        )
    )
    n_users = max(matrix.n_users, 1)
    n_isolated = matrix.n_users - edges.filter("place = 1").count()
    base_score = 1 / n_users
    contributions = checkpoint = create_literal_table(
        edges.sparkSession, [], "user_id bigint, received double, n_followers bigint"
    )
    with repeated_join(edges.drop("place"), "user_id") as join_edges:
        for iteration in range(1, iterations + 1):
            score = base_score + damping * zeroifnull("received")
            by_target = join_edges(contributions, "left").groupBy(
                col("neighbour_id").alias("user_id")
            )
            contributions = by_target.agg(
                *alias_columns(
                    received=F.sum(score * col("share")), n_followers=count("*")
                )
            )
            base_score = (1 - damping + damping * n_isolated * base_score) / n_users
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                contributions = checkpoint = replace_materialized(
                    checkpoint, contributions
                )
    drop_scratch_tables(edges)
    scored = (
        matrix.users.select("user_id").join(contributions, "user_id", "left").fillna(0)
    )
    return scored.select(
        "user_id",
        (base_score + damping * col("received")).alias("influence"),
        "n_followers",
    )


def label_communities(
    users: DataFrame, neighbours: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return ``user_id, community_id, community_size`` using label propagation.

    Each user's initial label is their own id. In each iteration, all users synchronously adopt the most frequent
    label among themselves and their neighbours, breaking ties by lowest label.
    """
    self_loops = users.selectExpr("user_id AS voter", "user_id AS listener")
    edges = materialize(self_loops.union(neighbours.select("neighbour_id", "user_id")))
    labels = checkpoint = self_loops.toDF("voter", "label")
    with repeated_join(edges, "voter") as join_edges:
        for iteration in range(1, iterations + 1):
            by_target = join_edges(labels).repartition("listener").groupBy("listener")
            labels = by_target.agg(mode("label", deterministic=True)).toDF(
                "voter", "label"
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                labels = checkpoint = replace_materialized(checkpoint, labels)
    drop_scratch_tables(edges)
    members = labels.toDF("user_id", "community_id")
    return with_key_totals(
        members,
        "community_id",
        lambda df, attach: attach(df, community_size=count("*")),
    )
