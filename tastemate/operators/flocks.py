"""Cluster the rows of a sparse matrix into row groups (``flock``) that have many keys in common.

A key's data is sent once to every block that needs it, so co-locating its rows in fewer blocks reduces the shuffle.
Row groups come from one step of label propagation. They affect where a row is computed, never its result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, mode, struct

from tastemate.operators.frames import hash_sample
from tastemate.operators.skew import (
    find_hot_keys_from_counts,
    salted_join,
    with_key_totals,
)
from tastemate.sources.scratch import materialize, scratch_scope

# Fraction of rows sampled to vote on the clusters of their keys.
_VOTING_SHARE = 0.25

# A cluster's workload is shuffled with every entry, so it is rounded up to this many steps per row group to compress well.
_STEPS = 8


def with_key_clusters(entries: DataFrame, key_stats: DataFrame) -> DataFrame:
    """Add the cluster id ``home`` to the materialized table ``key, n_left, weight``.

    ``n_left`` is the number of ``entries`` with that key. A row's *anchor* is its highest-weight key. Each key is
    labelled with the most frequent anchor among its rows, and its cluster is that anchor's own label.
    """
    with scratch_scope(entries.sparkSession) as keep:
        sample = hash_sample(entries.select("row", "key"), ["row"], _VOTING_SHARE)
        sample = materialize(
            salted_join(sample, key_stats.select("key", "weight"), "key")
        )
        anchor = F.max(struct("weight", "key"))
        with_anchors = with_key_totals(
            sample, "row", lambda df, attach: attach(df, anchor=anchor)
        )
        votes = with_anchors.groupBy("key", "anchor").count().groupBy("key")
        key_labels = materialize(
            votes.agg(expr("max(struct(count, anchor)).anchor.key AS anchor"))
        )
        clusters = salted_join(
            key_labels, key_labels.toDF("anchor", "home"), "anchor"
        ).drop("anchor")
        return keep(
            materialize(
                key_stats.join(clusters, "key", "left").withColumn(
                    "home", coalesce("home", "key")
                )
            )
        )


def refine_key_clusters(entries: DataFrame, clusters: DataFrame) -> DataFrame:
    """Run one more voting round on ``clusters`` and materialize the result. ``entries`` must have no hot rows.

    The popular keys of a community tend to end up in separate clusters. This reassigns each key to the most frequent
    dominant cluster among its rows.
    """
    sample = hash_sample(entries.select("row", "key"), ["row"], _VOTING_SHARE)
    clustered = salted_join(
        sample,
        clusters.select("key", "home"),
        "key",
        hot=find_hot_keys_from_counts(clusters, "key", "n_left"),
    )
    dominant_cluster = mode("home", deterministic=True).over(Window.partitionBy("row"))
    votes = (
        clustered.withColumn("main", dominant_cluster)
        .groupBy("key", "main")
        .count()
        .groupBy("key")
    )
    reassigned = clusters.join(
        votes.agg(expr("max(struct(count, main)).main AS main")), "key", "left"
    )
    return materialize(
        reassigned.withColumn("home", coalesce("main", "home")).drop("main")
    )


def assign_row_groups(
    entries: DataFrame, clusters: DataFrame, max_group_work: float
) -> DataFrame:
    """Return ``row, work, flock``: each row's total weight and a row group in the cluster that contributes most to it.

    Each cluster is hash-partitioned into enough groups to keep the expected work per group within ``max_group_work``.
    Its rows' shares sum to at most the work of its keys, so the group count is known before rows are assigned.
    """
    cluster_size = F.sum(col("n_left") / max_group_work * col("weight"))
    with_sizes = with_key_totals(
        clusters, "home", lambda df, attach: attach(df, size=cluster_size)
    )
    with_sizes = with_sizes.selectExpr(
        "key", "weight", "home", f"ceil(size * {_STEPS}) AS steps"
    )
    clustered = salted_join(
        entries.select("row", "key"),
        with_sizes,
        "key",
        hot=find_hot_keys_from_counts(clusters, "key", "n_left"),
    )
    shares = clustered.groupBy("row", "home", "steps").agg(
        F.sum("weight").alias("share")
    )
    row_totals = shares.groupBy("row").agg(
        expr("sum(share) AS work"), expr("max(struct(share, home, steps)) AS main")
    )
    bucket_sql = f"pmod(xxhash64(row), ceil(main.steps / {_STEPS} * work / main.share))"
    return row_totals.selectExpr(
        "row", "work", f"hash(main.home, {bucket_sql}) AS flock"
    )
