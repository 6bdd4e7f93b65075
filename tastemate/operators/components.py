"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastemate.kernels.forest import block_roots
from tastemate.operators.skew import find_hot_keys, salted_join
from tastemate.session import Limits
from tastemate.sources.scratch import (
    materialize,
    materialize_with_count,
    drop_scratch_tables,
    scratch_scope,
)


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Return a materialized ``node, root`` table for the undirected edges ``a, b``. Connected nodes share a root.

    Each iteration merges every node into the lowest-hashed node among itself and its neighbours, using a new seed.
    This randomized contraction shrinks any graph by a constant factor in expectation, so even long chains need few
    iterations. Once at most ``Limits.hot_key_rows`` edges remain, a single task finishes them to avoid more shuffles.
    """
    spark = edge_list.sparkSession
    with scratch_scope(spark) as retain:
        edges, n_edges = materialize_with_count(
            edge_list.selectExpr("stack(2, a, b, b, a) AS (node, partner)")
        )
        leader_mappings = []
        while n_edges > Limits.of(spark).hot_key_rows:
            leaders = materialize(_select_leaders(edges, seed=len(leader_mappings)))
            leader_mappings.append(leaders)
            contracted_edges, n_edges = materialize_with_count(
                _contract_edges(edges, leaders)
            )
            drop_scratch_tables(edges)
            edges = contracted_edges

        roots = edges.coalesce(1).mapInArrow(block_roots, "leader bigint, root bigint")
        for leaders in reversed(leader_mappings):
            leaders_with_roots = salted_join(leaders, roots, "leader", "left")
            roots = leaders_with_roots.selectExpr(
                "node", "coalesce(root, leader)"
            ).toDF("leader", "root")
        return retain(materialize(roots.toDF("node", "root")))


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_neighbour = expr(f"min_by(partner, xxhash64({seed}, partner)) AS partner")
    leader_expr = f"if(xxhash64({seed}, node) < xxhash64({seed}, partner), node, partner) AS leader"
    return edges.groupBy("node").agg(min_neighbour).selectExpr("node", leader_expr)


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    # Edges are stored in both directions, so both endpoint columns have the same hot keys.
    hot_keys = find_hot_keys(edges, "node")
    for _ in range(2):
        edges = (
            salted_join(edges, leaders, "node", hot=hot_keys)
            .select("partner", "leader")
            .toDF("node", "partner")
        )
    return edges.filter("node != partner").distinct()
