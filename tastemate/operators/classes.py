"""Aggregate votes and similarity statistics over all raters of popular movies without enumerating every user pair.

Most of these pairs have no other movie in common, so their score depends only on the two users' entries in the hot
posting lists. Users with identical entries there form an *equivalence class*. For the Jaccard index, a class is a
bitmask of liked popular movies plus a set size, so the number of classes does not grow with the number of users. For
cosine similarity, a sum over the users who rated only one popular movie *factors* into the row's weight times the sum
of their weights, so all those with the same sign form one class even if their weights differ. The remaining classes
are compared as dense matrices, with one value per class pair instead of one per pair and movie.

The few pairs with more in common are found through their other keys, and the totals are corrected by the difference.
"""

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, first, lit, pmod, xxhash64

from tastemate.kernels.blocks import STATS_COLUMNS, ProductRequest
from tastemate.kernels.classes import (
    STATS_SCHEMA,
    VOTES_SCHEMA,
    class_tally,
    class_votes,
)
from tastemate.kernels.scoring import ScoringSpec, cosine
from tastemate.operators.frames import alias_columns, union_frames
from tastemate.operators.heads import build_cut_profiles, drop_posting_lists
from tastemate.operators.products import Product
from tastemate.operators.skew import salted_join
from tastemate.operators.tiles import in_tiles, choose_row_block_count, owner_size_agg
from tastemate.session import Limits, run_in_parallel
from tastemate.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# The number of hot keys is capped because every entry in the other posting lists carries one value per hot key.
MAX_CLASS_KEYS = 32

# Tolerance for a zero weight. The residual left when corrections fully cancel a weight is far below this.
_NO_WEIGHT = 1e-10

# Minimum magnitude at which two weights give a cosine that does not round to 0. Smaller weights are not factored.
_FAINT = 1e-4

# Class pairs per task, sized so that a failed task is cheap to retry.
_TILE_PAIRS = 500_000_000


def probe_by_classes(
    product: Product, request: ProductRequest, keys: list[int]
) -> DataFrame:
    """Return one aggregated record per probe. Each probe must be on ``keys``, and its row must have one of them too.

    Factored sums use unrounded cosines, so they may differ by half a unit in the last decimal place per voter.
    """
    partial_totals = run_in_parallel(
        product.left.sparkSession,
        lambda: _aggregate_class_votes(product, request, keys),
        lambda: _compute_vote_corrections(product, request, keys),
    )
    totals = (
        union_frames(partial_totals)
        .groupBy("row", "key")
        .agg(*alias_columns(score=F.sum("weight"), weighted=F.sum("weighted")))
    )
    output_columns = {
        "col": expr("bigint(NULL)"),
        "variant": expr("0L"),
        request.combine: expr("weighted / score"),
    }
    return (
        totals.filter(col("score") > _NO_WEIGHT)
        .withColumns(output_columns)
        .select(*request.columns)
    )


def tally_by_classes(product: Product, keys: list[int]) -> DataFrame:
    """Compute cosine statistics (``STATS_COLUMNS``) per ``n_common`` for a product with the same users on both sides."""
    request = ProductRequest(ScoringSpec(cosine, measure=cosine), [], tally=True)

    def scale_stats(factor: int, stats: DataFrame) -> DataFrame:
        return stats.select(
            "n_common",
            *((factor * col(name)).alias(name) for name in STATS_COLUMNS[1:]),
        )

    def compute_hot_key_stats() -> DataFrame:
        """Compute statistics from the hot keys only. Each pair is counted twice."""
        profiles = materialize(_build_profiles(product.right, "col", "right", keys))
        return _map_class_tiles(
            _build_row_classes(profiles),
            profiles,
            len(keys),
            True,
            class_tally,
            STATS_SCHEMA,
        )

    def compute_corrections() -> DataFrame:
        pruned = drop_posting_lists(product, keys)
        hot_only = replace(
            pruned, right=pruned.right.withColumn("right_value", expr("double(NULL)"))
        )
        return union_frames(
            [
                scale_stats(2, pruned.compute(request)),
                scale_stats(-2, hot_only.compute(request)),
            ]
        )

    doubled_stats = union_frames(
        run_in_parallel(
            product.left.sparkSession, compute_hot_key_stats, compute_corrections
        )
    )
    halved_sums = (
        f"sum({name}) {'div' if dtype == 'bigint' else '/'} 2 AS {name}"
        for name, dtype in doubled_stats.dtypes[1:]
    )
    return (
        doubled_stats.groupBy("n_common")
        .agg(*map(expr, halved_sums))
        .filter("n_pairs > 0")
    )


def _build_profiles(
    entries: DataFrame, owner: str, side: str, keys: list[int], vote_expr: str = "0d"
) -> DataFrame:
    """Pivot entries on ``keys`` into one row per owner, with ``size`` and per-key arrays ``vector`` and ``opinions``."""

    def pivot_by_key(value_expr: str) -> Column:
        return expr(
            f"array({', '.join(f'max(if(key = {key}, {value_expr}, NULL))' for key in keys)})"
        )

    aggs = alias_columns(
        size=owner_size_agg(entries, side),
        vector=pivot_by_key(f"{side}_value"),
        opinions=pivot_by_key(vote_expr),
    )
    return (
        entries.filter(col("key").isin(keys))
        .groupBy(owner)
        .agg(*aggs)
        .withColumn("content", _class_signature("vector"))
    )


def _class_signature(vector: str) -> Column:
    """Serialize the size and vector shared by a class's members into a join key that can be salted."""
    return expr(f"binary(to_json(struct(size, {vector} AS vector)))")


def _build_row_classes(rows: DataFrame) -> tuple[DataFrame, dict[bool, int]]:
    """Return the materialized row classes, and class counts keyed by whether they contain a near-zero weight."""
    aggs = alias_columns(
        size=first("size"), vector=first("vector"), n_members=count("*")
    )
    has_tiny_weight = expr(
        f"exists(vector, value -> value != 0 AND abs(value) < {_FAINT}) IS TRUE"
    )
    classes = rows.groupBy("content").agg(*aggs).withColumn("is_faint", has_tiny_weight)
    classes, counts = materialize_with_metrics(
        classes, all=count("*"), faint=count_if("is_faint")
    )
    return classes, {False: counts["all"] - counts["faint"], True: counts["faint"]}


def _build_column_classes(columns: DataFrame, n_keys: int, factored: bool) -> DataFrame:
    """Group column profiles into classes, with the members' mean ``vector`` and per-key sum of ``opinions``.

    In a factored class, each member's ``opinions`` are scaled by the ratio of its weight to the class mean.
    """
    is_factorable = (
        f"size(array_compact(vector)) = 1 AND abs(array_max(vector)) >= {_FAINT}"
        if factored
        else "false"
    )
    signature = _class_signature(
        f"if({is_factorable}, transform(vector, value -> 2 * sign(value)), vector)"
    )
    members = columns.withColumns(
        {
            "content": signature,
            "pull": expr(f"if({is_factorable}, array_max(vector), 1d)"),
        }
    )

    def aggregate_per_key(agg_template: str) -> Column:
        return expr(
            f"array({', '.join(agg_template.format(index) for index in range(n_keys))})"
        )

    aggs = alias_columns(
        size=first("size"),
        n_members=count("*"),
        is_mixed=expr("min(pull) < max(pull)"),
        vector=aggregate_per_key(
            "if(min(pull) < max(pull), avg(vector[{0}]), max(vector[{0}]))"
        ),
        opinions=aggregate_per_key("zeroifnull(sum(pull * opinions[{0}]) / avg(pull))"),
    )
    return members.groupBy("content").agg(*aggs)


def _map_class_tiles(
    row_classes: tuple[DataFrame, dict[bool, int]],
    columns: DataFrame,
    n_keys: int,
    allow_factoring: bool,
    kernel: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to tiles that cover each pair of row class and column class exactly once."""
    spark, (rows, n_rows) = columns.sparkSession, row_classes
    side = max(Limits.of(spark).block_entries // (4 * n_keys), 1)

    def map_tiles(has_tiny_weight: bool) -> DataFrame:
        classes, n_classes = materialize_with_count(
            _build_column_classes(
                columns, n_keys, allow_factoring and not has_tiny_weight
            )
        )
        n_shards = max(math.ceil(n_classes / side), 1)
        n_pairs = n_rows[has_tiny_weight] * n_classes
        n_blocks = choose_row_block_count(
            spark, n_shards, n_rows[has_tiny_weight] / side, n_pairs / _TILE_PAIRS
        )
        return in_tiles(
            rows.filter(col("is_faint") == has_tiny_weight),
            n_blocks,
            classes,
            n_shards,
            kernel,
            schema,
        )

    return (
        union_frames([map_tiles(False), map_tiles(True)])
        if n_rows[True]
        else map_tiles(False)
    )


def _aggregate_class_votes(
    product: Product, request: ProductRequest, keys: list[int]
) -> DataFrame:
    """Sum the votes for each probe using only the hot keys, without excluding self-pairs."""
    rows, columns = run_in_parallel(
        product.left.sparkSession,
        lambda: materialize(_build_profiles(product.terms, "row", "left", keys)),
        lambda: materialize(
            _build_profiles(product.right, "col", "right", keys, request.combine)
        ),
    )
    kernel = partial(class_votes, request.scoring.score, keys)
    allow_factoring = request.scoring.measure is cosine
    totals = _map_class_tiles(
        _build_row_classes(rows),
        columns,
        len(keys),
        allow_factoring,
        kernel,
        VOTES_SCHEMA,
    )
    totals = totals.groupBy("content", "key").agg(
        *alias_columns(weight=F.sum("weight"), weighted=F.sum("weighted"))
    )
    probes = materialize(
        product.probes.select("row", "key").join(rows.select("row", "content"), "row")
    )
    return salted_join(probes, materialize(totals), ["content", "key"]).drop("content")


def _compute_vote_corrections(
    product: Product, request: ProductRequest, keys: list[int]
) -> DataFrame:
    """Return the exact vote minus the hot-key-only vote for self-pairs and for pairs that share another key."""
    pruned = drop_posting_lists(Product(product.terms, product.right), keys)
    is_hot_key = col("key").isin(keys)
    rows = build_cut_profiles(product.terms.filter(is_hot_key), "row", "left", keys)
    columns = build_cut_profiles(product.right.filter(is_hot_key), "col", "right", keys)
    n_buckets = product.load.n_right
    first_unused_key = product.unused_keys(n_buckets)

    def add_synthetic_key(profiles: DataFrame, owner: str) -> DataFrame:
        return profiles.withColumn(
            "key", pmod(xxhash64(owner), lit(n_buckets)) + first_unused_key
        )

    left = union_frames(
        [
            pruned.left,
            materialize(
                add_synthetic_key(rows, "row").withColumn("left_value", lit(0.0))
            ),
        ]
    )
    right = union_frames(
        [
            pruned.right,
            materialize(
                add_synthetic_key(columns, "col").withColumn("stand_in", lit(0))
            ),
        ]
    )
    score_request = ProductRequest(
        request.scoring, ["row", "col", "score", "cut_score"]
    )
    pairs_to_correct = materialize(
        replace(pruned, left=left, right=right)
        .compute(score_request)
        .filter("score != cut_score")
    )
    vote_values = product.right.filter(is_hot_key).select("key", "col", request.combine)
    votes = salted_join(
        pairs_to_correct, product.probes.select("row", "key"), "row"
    ).join(vote_values, ["key", "col"])
    deltas = (
        "abs(score) - abs(cut_score) AS weight",
        f"(score - cut_score) * {request.combine} AS weighted",
    )
    return votes.selectExpr("row", "key", *deltas)
