"""User similarity search for when popular movies make comparing all co-raters too expensive.

Both searches prune the raters of popular movies, generate candidate pairs from the rest, and compute the exact
similarity only for those candidates. Verifying a pair costs far more than a multiplication in a block, so each
search first estimates whether pruning saves work, and otherwise falls back to comparing all co-raters.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tastemate.constants import DEFAULT_K
from tastemate.kernels.blocks import ProductRequest
from tastemate.kernels.scoring import ScoringSpec, geometric_mean, may_reach
from tastemate.operators.frames import hash_sample, alias_columns
from tastemate.operators.matrix import RatingMatrix
from tastemate.operators.neighbours import Neighbourhood, nearest_neighbours
from tastemate.operators.products import Product
from tastemate.operators.pruning import find_dominant_keys
from tastemate.operators.ranking import top_per_group
from tastemate.operators.similarity import (
    Similarity,
    cosine_similarity,
    jaccard_similarity,
    similarity_of,
)
from tastemate.operators.skew import salted_join
from tastemate.operators.workload import Workload
from tastemate.sources.scratch import materialize

# Keeps the contribution of a user's pruned movies below the threshold even after similarities are rounded.
_SPARE_MARGIN = 1e-6


@dataclass(frozen=True)
class PruningConfig:
    """Settings that control when and how much to prune.

    Attributes:
        list_length: Movies with up to this many raters are never pruned.
        lookup_cost: Cost of looking up one rating for a candidate pair, in multiplications.
        candidates_per_place: Number of candidates per requested neighbour.
        trial_users: Number of users sampled to estimate recall or the candidate count.
    """

    list_length: int = 256
    lookup_cost: float = 5.0
    candidates_per_place: int = 3
    trial_users: int = 300

    def pays(self, workload: Workload, n_lookups: float = 0.0) -> bool:
        """Return whether truncating all posting lists to ``list_length`` would halve the work, including lookups."""
        budget = workload.work / 2 - self.lookup_cost * n_lookups
        if workload.longest <= 2 * self.list_length or budget <= 0:
            return False
        return (
            workload.keys.selectExpr(
                f"sum(double(n_left) * least(n_right, {self.list_length}))"
            ).first()[0]
            <= budget
        )


def find_similar_cosine_pairs(
    matrix: RatingMatrix, threshold: float, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return ``user_a < user_b, similarity`` for pairs whose cosine similarity is at least a positive ``threshold``."""
    return _find_similar_pairs(
        cosine_similarity(matrix), threshold, config, "sqrt(squares)", geometric_mean
    )


def find_similar_jaccard_pairs(
    matrix: RatingMatrix, threshold: float, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return ``user_a < user_b, similarity`` for pairs whose Jaccard index is at least a positive ``threshold``."""
    return _find_similar_pairs(
        jaccard_similarity(matrix),
        threshold,
        config,
        "squares / all_squares",
        np.minimum,
    )


def _find_similar_pairs(
    similarity: Similarity,
    threshold: float,
    config: PruningConfig,
    reach: str,
    largest_dot: Callable,
) -> DataFrame:
    """Find similar pairs by prefix filtering (Bayardo, Ma and Srikant, 2007), which has no false negatives.

    Each user's most popular movies are pruned as long as those alone cannot reach the threshold, so every qualifying
    pair still shares a movie. ``reach`` is a SQL upper bound on their contribution, in terms of their sum of
    ``squares`` and the user's ``all_squares``. ``largest_dot`` bounds a dot product given two sums of squares.
    """
    if threshold <= 0:
        raise ValueError(f"The threshold must be positive, not {threshold}.")

    def compute_pairs(product: Product, bound_fn: Callable | None) -> DataFrame:
        score_fn = partial(
            may_reach, similarity.measure, threshold=threshold, largest_dot=bound_fn
        )
        return product.compute(
            ProductRequest(ScoringSpec(score_fn), ["row", "col", "score"])
        ).toDF("user_a", "user_b", "similarity")

    full_product = similarity.product
    if config.pays(full_product.load):
        pruned = _prune_popular_movies(
            full_product, config.list_length, f"{reach} < {threshold - _SPARE_MARGIN}"
        )
        sample_fraction = min(config.trial_users / similarity.n_users, 1.0)
        sample_pairs = compute_pairs(
            replace(pruned, left=hash_sample(pruned.left, ["row"], sample_fraction)),
            largest_dot,
        )
        n_lookups = (
            sample_pairs.count()
            / sample_fraction
            * full_product.load.n_left
            / similarity.n_users
        )
        if pruned.load.work + config.lookup_cost * n_lookups < full_product.load.work:
            candidates = materialize(
                compute_pairs(pruned, largest_dot).drop("similarity")
            )
            return similarity_of(similarity, candidates).filter(
                col("similarity") >= threshold
            )
    return compute_pairs(full_product, None)


def _prune_popular_movies(
    product: Product, list_length: int, prune_condition: str
) -> Product:
    """Drop each user's popularity bands that match ``prune_condition`` from a self-product, most popular first.

    Both sides get the user's sums of squares over the pruned (``spare``) movies and over all ``popular`` ones.
    """
    popular = product.load.keys.filter(col("n_right") > list_length)
    bands = popular.selectExpr("key", "ceil(4 * log2(n_right)) AS band")
    entries = materialize(
        salted_join(product.right, bands, "key", "left").fillna({"band": 0})
    )
    user_window = Window.partitionBy("col")
    band_totals = entries.groupBy("col", "band").agg(
        expr("sum(right_value * right_value) AS band_squares")
    )
    running_totals = band_totals.withColumns(
        {
            "squares": F.sum("band_squares").over(user_window.orderBy(desc("band"))),
            "all_squares": F.sum("band_squares").over(user_window),
        }
    )
    cutoff_aggs = alias_columns(
        first_spare=expr(f"min(band) FILTER (WHERE {prune_condition})"),
        right_spare=expr(f"max(if({prune_condition}, squares, 0))"),
        right_popular=F.max("squares"),
    )
    with_cutoffs = salted_join(
        entries,
        running_totals.filter("band > 0").groupBy("col").agg(*cutoff_aggs),
        "col",
        "left",
    )
    prefix_entries = with_cutoffs.filter(
        "first_spare IS NULL OR band < first_spare"
    ).drop("band", "first_spare")
    right = materialize(prefix_entries.fillna(0.0, ["right_spare", "right_popular"]))
    left = right.toDF(
        *(
            "row" if name == "col" else name.replace("right_", "left_")
            for name in right.columns
        )
    )
    return Product(left, right)


def find_approximate_neighbours(
    matrix: RatingMatrix,
    k: int = DEFAULT_K,
    min_recall: float = 0.95,
    config: PruningConfig = PruningConfig(),
) -> DataFrame:
    """Return ``user_id, neighbour_id, similarity`` for each user's approximate ``k`` nearest positive neighbours.

    Candidates come from each movie's highest-weight raters. Recall is measured against the exact neighbours of a
    few hundred sampled users, and the rater lists are extended until it reaches ``min_recall``.
    If a few popular movies dominate the work, exact search is used, as pruning them costs less than scoring candidates.
    """
    cosine = cosine_similarity(matrix)
    neighbourhood = Neighbourhood(k, positive_only=True)
    full_product = cosine.product
    exact_neighbours = None
    dominant_keys = find_dominant_keys(
        full_product, neighbourhood.scoring(cosine).max_cut_lists, k
    )
    while not dominant_keys and config.pays(
        full_product.load, config.candidates_per_place * k * full_product.load.n_left
    ):
        if exact_neighbours is None:
            sampled_users = hash_sample(
                matrix.users, ["user_id"], config.trial_users / matrix.n_users
            )
            exact_neighbours = materialize(
                nearest_neighbours(cosine.for_users(sampled_users), neighbourhood)
            )
        approx_neighbours = materialize(_search_top_weighted_raters(cosine, k, config))
        if _compute_recall(approx_neighbours, exact_neighbours) >= min_recall:
            return approx_neighbours
        config = replace(config, list_length=4 * config.list_length)
    return nearest_neighbours(cosine, neighbourhood).drop("place")


def _search_top_weighted_raters(
    cosine: Similarity, k: int, config: PruningConfig
) -> DataFrame:
    top_raters = top_per_group(
        cosine.raters, ["key"], [F.abs("right_value").desc(), "col"], config.list_length
    )
    pruned = replace(
        cosine, raters=materialize(top_raters.drop("place")), mirrored=None
    )
    candidates = nearest_neighbours(
        pruned, Neighbourhood(config.candidates_per_place * k, positive_only=True)
    )
    pairs = candidates.selectExpr(
        "least(user_id, neighbour_id) AS user_a",
        "greatest(user_id, neighbour_id) AS user_b",
    )
    scored = similarity_of(cosine, materialize(pairs.distinct())).filter(
        "similarity > 0"
    )
    edges = scored.selectExpr(
        "stack(2, user_a, user_b, user_b, user_a) AS (user_id, neighbour_id)",
        "similarity",
    )
    return top_per_group(
        edges, ["user_id"], [desc("similarity"), "neighbour_id"], k
    ).drop("place")


def _compute_recall(approx_neighbours: DataFrame, exact_neighbours: DataFrame) -> float:
    """Compute recall, counting a neighbour as a hit if it is at least as similar as the user's last exact neighbour."""
    thresholds = exact_neighbours.groupBy("user_id").agg(
        F.min("similarity").alias("bar")
    )
    n_hits = (
        approx_neighbours.join(thresholds, "user_id")
        .filter("similarity >= bar")
        .count()
    )
    return n_hits / max(exact_neighbours.count(), 1)
