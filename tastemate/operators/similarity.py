"""User similarity measures: cosine similarity of rating deviations and Jaccard index of liked movies."""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tastemate.constants import DECIMALS, LIKE_QUANTILE
from tastemate.functions.ratings import quantize_score
from tastemate.kernels import scoring
from tastemate.kernels.blocks import ProductRequest
from tastemate.operators.likes import mark_likes
from tastemate.operators.matrix import RatingMatrix
from tastemate.operators.products import Product
from tastemate.operators.pruning import answer
from tastemate.operators.skew import find_hot_keys, salted_join
from tastemate.operators.workload import Workload
from tastemate.sources.scratch import materialize

_RATING_COLUMNS = ("rating", "deviation")

# Above this many pairs per user, shuffling each user to a few blocks is cheaper than shuffling them once per pair.
_MANY_PAIRS = 5


@dataclass(frozen=True)
class Similarity:
    """A similarity measure expressed as a sparse matrix product.

    Attributes:
        seekers: Left entries: the query users.
        raters: Right entries: the users they are compared with, including ``rating`` and ``deviation``.
        measure: Function that computes the similarity from a cell's aggregates within a block.
        formula: The equivalent column expression, for aggregates computed by Spark.
        strength: SQL expression for how much a rater's entry can contribute to a similarity.
        n_users: The number of training users, including those with no entry here.
        mirrored: If all raters are also query users, the SQL predicate that selects their left entries.
    """

    seekers: DataFrame
    raters: DataFrame
    measure: scoring.Score
    formula: Column
    strength: str
    n_users: int
    mirrored: str | None = None

    def for_users(self, users: DataFrame) -> "Similarity":
        """Return a copy with the query users restricted to the given ``user_id`` values."""
        row_ids = users.selectExpr("user_id AS row")
        return replace(
            self,
            seekers=materialize(salted_join(self.seekers, row_ids, "row", "left_semi")),
            mirrored=None,
        )

    def among_users(self, users: DataFrame) -> "Similarity":
        """Return a copy with the raters restricted to the given ``user_id`` values."""
        col_ids = users.selectExpr("user_id AS col")
        return replace(
            self,
            raters=materialize(salted_join(self.raters, col_ids, "col", "left_semi")),
            mirrored=None,
        )

    def with_declared_users(self, n_users: int | None) -> "Similarity":
        """Return a copy with a population of ``n_users``. Users without ratings are ranked with similarity 0."""
        if n_users is not None and max(n_users, 0) < self.n_users:
            raise ValueError(
                f"{self.n_users} users have ratings, but only {n_users} are declared."
            )
        return replace(self, n_users=max(n_users or 0, self.n_users))

    @cached_property
    def overlaps(self) -> Product:
        """The product of all entries, whose ``n_terms`` counts the movies that two users share."""
        return Product(
            self.seekers, self.raters.drop(*_RATING_COLUMNS), mirrored=self.mirrored
        )

    @cached_property
    def product(self) -> Product:
        """The product without zero-valued entries, which cannot affect a similarity."""
        left = self.overlaps.left.filter("left_value != 0")
        right = self.overlaps.right.filter("right_value != 0")
        return Product(left, right, mirrored=self.mirrored)


def cosine_similarity(
    matrix: RatingMatrix, seekers: RatingMatrix | None = None
) -> Similarity:
    """Build the cosine similarity of deviation vectors among the users of ``matrix``, or from ``seekers`` to them."""
    return Similarity(
        (seekers or matrix).entries.selectExpr(
            "user_id AS row", "movie_id AS key", "unit_weight AS left_value"
        ),
        matrix.entries.selectExpr(
            "movie_id AS key",
            "user_id AS col",
            "unit_weight AS right_value",
            *_RATING_COLUMNS,
        ),
        scoring.cosine,
        quantize_score(col("dot")) / 10.0**DECIMALS,
        "right_value",
        matrix.n_users,
        None if seekers else "true",
    )


def jaccard_similarity(
    matrix: RatingMatrix, quantile: float = LIKE_QUANTILE
) -> Similarity:
    """Build the Jaccard similarity: the intersection over union of two users' liked movies."""
    flagged_ratings = materialize(mark_likes(matrix, quantile))
    return Similarity(
        flagged_ratings.filter("is_liked").selectExpr(
            "user_id AS row",
            "movie_id AS key",
            "1d AS left_value",
            "double(n_liked) AS left_size",
        ),
        flagged_ratings.selectExpr(
            "movie_id AS key",
            "user_id AS col",
            "double(is_liked) AS right_value",
            "double(n_liked) AS right_size",
            *_RATING_COLUMNS,
        ),
        scoring.jaccard,
        expr("dot / (left_size + right_size - dot)"),
        "right_value / right_size",
        matrix.n_users,
        "right_value != 0",
    )


def _build_unique_pairs_request(
    similarity: Similarity, *columns: str
) -> ProductRequest:
    scoring_spec = scoring.ScoringSpec(
        partial(scoring.each_pair_once, similarity.measure)
    )
    return ProductRequest(scoring_spec, ["row", "col", "score", *columns])


def compute_cosine_pairs(matrix: RatingMatrix) -> DataFrame:
    """Return ``user_a < user_b, similarity, n_common`` for every pair of users who rated a common movie."""
    cosine = cosine_similarity(matrix)
    cells = cosine.overlaps.compute(_build_unique_pairs_request(cosine, "n_terms"))
    return cells.toDF("user_a", "user_b", "similarity", "n_common")


def compute_pair_stats(matrix: RatingMatrix) -> DataFrame:
    """Return partial aggregates of :func:`compute_cosine_pairs` by ``n_common``, without shuffling the pairs."""
    cosine = cosine_similarity(matrix)
    return answer(
        cosine.overlaps,
        ProductRequest(
            scoring.ScoringSpec(cosine.measure, measure=cosine.measure), [], tally=True
        ),
    )


def compute_jaccard_pairs(
    matrix: RatingMatrix, quantile: float = LIKE_QUANTILE
) -> DataFrame:
    """Return ``user_a < user_b, n_both, n_either, similarity`` for every pair of users who like a common movie."""
    jaccard = jaccard_similarity(matrix, quantile)
    cells = jaccard.product.compute(
        _build_unique_pairs_request(jaccard, "dot", "left_size", "right_size")
    )
    return cells.selectExpr(
        "row AS user_a",
        "col AS user_b",
        "bigint(dot) AS n_both",
        "bigint(left_size + right_size - dot) AS n_either",
        "score AS similarity",
    )


def similarity_of(similarity: Similarity, pairs: DataFrame) -> DataFrame:
    """Add ``similarity`` to a materialized table of distinct ``user_a, user_b`` pairs, using 0 if they do not overlap.

    Large tables with many pairs per user are scored in blocks that co-locate both users, which avoids shuffling one
    row per pair and movie (:mod:`tastemate.operators.visits`).
    """
    pair_keys = ["user_a", "user_b"]
    visits = (
        similarity.mirrored
        and pairs.count() > _MANY_PAIRS * similarity.n_users
        and similarity.product.visits()
    )
    if not visits:
        scored = _looked_up(similarity, pairs)
    else:
        scored = visits.between(
            pairs.select(*pair_keys).toDF("row", "col"), similarity.measure
        ).toDF(*pair_keys, "score")
        if visits.large:
            large_user_similarity = replace(
                similarity,
                raters=similarity.raters.filter(visits.is_large("col")),
                mirrored=None,
            )
            large_user_pairs = pairs.filter(
                visits.is_large("user_a") & visits.is_large("user_b")
            )
            scored = scored.union(_looked_up(large_user_similarity, large_user_pairs))
        scored = scored.groupBy(*pair_keys).agg(F.max("score").alias("score"))
    return pairs.join(scored, pair_keys, "left").selectExpr(
        *pairs.columns, "zeroifnull(score) AS similarity"
    )


def _looked_up(similarity: Similarity, pairs: DataFrame) -> DataFrame:
    """Score each pair by joining from the user with fewer movies to the other, so large accounts add no extra cost."""
    entries = similarity.product.right.selectExpr(
        "col AS user_id", "key", "right_value AS value"
    )
    entry_counts = materialize(entries.groupBy("user_id").count())
    size_cols = {"user_a": "left_size", "user_b": "right_size"}
    with_sizes = pairs.select(*size_cols)
    for user_col, size_col in size_cols.items():
        with_sizes = salted_join(
            with_sizes,
            entry_counts.toDF(user_col, size_col),
            user_col,
            hot=find_hot_keys(pairs, user_col),
        )
    ordered_pairs = with_sizes.selectExpr(
        "*",
        "if(left_size <= right_size, user_a, user_b) AS key",
        "if(left_size <= right_size, user_b, user_a) AS other",
    )
    # A user may have many movies and appear in many pairs, so skewed keys are split on both sides of this join.
    join_inputs = materialize(ordered_pairs), entries.toDF("key", "col", "value")
    workload = Workload.measure(*join_inputs)
    left, right, join_keys = workload.co_partition(
        *join_inputs, "other", workload.n_left
    )
    terms = left.join(right, join_keys).join(
        entries.toDF("other", "col", "other_value"), ["other", "col"]
    )
    dot_products = terms.groupBy(*size_cols, *size_cols.values()).agg(
        expr("sum(value * other_value) AS dot")
    )
    return dot_products.select(*size_cols, similarity.formula.alias("score"))
