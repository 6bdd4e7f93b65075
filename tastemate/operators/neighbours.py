"""Find each user's nearest neighbours and their votes on the target movies.

For each user, all users are ranked by similarity descending, then id ascending. Users with similarity 0,
including those with no movies in common, are never returned but still rank above negative similarities. A
negative neighbour therefore reaches the top ``k`` only if nearly all other users are negative too.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StructType

from tastemate.constants import DEFAULT_K
from tastemate.kernels.blocks import STATS_COLUMNS, RowReducer, ProductRequest
from tastemate.kernels.scoring import ScoringSpec, neighbour_score
from tastemate.operators.frames import union_frames
from tastemate.operators.products import UNLIMITED_RANK, Product
from tastemate.operators.pruning import answer
from tastemate.operators.similarity import Similarity
from tastemate.sources.scratch import materialize

# Map output column names to their names in the sparse product.
_EDGE_COLUMNS = {"user_id": "row", "neighbour_id": "col", "similarity": "score"}
_VOTE_COLUMNS = _EDGE_COLUMNS | {"movie_id": "key", "deviation": "deviation"}
_DETAIL_COLUMNS = {
    "place": "place",
    "variant": "variant",
    "n_common": "n_terms",
    "neighbour_id": "col",
    "neighbour_rating": "rating",
}


@dataclass(frozen=True)
class Neighbourhood:
    """Criteria for selecting a user's neighbours.

    Attributes:
        k: The maximum number of neighbours, or None for no limit.
        include_self: Whether a user can be their own neighbour. If not, their self-similarity is 0.
        positive_only: Whether to exclude negative similarities.
        min_common: Minimum numbers of co-rated movies required for a similarity to count. Each threshold is
            ranked separately in the same pass, with its index in this tuple as the ``variant``.
    """

    k: int | None = DEFAULT_K
    include_self: bool = False
    positive_only: bool = False
    min_common: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if self.k is not None and self.k < 1:
            raise ValueError(f"A neighbourhood needs at least one place, not {self.k}.")

    def scoring(self, similarity: Similarity) -> ScoringSpec:
        score_fn = partial(
            neighbour_score,
            similarity.measure,
            include_self=self.include_self,
            positive_only=self.positive_only,
            min_common=self.min_common,
        )
        options = {
            "measure": similarity.measure,
            "n_variants": max(len(self.min_common), 1),
        }
        return ScoringSpec(score_fn, similarity.strength, similarity.n_users, **options)


def nearest_neighbours(
    similarity: Similarity, rule: Neighbourhood, *details: str
) -> DataFrame:
    """Return ``user_id, neighbour_id, similarity, place`` edges, plus any ``details``: ``n_common`` or ``variant``."""
    columns = _EDGE_COLUMNS | {
        name: _DETAIL_COLUMNS[name] for name in ("place", *details)
    }
    product = (
        similarity.overlaps
        if rule.min_common or "n_common" in details
        else similarity.product
    )
    request = ProductRequest(
        rule.scoring(similarity), list(columns.values()), rule.k or UNLIMITED_RANK
    )
    edges = answer(product, request).toDF(*columns)
    return edges.withColumn("place", col("place").cast("int")) if rule.k else edges


def neighbour_votes(
    similarity: Similarity,
    rule: Neighbourhood,
    targets: DataFrame,
    *details: str,
    merge: bool = False,
) -> DataFrame:
    """Return one vote per target pair from each of the user's neighbours who rated the movie.

    ``targets`` is a materialized table of distinct pairs. Votes are looked up in the task that finds the neighbours,
    so neighbours are not shuffled. A vote has ``user_id, neighbour_id, similarity, movie_id`` and the neighbour's
    ``deviation``, plus any ``details``: ``neighbour_rating``, ``place``, ``variant`` or double columns of ``targets``.

    With ``merge``, a pair's votes may be pre-aggregated into one row with their total weight and weighted deviation.
    """
    product, request, columns = _build_vote_query(
        similarity, rule, targets, details, merge
    )
    return answer(product, request).toDF(*columns)


def aggregate_votes_by_user(
    similarity: Similarity,
    rule: Neighbourhood,
    targets: DataFrame,
    *details: str,
    in_task: Callable[[pa.RecordBatch], pa.RecordBatch],
    across_tasks: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Aggregate :func:`neighbour_votes`, including ``place``, per user, avoiding a shuffle where possible.

    ``in_task`` receives all votes for a batch of users in the task that produced them. ``across_tasks`` applies the same
    logic to users whose votes span multiple tasks. Both return rows of ``schema``, whose first column must be non-null.
    """
    product, request, columns = _build_vote_query(
        similarity, rule, targets, ("place", *details), merge=False
    )
    output = answer(
        product, request._replace(digest=RowReducer(in_task, columns, schema))
    )
    result_columns = StructType.fromDDL(schema).names
    results = []
    # Each execution strategy populates only its own columns, so either filter prunes the other branches from the plan.
    if result_columns[0] in output.columns:
        results.append(
            output.filter(isnotnull(result_columns[0])).select(*result_columns)
        )
    if "row" in output.columns:
        results.append(
            across_tasks(
                output.filter(isnotnull("row")).select(*request.columns).toDF(*columns)
            )
        )
    return union_frames(results)


def compute_votes_with_pair_stats(
    similarity: Similarity, rule: Neighbourhood, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return merged cosine :func:`neighbour_votes` and statistics over all user pairs with a movie in common."""
    product, request, columns = _build_vote_query(
        similarity, rule, targets, (), merge=True
    )
    combined = materialize(
        answer(product, request._replace(tally=True)).toDF(*columns, *STATS_COLUMNS)
    )
    return combined.filter("n_pairs IS NULL").select(*columns), combined.filter(
        "n_pairs IS NOT NULL"
    ).select(*STATS_COLUMNS)


def _build_vote_query(
    similarity: Similarity,
    rule: Neighbourhood,
    targets: DataFrame,
    details: Sequence[str],
    merge: bool,
) -> tuple[Product, ProductRequest, list[str]]:
    columns = _VOTE_COLUMNS | {
        name: _DETAIL_COLUMNS.get(name, name) for name in details
    }
    probes = targets.selectExpr(
        "user_id AS row",
        "movie_id AS key",
        *(d for d in details if d not in _DETAIL_COLUMNS),
    )
    raters = (
        similarity.raters
        if "neighbour_rating" in details
        else similarity.raters.drop("rating")
    )
    request = ProductRequest(
        rule.scoring(similarity),
        list(columns.values()),
        k=rule.k or (UNLIMITED_RANK if "place" in details else None),
        probing=True,
        combine="deviation" if merge else None,
        probed=("deviation", "rating"),
    )
    return (
        Product(
            union_frames([similarity.seekers, probes]),
            raters,
            mirrored=similarity.mirrored,
        ),
        request,
        list(columns),
    )


def top_k_without_self_filter(votes: Any, k: int) -> Any:
    """Select the top ``k`` neighbours other than the user from a ranking that includes the user (a ``VoteFilter``).

    Removing the self-similarity of 1 moves the positive neighbours below it up one rank. Negative neighbours keep
    their rank, since the user still precedes them with a similarity of 0.
    """
    user, neighbour, similarity, rank = (
        votes[name] for name in ("user_id", "neighbour_id", "similarity", "place")
    )
    moves_up = (similarity > 0) & ((similarity < 1) | (neighbour > user))
    return (neighbour != user) & ((rank <= k) | (moves_up & (rank == k + 1)))
