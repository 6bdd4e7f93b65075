"""Scoring functions over the aggregates of a sparse matrix product. Higher is better; NaN marks a non-candidate."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tastemate.constants import DECIMALS, MAX_RATING, MIN_RATING, MIN_TOTAL_SIMILARITY

Totals = Mapping[str, np.ndarray]
Score = Callable[[Totals], np.ndarray]

# An entry with this value makes the dot product of every cell it contributes to non-finite, which excludes the cell.
EXCLUSION_SENTINEL = float("inf")


class ScoringSpec(NamedTuple):
    """Configuration for scoring, ranking and pruning the cells of a product.

    Attributes:
        score: Returns one score per cell, or several rows of scores, which are ranked as separate variants.
        strength: SQL expression over a right entry. Within a ``kind``, a column's score must be monotonic in it.
        population: If set, the total number of ranked columns. Unscored columns then rank
            between the positive and the negative scores.
        max_cut_lists: How many lists may be pruned at once without violating monotonicity in ``strength``.
        kind: SQL expression that groups right entries into a few classes, which are pruned independently.
        measure: If set, every score equals this measure or NaN. It must not decrease as ``dot`` grows or as a
            column attribute shrinks, so that columns can be pruned in bulk.
        n_variants: The number of rows of scores.
    """

    score: Score
    strength: str = "right_value"
    population: int | None = None
    max_cut_lists: int = 3
    kind: str = "0"
    measure: Score | None = None
    n_variants: int = 1


def round_scores(values: np.ndarray) -> np.ndarray:
    """Round to ``DECIMALS`` places, half away from zero, and normalize negative zero."""
    scaled = values * 10.0**DECIMALS
    scaled += np.copysign(0.5, values)
    return np.trunc(scaled, out=scaled) / 10.0**DECIMALS + 0.0


def cosine(cells: Totals) -> np.ndarray:
    return round_scores(cells["dot"])


def jaccard(cells: Totals) -> np.ndarray:
    return cells["dot"] / (cells["left_size"] + cells["right_size"] - cells["dot"])


class AdditiveMeasure(NamedTuple):
    """A measure expressed as a sum over shared keys, so that each key's contribution can be bounded independently.

    Attributes:
        share: A key's contribution, given the *weights* of its two entries. A weight is the entry's value divided by
            its vector's size, which is 1 unless the measure defines one. Must increase with both weights.
        needed: A lower bound on the sum required to reach a given score.
    """

    share: Callable[[np.ndarray, np.ndarray], np.ndarray]
    needed: Callable[[np.ndarray], np.ndarray]


# A Jaccard index reaches s if and only if the shared keys, each contributing 1 / (left size + right size), sum to at
# least s / (1 + s).
ADDITIVE_MEASURES = {
    cosine: AdditiveMeasure(np.multiply, lambda score: score - 10.0**-DECIMALS),
    jaccard: AdditiveMeasure(
        lambda left, right: left * right / (left + right),
        lambda score: score / (1 + score) - 1e-12,
    ),
}


def each_pair_once(measure: Score, cells: Totals) -> np.ndarray:
    return np.where(cells["row"] < cells["col"], measure(cells), np.nan)


def geometric_mean(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.sqrt(first * second)


def may_reach(
    measure: Score, cells: Totals, *, threshold: float, largest_dot: Callable | None
) -> np.ndarray:
    """Return the similarity of each unordered pair, or NaN if it is below ``threshold``.

    If users' ``spare`` movies were omitted from the product, the result is an upper bound. The omitted terms lie in
    one user's ``spare`` movies and the other's ``popular`` ones; ``largest_dot`` bounds them by their sums of squares.
    """
    if largest_dot:
        max_omitted_dot = np.maximum(
            largest_dot(cells["left_spare"], cells["right_popular"]),
            largest_dot(cells["left_popular"], cells["right_spare"]),
        )
        cells = ChainMap({"dot": cells["dot"] + max_omitted_dot}, cells)
    upper_bound = each_pair_once(measure, cells)
    return np.where(upper_bound >= threshold, upper_bound, np.nan)


def neighbour_score(
    measure: Score,
    cells: Totals,
    *,
    include_self: bool,
    positive_only: bool,
    min_common: Sequence[int]
) -> np.ndarray:
    """Return the similarity of eligible neighbours, with one variant per minimum overlap in ``min_common``, if any."""
    similarity = measure(cells)
    is_eligible = similarity > 0 if positive_only else similarity != 0
    if not include_self:
        is_eligible &= cells["row"] != cells["col"]
    if min_common:
        is_eligible = is_eligible & (cells["n_terms"] >= np.array(min_common)[:, None])
    return np.where(is_eligible, similarity, np.nan)


def denormalize_rating(
    mean: np.ndarray, dot: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Compute the predicted rating from the neighbours' sums of weighted deviations and of absolute similarities."""
    deviation = np.where(weight > MIN_TOTAL_SIMILARITY, dot / weight, 0.0)
    return mean + deviation * np.where(
        deviation > 0, MAX_RATING - mean, mean - MIN_RATING
    )


def _predict_rounded_rating(cells: Totals, weight: np.ndarray) -> np.ndarray:
    dot = cells["dot"]
    return np.where(
        np.isfinite(dot),
        round_scores(denormalize_rating(cells["mean_rating"], dot, weight)),
        np.nan,
    )


def movie_score(cells: Totals, *, min_support: int) -> np.ndarray:
    """Predict ratings from a product with similarities on the left and deviations on the right."""
    return np.where(
        cells["n_terms"] >= min_support,
        _predict_rounded_rating(cells, cells["left_mass"]),
        np.nan,
    )


def viewer_score(cells: Totals) -> np.ndarray:
    """Predict ratings with the sides swapped. An offset below the rounding precision breaks ties by higher support."""
    return (
        _predict_rounded_rating(cells, cells["right_mass"])
        + np.log2(cells["n_terms"]) / 64 / 10.0**DECIMALS
    )


def liked_score(cells: Totals) -> np.ndarray:
    """Return the total similarity of the neighbours who like a movie."""
    dot = cells["dot"]
    return np.where(np.isfinite(dot) & (dot > 0), round_scores(dot), np.nan)
