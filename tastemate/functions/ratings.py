"""Scalar formulas of the rating model, implemented as built-in Spark column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, length, signum, when

from tastemate.constants import (
    DECIMALS,
    MAX_RATING,
    MIN_RATING,
    MIN_TOTAL_SIMILARITY,
    UNRATED,
)


def has_ids() -> Column:
    return isnotnull("user_id") & isnotnull("movie_id")


def is_valid_rating(rating_col: str = "rating") -> Column:
    """Check whether a rating is in [1, 5]. NaN fails the check because Spark orders it above every number."""
    return col(rating_col).between(MIN_RATING, MAX_RATING)


def is_valid_or_unrated(rating_col: str = "rating") -> Column:
    return is_valid_rating(rating_col) | (col(rating_col) == UNRATED)


def distance_to_scale_bound(direction: Column, mean: Column) -> Column:
    """Return the distance from ``mean`` to the upper bound if ``direction`` > 0, to the lower bound if < 0, else 1."""
    return (
        when(direction > 0, MAX_RATING - mean)
        .when(direction < 0, mean - MIN_RATING)
        .otherwise(1.0)
    )


def deviation(rating: Column, mean: Column) -> Column:
    """Return a rating's deviation from the user's mean, normalized to [-1, 1] by the distance to the scale bound."""
    difference = rating - mean
    return difference / distance_to_scale_bound(difference, mean)


def predicted_rating(mean: Column, expected_deviation: Column) -> Column:
    """Convert a normalized deviation from ``mean`` back to a rating. This is the inverse of :func:`deviation`."""
    return mean + expected_deviation * distance_to_scale_bound(expected_deviation, mean)


def weighted_mean(
    weighted_sum: Column, total_weight: Column, min_weight: float = MIN_TOTAL_SIMILARITY
) -> Column:
    """Return ``weighted_sum / total_weight``, or 0 if the weight is null or too small to be reliable."""
    return when(total_weight > min_weight, weighted_sum / total_weight).otherwise(0.0)


def clip_rating(rating: Column) -> Column:
    """Clip a rating to the rating scale, preserving nulls."""
    return (
        when(rating > MAX_RATING, MAX_RATING)
        .when(rating < MIN_RATING, MIN_RATING)
        .otherwise(rating)
    )


def absolute_error(prediction_col: str = "prediction") -> Column:
    return F.abs(col("rating") - col(prediction_col))


def quantize_score(score: Column) -> Column:
    """Convert a score to a fixed-point integer with ``DECIMALS`` decimal places, rounding half away from zero.

    The result has the same ordering and ties as the rounded score, but avoids the decimal arithmetic of ``round``.
    """
    return (score * 10.0**DECIMALS + signum(score) * 0.5).cast("bigint")


def bucketize_count(count_col: str) -> Column:
    """Round a count down to a power of ten (1, 10, 100, ...). Zero and null counts map to 0."""
    n_digits = length(col(count_col).cast("string"))
    return (
        when(col(count_col) > 0, F.pow(10.0, n_digits - 1)).otherwise(0).cast("bigint")
    )
