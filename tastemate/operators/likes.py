"""Classify a rating as a like when its deviation exceeds a given quantile of all deviations."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tastemate.constants import DECIMALS, LIKE_QUANTILE
from tastemate.functions.ratings import quantize_score
from tastemate.operators.frames import PAIR_KEYS, alias_columns
from tastemate.operators.matrix import RatingMatrix
from tastemate.operators.ranking import get_value_at_position
from tastemate.operators.skew import with_key_totals


def _compute_threshold_steps(matrix: RatingMatrix, quantile: float) -> Column:
    if not 0 <= quantile < 1:
        raise ValueError(
            f"The like quantile must be at least 0 and below 1, not {quantile}."
        )
    if not matrix.n_ratings:
        return lit(None).cast("bigint")
    position = math.floor(quantile * matrix.n_ratings)
    return lit(
        get_value_at_position(
            matrix.entries, quantize_score(col("deviation")), position
        )
    )


def summarize_likes(matrix: RatingMatrix, quantile: float = LIKE_QUANTILE) -> DataFrame:
    """Return one row with ``n_ratings``, the exact ``threshold`` and ``n_liked``, the count of deviations strictly above it."""
    threshold = _compute_threshold_steps(matrix, quantile)
    return matrix.entries.agg(
        *alias_columns(
            n_ratings=count("*"),
            threshold=threshold / 10.0**DECIMALS,
            n_liked=count_if(quantize_score(col("deviation")) > threshold),
        )
    )


def mark_likes(matrix: RatingMatrix, quantile: float = LIKE_QUANTILE) -> DataFrame:
    """Return all ratings of users with at least one like, adding ``is_liked`` and the user's ``n_liked``."""
    is_liked = quantize_score(col("deviation")) > _compute_threshold_steps(
        matrix, quantile
    )
    flagged = matrix.entries.select(
        *PAIR_KEYS, "rating", "deviation", is_liked.alias("is_liked")
    )
    with_counts = with_key_totals(
        flagged, "user_id", lambda df, attach: attach(df, n_liked=count_if("is_liked"))
    )
    return with_counts.filter("n_liked > 0")
