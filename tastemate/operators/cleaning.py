"""Validate a raw rating log and deduplicate it to one rating per user and movie."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, isnull, struct, when

from tastemate.constants import UNRATED
from tastemate.functions.ratings import has_ids, is_valid_rating
from tastemate.operators.frames import PAIR_KEYS

_INVALID_REASONS = ("missing_id", "missing_rating", "unrated", "out_of_range")


def defect() -> Column:
    """Return the first validation failure reason for a rating log row, or null if the row is valid."""
    missing_id, missing_rating, unrated, out_of_range = _INVALID_REASONS
    return (
        when(~has_ids(), missing_id)
        .when(isnull("rating") | isnan("rating"), missing_rating)
        .when(col("rating") == UNRATED, unrated)
        .when(~is_valid_rating(), out_of_range)
    )


def filter_valid_rows(rating_log: DataFrame) -> DataFrame:
    """Return the rows that have both ids and a rating within the valid range."""
    return rating_log.filter(has_ids() & is_valid_rating())


def filter_invalid_rows(rating_log: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with a ``reason`` column."""
    return rating_log.withColumn("reason", defect()).filter("reason IS NOT NULL")


def latest_version_agg(order_by: str) -> Column:
    """Build an aggregate that picks the latest version by ``order_by`` (null is oldest), then by highest rating."""
    return F.max(struct(order_by, "rating"))


def get_latest_ratings(rating_log: DataFrame, order_by: str = "rated_at") -> DataFrame:
    """Return ``user_id, movie_id, rating`` with the latest valid rating for each user-movie pair."""
    return (
        filter_valid_rows(rating_log)
        .groupBy(*PAIR_KEYS)
        .agg(latest_version_agg(order_by)["rating"].alias("rating"))
    )


def get_rating_history(rating_log: DataFrame) -> DataFrame:
    """Return each pair's latest valid rating and its timestamp, with the pair's valid row count as ``n_versions``."""
    grouped = filter_valid_rows(rating_log).groupBy(*PAIR_KEYS)
    latest_ratings = grouped.agg(
        latest_version_agg("rated_at").alias("newest"), count("*").alias("n_versions")
    )
    return latest_ratings.select(
        *PAIR_KEYS, "newest.rating", "newest.rated_at", "n_versions"
    )


def count_row_outcomes(rating_log: DataFrame) -> DataFrame:
    """Return ``outcome, n_rows, share`` for kept rows, superseded rows and each validation failure reason."""
    pair_counts = rating_log.groupBy(defect().alias("defect"), *PAIR_KEYS).count()
    outcome_aggs = {
        "kept": count_if(isnull("defect")),
        "superseded": F.sum(when(isnull("defect"), col("count") - 1)),
        **{
            reason: F.sum(when(col("defect") == reason, col("count")))
            for reason in _INVALID_REASONS
        },
    }
    totals = pair_counts.agg(
        F.sum("count").alias("n_all"),
        *(agg.alias(name) for name, agg in outcome_aggs.items())
    )
    outcomes = totals.unpivot("n_all", list(outcome_aggs), "outcome", "n_rows").filter(
        "n_rows > 0"
    )
    return outcomes.selectExpr("outcome", "n_rows", "n_rows / n_all AS share")
