"""Queries that clean, normalize and summarize the rating log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastemate.operators.cleaning import (
    filter_invalid_rows,
    get_rating_history,
    count_row_outcomes,
)
from tastemate.operators.frames import PAIR_KEYS, union_frames
from tastemate.operators.likes import summarize_likes, mark_likes
from tastemate.operators.matrix import normalize, compute_user_profiles
from tastemate.operators.statistics import (
    audit_test_set,
    describe_matrix,
    describe_movies,
)
from tastemate.plans.inputs import load_matrix_and_holdout, load_training_matrix
from tastemate.session import run_in_parallel
from tastemate.sources.scratch import write_table
from tastemate.sources.tables import read_table


def current_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    quarantine: str | None = None
) -> DataFrame:
    """Write the latest valid rating for each user-movie pair and quarantine invalid rows."""
    ratings = read_table(spark, data_dir, "ratings")
    latest_ratings, _ = run_in_parallel(
        spark,
        lambda: write_table(get_rating_history(ratings), output, "current-ratings"),
        lambda: write_table(filter_invalid_rows(ratings), quarantine, "quarantine"),
    )
    return latest_ratings


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training and test rows by outcome: kept, superseded or invalid (by reason)."""
    return union_frames(
        count_row_outcomes(read_table(spark, data_dir, table)).select(
            lit(table).alias("source_table"), "*"
        )
        for table in ("ratings", "holdout_ratings")
    )


def matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating matrix in one row: dimensions, density, mean and the cost of all-pairs similarity."""
    return describe_matrix(normalize(read_table(spark, data_dir, "ratings")))


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count, mean rating and deviation vector norm."""
    return compute_user_profiles(normalize(read_table(spark, data_dir, "ratings")))


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popularity, mean rating and mean deviation of every movie in the catalogue or the ratings."""
    return describe_movies(
        normalize(read_table(spark, data_dir, "ratings")),
        read_table(spark, data_dir, "movies"),
    )


def normalized_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its deviation from the user mean and its component of the user's unit vector."""
    entries = normalize(read_table(spark, data_dir, "ratings"))
    return entries.selectExpr(
        *PAIR_KEYS, "rating", "mean_rating AS user_mean", "deviation", "unit_weight"
    )


def like_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact deviation threshold above which a rating counts as a like."""
    return summarize_likes(load_training_matrix(spark, data_dir))


def liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies that each user likes."""
    return (
        mark_likes(load_training_matrix(spark, data_dir))
        .filter("is_liked")
        .select(*PAIR_KEYS, "deviation", "n_liked")
    )


def holdout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the test set for pairs leaked from training and for unknown users and movies."""
    return audit_test_set(*load_matrix_and_holdout(spark, data_dir))
