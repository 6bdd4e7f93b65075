"""The rating matrix that all models take as input, with ratings mean-centred and scaled per user."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, greatest, least

from tastemate.functions.ratings import deviation
from tastemate.operators.cleaning import get_latest_ratings, filter_valid_rows
from tastemate.operators.frames import PAIR_KEYS, alias_columns
from tastemate.operators.skew import AttachTotals, with_key_totals
from tastemate.session import run_in_parallel
from tastemate.sources.scratch import materialize, materialize_with_metrics


def normalize(rating_log: DataFrame, latest_by: str | None = "rated_at") -> DataFrame:
    """Return the latest valid rating for each user-movie pair, with its ``deviation`` and ``unit_weight``.

    Unit weights are a user's L2-normalized deviations, so cosine similarity reduces to a dot product. They are
    0 for a user whose ratings are all equal. Each row also has its user's ``n_ratings``, ``mean_rating`` and
    ``norm``, and ``is_first`` marks one row per user. Pass ``latest_by=None`` if pairs are already unique.
    """
    if latest_by:
        return normalize_versions(
            filter_valid_rows(rating_log), lambda df: get_latest_ratings(df, latest_by)
        )
    return normalize_versions(filter_valid_rows(rating_log), lambda df: df)


def normalize_versions(
    versions: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``deduplicate`` to each pair's versions and normalize as in :func:`normalize`, within the same shuffle."""

    def normalize_per_user(df: DataFrame, attach: AttachTotals) -> DataFrame:
        df = attach(
            deduplicate(df).select(*PAIR_KEYS, "rating"),
            n_ratings=count("*"),
            average=avg("rating"),
            lowest=F.min("rating"),
            highest=F.max("rating"),
            first_movie=F.min("movie_id"),
        )
        # Clamp the mean: floating-point error in averaging equal ratings would otherwise show up as a deviation.
        df = df.withColumn(
            "mean_rating", greatest("lowest", least("average", "highest"))
        )
        df = df.withColumn("deviation", deviation(col("rating"), col("mean_rating")))
        return attach(df, squares=expr("sum(deviation * deviation)")).selectExpr(
            *PAIR_KEYS,
            "rating",
            "deviation",
            "if(squares > 0, deviation / sqrt(squares), 0) AS unit_weight",
            "n_ratings",
            "mean_rating",
            "sqrt(squares) AS norm",
            "movie_id = first_movie AS is_first",
        )

    return with_key_totals(versions, "user_id", normalize_per_user)


def compute_user_profiles(entries: DataFrame) -> DataFrame:
    """Return ``user_id, n_ratings, mean_rating, norm`` from the output of :func:`normalize`, without a shuffle."""
    return entries.filter("is_first").select(
        "user_id", "n_ratings", "mean_rating", "norm"
    )


def _summary_aggregates() -> dict[str, Column]:
    return {
        "n_ratings": count("*"),
        "n_users": count_if("is_first"),
        "global_mean": avg("rating"),
    }


@dataclass(frozen=True)
class RatingMatrix:
    """Materialized output of :func:`normalize` with summary statistics. ``global_mean`` is None if there are no ratings."""

    entries: DataFrame
    users: DataFrame
    n_ratings: int
    n_users: int
    global_mean: float | None

    @classmethod
    def build(
        cls, rating_log: DataFrame, latest_by: str | None = "rated_at"
    ) -> "RatingMatrix":
        return cls.store(normalize(rating_log, latest_by))

    @classmethod
    def store(cls, normalized: DataFrame) -> "RatingMatrix":
        entries, metrics = materialize_with_metrics(normalized, **_summary_aggregates())
        return cls(entries, compute_user_profiles(entries), **metrics)

    @classmethod
    def from_entries(cls, entries: DataFrame) -> "RatingMatrix":
        return cls(
            entries,
            compute_user_profiles(entries),
            **entries.agg(*alias_columns(**_summary_aggregates())).first().asDict(),
        )


def build_train_and_test(
    train_log: DataFrame, test_log: DataFrame, latest_by: str = "rated_at"
) -> tuple[RatingMatrix, DataFrame]:
    """Build the rating matrix from the training log and materialize the latest ratings from the test log."""
    matrix, test = run_in_parallel(
        train_log.sparkSession,
        lambda: RatingMatrix.build(train_log, latest_by),
        lambda: materialize(get_latest_ratings(test_log, latest_by)),
    )
    return matrix, test
