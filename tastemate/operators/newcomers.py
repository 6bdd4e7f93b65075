"""Cold-start recommendations for new users with a rating sheet but no user id. A rating of 0 marks an unseen movie.

Similarities are computed only between sheets and existing users, so sheets never affect each other.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
)

from tastemate.constants import DEFAULT_K, DEFAULT_TOP_N, COLD_START_KS, UNRATED
from tastemate.functions.ratings import quantize_score, is_valid_or_unrated
from tastemate.operators.cleaning import get_latest_ratings
from tastemate.operators.frames import alias_columns
from tastemate.operators.matrix import RatingMatrix
from tastemate.operators.neighbours import (
    Neighbourhood,
    nearest_neighbours,
    neighbour_votes,
)
from tastemate.operators.predict import with_baseline, with_predictions
from tastemate.operators.ranking import top_per_group
from tastemate.operators.similarity import cosine_similarity


def clean_sheets(rows: DataFrame) -> DataFrame:
    """Return ``sheet_id, movie_id, rating``, keeping the highest valid rating per sheet and movie."""
    valid_rows = rows.filter(isnotnull("movie_id") & is_valid_or_unrated())
    return valid_rows.groupBy("sheet_id", "movie_id").agg(
        F.max("rating").alias("rating")
    )


def get_latest_profile(profile_rows: DataFrame) -> DataFrame:
    """Return the latest ``movie_id, title, rating`` per movie, by ``line_id``, from a single user's sheet."""
    latest_rows = profile_rows.groupBy("movie_id").agg(
        max_by(struct("title", "rating"), "line_id").alias("line")
    )
    return latest_rows.select("movie_id", "line.*")


def add_profile(
    rating_rows: DataFrame, profile: DataFrame, user_id: int | None = None
) -> DataFrame:
    """Return the latest rating per pair, plus the rated movies from :func:`get_latest_profile` as a new user.

    ``user_id`` defaults to the highest existing id plus 1. ``from_profile`` flags the appended rows.
    """
    if user_id is None:
        user_id = rating_rows.agg(expr("coalesce(max(user_id) + 1, 1)")).first()[0]
    rated = profile.filter(col("rating") > UNRATED)
    new_ratings = rated.selectExpr(
        f"bigint({user_id}) AS user_id", "movie_id", "rating", "true AS from_profile"
    )
    return (
        get_latest_ratings(rating_rows, "line_id")
        .withColumn("from_profile", lit(False))
        .unionByName(new_ratings)
    )


def _sheets_to_users(sheets: DataFrame) -> DataFrame:
    return sheets.withColumnRenamed("sheet_id", "user_id")


def find_sheet_neighbours(
    matrix: RatingMatrix, sheets: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the users most similar to each cleaned sheet as ``sheet_id, place, user_id, similarity, n_common``."""
    similarity = cosine_similarity(
        matrix, RatingMatrix.build(_sheets_to_users(sheets), latest_by=None)
    )
    # Sheet ids and user ids are unrelated, so equal ids must not be excluded as a self-match.
    rule = Neighbourhood(k, include_self=True, positive_only=True)
    edges = nearest_neighbours(similarity, rule, "n_common")
    return edges.selectExpr(
        "user_id AS sheet_id",
        "place",
        "neighbour_id AS user_id",
        "similarity",
        "n_common",
    )


def recommend_for_sheets(
    matrix: RatingMatrix,
    sheets: DataFrame,
    ks: Sequence[int] = COLD_START_KS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top ``n`` unseen movies per cleaned, materialized sheet, with ``k``, ``place`` and ``prediction``.

    This is equivalent to adding each sheet to the training data on its own, under the highest id. It would then be one
    of its own ``k`` neighbours, ranked right after users with a similarity of 1, shifting all others down one rank.
    """
    sheet_matrix = RatingMatrix.build(_sheets_to_users(sheets), latest_by=None)
    unseen = _sheets_to_users(sheets).filter(col("rating") == UNRATED).drop("rating")
    rule = Neighbourhood(max(ks), include_self=True)
    votes = neighbour_votes(
        cosine_similarity(matrix, sheet_matrix), rule, unseen, "place"
    )
    targets = with_baseline(
        unseen, replace(sheet_matrix, global_mean=matrix.global_mean)
    )
    predictions = with_predictions(
        targets, votes, {f"k{k}": f"place + int(similarity < 1) <= {k}" for k in ks}
    )
    per_k = array(
        *(
            struct(*alias_columns(k=lit(k), prediction=col(f"k{k}")))
            for k in dict.fromkeys(ks)
        )
    )
    candidates = predictions.select(*unseen.columns, inline(per_k)).withColumnRenamed(
        "user_id", "sheet_id"
    )
    return top_per_group(
        candidates,
        ["sheet_id", "k"],
        [quantize_score(col("prediction")).desc(), "movie_id"],
        n,
    )
