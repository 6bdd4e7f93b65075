"""Queries that predict ratings for the test set and for scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from tastemate.constants import DEFAULT_K, MIN_TOTAL_SIMILARITY
from tastemate.operators.frames import PAIR_KEYS
from tastemate.operators.model import rank_requested_movies, compute_weighted_votes
from tastemate.operators.neighbours import Neighbourhood
from tastemate.operators.predict import (
    ALL_OTHER_RATERS,
    ALL_RATERS,
    VoterCriteria,
    add_baseline_predictions,
    add_neighbour_predictions,
    predict,
)
from tastemate.operators.similarity import cosine_similarity, jaccard_similarity
from tastemate.plans.inputs import load_matrix_and_holdout, load_live_model
from tastemate.sources.scratch import scratch_scope, write_table
from tastemate.sources.tables import read_table

_PREDICTION = [*PAIR_KEYS, "rating", "prediction"]


def predict_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from the user mean, with and without adjusting for the movie's mean deviation."""
    predictions = add_baseline_predictions(*load_matrix_and_holdout(spark, data_dir))
    return predictions.selectExpr(
        *PAIR_KEYS,
        "rating",
        "user_mean AS user_baseline",
        "movie_deviation AS deviation_baseline",
    )


def predict_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from all raters of the movie, weighted by cosine similarity."""
    matrix, test_df = load_matrix_and_holdout(spark, data_dir)
    return predict(matrix, test_df, cosine_similarity(matrix), ALL_RATERS).select(
        *_PREDICTION
    )


def predict_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from all other raters of the movie, weighted by Jaccard similarity."""
    matrix, test_df = load_matrix_and_holdout(spark, data_dir)
    return predict(
        matrix, test_df, jaccard_similarity(matrix), ALL_OTHER_RATERS
    ).select(*_PREDICTION)


def predict_knn(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    users: int | None = None,
    min_deviation: float | None = None,
    min_weight: float = MIN_TOTAL_SIMILARITY,
) -> DataFrame:
    """Predict the test ratings from the user's ``k`` nearest neighbours by cosine similarity.

    ``users`` is the total user count, including users without ratings. See ``VoterCriteria`` for the other options.
    """
    matrix, test_df = load_matrix_and_holdout(spark, data_dir)
    cosine = cosine_similarity(matrix).with_declared_users(users)
    criteria = VoterCriteria(min_deviation, min_weight)
    return predict(matrix, test_df, cosine, Neighbourhood(k), criteria).select(
        *_PREDICTION, "n_support"
    )


def predict_jaccard_knn(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_K
) -> DataFrame:
    """Predict the test ratings from the user's ``k`` nearest neighbours by Jaccard similarity of liked movies."""
    matrix, test_df = load_matrix_and_holdout(spark, data_dir)
    return predict(
        matrix, test_df, jaccard_similarity(matrix), Neighbourhood(k)
    ).select(*_PREDICTION)


def weighted_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raters' weighted mean deviation and total weight for each test pair and similarity measure."""
    measures = ("cosine", "jaccard")
    metric_cols = [
        f"{measure}_{metric}"
        for measure in measures
        for metric in ("deviation", "weight")
    ]
    return add_neighbour_predictions(
        *load_matrix_and_holdout(spark, data_dir), measures
    ).select(*PAIR_KEYS, "baseline", *metric_cols)


def explain_predictions(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_K
) -> DataFrame:
    """List the neighbours that contribute to each kNN prediction, with their ratings and weights."""
    matrix, test_df = load_matrix_and_holdout(spark, data_dir)
    return compute_weighted_votes(cosine_similarity(matrix), Neighbourhood(k), test_df)


def rank_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rank the movies in each scoring request with a saved model and write the result.

    If ``model_dir`` holds a published model, the rating log is not read.
    """
    with scratch_scope(spark):
        ranked = rank_requested_movies(
            load_live_model(spark, data_dir, model_dir),
            read_table(spark, data_dir, "score_requests"),
        )
        return write_table(ranked, output, "ranked-requests")
