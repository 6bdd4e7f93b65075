"""Queries that fit a model to the ratings and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tastemate.constants import HIGH_RATING
from tastemate.functions.ratings import clip_rating
from tastemate.learning.blend import BLENDED_NEIGHBOURS, apply_blend, fit_blend
from tastemate.learning.factor_search import recommend_by_factors
from tastemate.learning.factors import FactorModel, FactorSettings
from tastemate.learning.likes import LikeModel
from tastemate.learning.offsets import fit_offsets
from tastemate.learning.weights import fit_neighbour_weights
from tastemate.operators.cleaning import get_latest_ratings
from tastemate.operators.frames import PAIR_KEYS
from tastemate.operators.predict import BASELINE_PREDICTORS, add_neighbour_predictions
from tastemate.operators.recommend import with_titles
from tastemate.plans.inputs import load_matrix_and_holdout, load_training_matrix
from tastemate.session import run_in_parallel
from tastemate.sources.scratch import (
    materialize,
    new_folder,
    scratch_scope,
    write_table,
)
from tastemate.sources.tables import read_table, create_literal_table


def blend_predictors(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Fit a blend of the predictors on test pairs where ``user_id + movie_id`` is even, and apply it to the rest."""
    predictions = add_neighbour_predictions(
        *load_matrix_and_holdout(spark, data_dir), BLENDED_NEIGHBOURS
    )
    predictions = materialize(
        predictions.select(
            *PAIR_KEYS, "rating", *BASELINE_PREDICTORS, *BLENDED_NEIGHBOURS
        )
    )
    in_fit_split = expr("(user_id ^ movie_id) & 1 = 0")
    weights = fit_blend(predictions.filter(in_fit_split))
    write_table(
        create_literal_table(spark, weights.items(), "input string, weight double"),
        model_dir,
        "blend",
    )
    return apply_blend(predictions.filter(~in_fit_split), weights).select(
        *PAIR_KEYS, "rating", "prediction"
    )


def bias_baseline(
    spark: SparkSession, data_dir: str, *, penalty: float = 5.0
) -> DataFrame:
    """Predict the test ratings from the global mean and jointly fitted user and movie biases."""
    matrix, test_df = load_matrix_and_holdout(spark, data_dir)
    prediction = clip_rating(col("expected")).alias("prediction")
    return (
        fit_offsets(matrix, penalty)
        .apply(test_df)
        .select(*PAIR_KEYS, "rating", prediction)
    )


def factor_model_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    **settings: float
) -> DataFrame:
    """Fit and save a latent factor model, then predict the test ratings.

    Extra keyword arguments are passed to ``FactorSettings``, as in ``factor_model_recommendations``.
    """
    matrix, test_df = load_matrix_and_holdout(spark, data_dir)
    return FactorModel.fit(
        matrix, model_dir or new_folder(spark, "factors"), FactorSettings(**settings)
    ).predict(test_df)


def factor_model_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    **settings: float
) -> DataFrame:
    """Recommend the top five unrated catalogue movies for each user with a latent factor model."""
    matrix = load_training_matrix(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    model = FactorModel.fit(
        matrix, model_dir or new_folder(spark, "factors"), FactorSettings(**settings)
    )
    recommendations = with_titles(
        recommend_by_factors(model, matrix.entries.select(*PAIR_KEYS), movies), movies
    )
    return recommendations.select("user_id", "place", "movie_id", "title", "prediction")


def like_probability(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Fit and save a model of the probability that a rating is at least 4, then score every test pair."""
    train_df = get_latest_ratings(read_table(spark, data_dir, "ratings"))
    model, test_df = run_in_parallel(
        spark,
        lambda: LikeModel.fit(train_df, model_dir or new_folder(spark, "like-model")),
        lambda: materialize(
            get_latest_ratings(read_table(spark, data_dir, "holdout_ratings"))
        ),
    )
    return model.predict(test_df).select(
        *PAIR_KEYS, (col("rating") >= HIGH_RATING).alias("is_high"), "probability"
    )


def learned_neighbour_weights(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and save the neighbour weights that best reconstruct each user's rating deviations."""
    with scratch_scope(spark):
        return write_table(
            fit_neighbour_weights(load_training_matrix(spark, data_dir)),
            output,
            "neighbour-weights",
        )
