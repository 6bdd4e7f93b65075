"""A linear blend of the predictors, fitted by ridge regression."""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastemate.functions.ratings import clip_rating

BLENDED_NEIGHBOURS = ("cosine", "jaccard", "knn")

# Feature names mapped to SQL expressions over the output columns of ``add_neighbour_predictions``.
BLEND_FEATURES = {
    "constant": "1d",
    "user_baseline": "user_mean",
    "deviation_baseline": "movie_deviation",
    **{name: name for name in BLENDED_NEIGHBOURS},
}


def fit_blend(predictions: DataFrame, penalty: float = 1.0) -> dict[str, float]:
    """Fit the weights that minimize the squared errors plus ``penalty`` times the squared weights.

    Spark aggregates the normal equations in one pass, leaving a system of six unknowns to solve on the driver.
    """
    column_pairs = itertools.product(
        BLEND_FEATURES.values(), [*BLEND_FEATURES.values(), "rating"]
    )
    sums = predictions.selectExpr(
        *(f"coalesce(sum({x} * {y}), 0)" for x, y in column_pairs)
    ).first()
    equations = np.array(sums).reshape(len(BLEND_FEATURES), -1)
    weights = np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(BLEND_FEATURES)), equations[:, -1]
    )
    return dict(zip(BLEND_FEATURES, weights.tolist(), strict=True))


def apply_blend(predictions: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add ``prediction``: the weighted sum of the features, clipped to the rating scale."""
    blend = sum(weight * expr(BLEND_FEATURES[name]) for name, weight in weights.items())
    return predictions.withColumn("prediction", clip_rating(blend))
