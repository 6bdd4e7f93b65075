"""Predict the probability that a user rates a movie highly, by logistic regression on user and movie bias features."""

import json
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, expr, lit

from tastemate.constants import HIGH_RATING
from tastemate.operators.frames import PAIR_KEYS
from tastemate.operators.skew import find_hot_keys, salted_join
from tastemate.session import run_in_parallel
from tastemate.sources.files import write_text_atomically, read_text
from tastemate.sources.scratch import materialize_with_metrics, write_table

# A bias feature is a signal's mean deviation from its global mean, smoothed by adding this many average ratings.
_PRIOR_RATINGS = 5

_SIDES = ("user", "movie")
_SIGNALS = ("stars", "highs")
_BIAS_FEATURES = [f"{side}_{signal}" for side in _SIDES for signal in _SIGNALS]


@dataclass(frozen=True)
class LikeModel:
    """Rating counts and signal sums per user and per movie, plus the fitted regression coefficients."""

    users: DataFrame
    movies: DataFrame
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, ratings: DataFrame, path: str) -> "LikeModel":
        """Fit the model and save it to a new directory. Expects one rating per user-movie pair."""
        labelled = ratings.withColumn(
            "label", (col("rating") >= HIGH_RATING).cast("double")
        )
        labelled, means = materialize_with_metrics(
            labelled, stars=avg("rating"), highs=avg("label")
        )
        signals = labelled.withColumns(
            {
                "stars": col("rating") - lit(means["stars"]),
                "highs": col("label") - lit(means["highs"]),
            }
        )

        def save_totals(side: str) -> DataFrame:
            sums = [F.sum(signal).alias(f"{side}_{signal}") for signal in _SIGNALS]
            totals = signals.groupBy(f"{side}_id").agg(
                count("*").alias(f"{side}_count"), *sums
            )
            return write_table(totals, f"{path}/{side}s", side)

        users, movies = run_in_parallel(
            ratings.sparkSession,
            lambda: save_totals("user"),
            lambda: save_totals("movie"),
        )
        model = cls(users, movies, 0.0, dict.fromkeys(_BIAS_FEATURES, 0.0))
        if means["highs"] in (0.0, 1.0):
            model = replace(model, intercept=10.0 if means["highs"] else -10.0)
        elif means["highs"] is not None:
            examples = model._with_habits(signals, leave_out_own=True)
            examples = examples.select(
                "label", array_to_vector(array(*_BIAS_FEATURES)).alias("features")
            )
            fitted = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)
            weights = dict(
                zip(_BIAS_FEATURES, fitted.coefficients.toArray().tolist(), strict=True)
            )
            model = replace(model, intercept=fitted.intercept, weights=weights)
        regression = {"intercept": model.intercept, "weights": model.weights}
        write_text_atomically(
            ratings.sparkSession,
            f"{path}/regression.json",
            json.dumps(regression, indent=2),
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LikeModel":
        regression = json.loads(read_text(spark, f"{path}/regression.json"))
        return cls(
            spark.read.parquet(f"{path}/users"),
            spark.read.parquet(f"{path}/movies"),
            **regression,
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``probability`` to materialized pairs. Unknown users and movies are treated as average."""
        log_odds = self.intercept + sum(
            weight * col(feature) for feature, weight in self.weights.items()
        )
        probability = (1 / (1 + exp(-log_odds))).alias("probability")
        return self._with_habits(pairs, leave_out_own=False).select(
            *pairs.columns, probability
        )

    def _with_habits(self, pairs: DataFrame, leave_out_own: bool) -> DataFrame:
        """Add the bias features. Training excludes each rating from its own features to avoid target leakage."""
        joined = pairs
        for key, totals in zip(PAIR_KEYS, (self.users, self.movies), strict=True):
            joined = salted_join(joined, totals, key, "left", find_hot_keys(pairs, key))
        features = {}
        for side in _SIDES:
            for signal in _SIGNALS:
                excluded_value, n_excluded = (signal, 1) if leave_out_own else (0, 0)
                bias_expr = f"({side}_{signal} - {excluded_value}) / ({side}_count - {n_excluded} + {_PRIOR_RATINGS})"
                features[f"{side}_{signal}"] = expr(f"coalesce({bias_expr}, 0)")
        return joined.withColumns(features)
