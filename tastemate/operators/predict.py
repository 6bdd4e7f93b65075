"""Predict ratings by adjusting the user's mean with the similarity-weighted deviations of the movie's raters."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, when, zeroifnull

from tastemate.constants import DEFAULT_K, MIN_TOTAL_SIMILARITY, NEUTRAL_DEVIATION
from tastemate.functions.ratings import predicted_rating, weighted_mean
from tastemate.kernels.votes import VoteFilter, vote_means
from tastemate.operators.frames import PAIR_KEYS
from tastemate.operators.matrix import RatingMatrix
from tastemate.operators.neighbours import (
    Neighbourhood,
    aggregate_votes_by_user,
    neighbour_votes,
)
from tastemate.operators.similarity import (
    Similarity,
    cosine_similarity,
    jaccard_similarity,
)
from tastemate.operators.skew import HotKeys, find_hot_keys, salted_join
from tastemate.session import run_in_parallel
from tastemate.sources.scratch import run_steps_by_size

# With no neighbour limit, the cosine predictor includes the user's own rating and the Jaccard predictor does not.
ALL_RATERS = Neighbourhood(k=None, include_self=True)
ALL_OTHER_RATERS = Neighbourhood(k=None)

BASELINE_PREDICTORS = ("user_mean", "movie_deviation")
NEIGHBOUR_PREDICTORS = ("cosine", "jaccard", "knn", "jaccard_knn")

_MEANS = {"deviation": "double", "support": "bigint"}


class VoterCriteria(NamedTuple):
    """Thresholds that neighbour votes must exceed to contribute to a prediction.

    Attributes:
        min_deviation: If set, a voter's absolute deviation must exceed this value.
        min_weight: The sum of the voters' absolute similarities must exceed this value.
    """

    min_deviation: float | None = None
    min_weight: float = MIN_TOTAL_SIMILARITY

    def have_a_say(self, votes: Any) -> Any:
        """Select votes whose absolute deviation exceeds ``min_deviation``, if set (a ``VoteFilter``)."""
        threshold = -1.0 if self.min_deviation is None else self.min_deviation
        return (votes["deviation"] > threshold) | (votes["deviation"] < -threshold)


# Exclude neighbours whose rating equals their mean, and accept any positive total weight.
OPINIONATED_VOTERS = VoterCriteria(NEUTRAL_DEVIATION, 0.0)


class UserMeans(Protocol):
    """A model that provides ``user_id, n_ratings, mean_rating`` and the global mean rating."""

    users: DataFrame
    global_mean: float | None


def with_baseline(
    targets: DataFrame, model: UserMeans, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``baseline`` (the user's mean) and ``n_ratings``. Unknown users get the global mean and a null count."""
    user_means = model.users.selectExpr(
        "user_id", "n_ratings", "mean_rating AS baseline"
    )
    joined = salted_join(targets, user_means, "user_id", "left", hot)
    return joined.withColumn("baseline", coalesce("baseline", lit(model.global_mean)))


def with_predictions(
    targets: DataFrame,
    votes: DataFrame,
    rules: Mapping[str, str] | None = None,
    min_weight: float = MIN_TOTAL_SIMILARITY,
    hot: HotKeys = HotKeys("user_id"),
) -> DataFrame:
    """Add predictions from neighbour ``votes`` to ``targets``, which must have a ``baseline`` column.

    ``rules`` maps each output column to a SQL predicate that selects its votes, so a parameter sweep needs only
    one aggregation. By default, all votes contribute to ``prediction``. Each column ``x`` comes with ``x_support``
    (vote count), ``x_weight`` (sum of absolute similarities) and ``x_deviation`` (weighted mean deviation).
    ``hot`` is needed only if ``targets`` contains duplicate pairs.
    """
    rules = rules or {"prediction": "true"}
    metric_exprs = {
        "deviation": "sum(similarity * deviation)",
        "weight": "sum(abs(similarity))",
        "support": "count(*)",
    }
    agg_exprs = {
        f"{name}_{metric}": f"{sql} FILTER (WHERE {predicate})"
        for name, predicate in rules.items()
        for metric, sql in metric_exprs.items()
    }
    vote_totals = votes.groupBy(*PAIR_KEYS).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    means = {
        f"{name}_deviation": weighted_mean(
            col(f"{name}_deviation"), col(f"{name}_weight"), min_weight
        )
        for name in rules
    }
    predictions = {
        name: predicted_rating(col("baseline"), col(f"{name}_deviation"))
        for name in rules
    }
    joined = salted_join(targets, vote_totals, PAIR_KEYS, "left", hot).fillna(
        0, list(agg_exprs)
    )
    return joined.withColumns(means).withColumns(predictions)


def compute_mean_votes(
    similarity: Similarity,
    rule: Neighbourhood,
    targets: DataFrame,
    filters: Mapping[str, VoteFilter],
    *details: str,
    min_weight: float = MIN_TOTAL_SIMILARITY,
) -> DataFrame:
    """Aggregate the votes selected by each filter, for every pair with votes from a top-k neighbourhood.

    Filters can also read a vote's ``place`` and ``details``. Each filter ``x`` produces ``x_support`` (vote count) and
    ``x_deviation`` (weighted mean, null unless the total weight exceeds ``min_weight``). These are computed in the task
    that produces the votes, so only the per-pair aggregates are shuffled.
    """
    dtypes = dict(similarity.raters.dtypes)
    metric_types = {
        f"{name}_{metric}": dtype
        for name in filters
        for metric, dtype in _MEANS.items()
    }
    column_types = {"user_id": dtypes["col"], "movie_id": dtypes["key"]} | metric_types
    means = aggregate_votes_by_user(
        similarity,
        rule,
        targets,
        *details,
        in_task=partial(vote_means, filters=filters, min_weight=min_weight),
        across_tasks=lambda votes: _vote_means(votes, filters, min_weight),
        schema=", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )
    # Tasks emit a separate row per neighbourhood variant, so merge them into one row per pair.
    return means.groupBy(*PAIR_KEYS).agg(
        *(F.max(name).alias(name) for name in metric_types)
    )


def _vote_means(
    votes: DataFrame, filters: Mapping[str, VoteFilter], min_weight: float
) -> DataFrame:
    agg_exprs = []
    for name, predicate in filters.items():
        similarity = when(predicate(votes), col("similarity"))
        weighted_sum = F.sum(similarity * col("deviation"))
        weight = F.sum(F.abs(similarity))
        agg_exprs.append(
            when(weight > min_weight, weighted_sum / weight).alias(f"{name}_deviation")
        )
        agg_exprs.append(count(similarity).alias(f"{name}_support"))
    return votes.groupBy(*PAIR_KEYS).agg(*agg_exprs)


def with_mean_votes(targets: DataFrame, means: DataFrame) -> DataFrame:
    """Join :func:`compute_mean_votes` onto distinct pairs with a ``baseline``, adding a prediction named after each filter."""
    names = [
        column.removesuffix("_support")
        for column in means.columns
        if column.endswith("_support")
    ]
    joined = targets.join(means, PAIR_KEYS, "left").fillna(
        0, [f"{name}_support" for name in names]
    )
    return joined.withColumns(
        {
            name: predicted_rating(col("baseline"), zeroifnull(f"{name}_deviation"))
            for name in names
        }
    )


def predict(
    matrix: RatingMatrix,
    targets: DataFrame,
    similarity: Similarity,
    rule: Neighbourhood,
    voters: VoterCriteria = VoterCriteria(),
) -> DataFrame:
    """Add ``baseline`` and ``prediction`` to ``targets``, a materialized table of distinct pairs.

    For a top-k neighbourhood, also add ``n_support``, the number of contributing neighbours.
    """
    if rule.k:
        means = compute_mean_votes(
            similarity,
            rule,
            targets,
            {"prediction": voters.have_a_say},
            min_weight=voters.min_weight,
        )
        predictions = with_mean_votes(with_baseline(targets, matrix), means)
        n_support = col("prediction_support").cast("int").alias("n_support")
        return predictions.select(*targets.columns, "baseline", "prediction", n_support)
    votes = neighbour_votes(
        similarity, rule, targets, merge=voters.min_deviation is None
    )
    if voters.min_deviation is not None:
        votes = votes.filter(voters.have_a_say(votes))
    predictions = with_predictions(
        with_baseline(targets, matrix), votes, min_weight=voters.min_weight
    )
    return predictions.select(*targets.columns, "baseline", "prediction")


def compute_movie_profiles(entries: DataFrame) -> DataFrame:
    """Aggregate normalized ratings into ``movie_id, n_raters, mean_rating, mean_deviation``."""
    return entries.groupBy("movie_id").agg(
        count("*").alias("n_raters"),
        avg("rating").alias("mean_rating"),
        avg("deviation").alias("mean_deviation"),
    )


def add_baseline_predictions(matrix: RatingMatrix, targets: DataFrame) -> DataFrame:
    """Add the two predictions that need no similarities, and the movie's ``n_raters``.

    ``user_mean`` is the baseline. ``movie_deviation`` adjusts it by the unweighted mean deviation of the movie's
    raters, for known users only.
    """
    movies = compute_movie_profiles(matrix.entries).drop("mean_rating")
    hot = find_hot_keys(targets, "movie_id")
    joined = salted_join(
        with_baseline(targets, matrix), movies, "movie_id", "left", hot
    )
    deviation = expr("if(n_ratings IS NULL, 0, coalesce(mean_deviation, 0))")
    baseline = col("baseline")
    return joined.withColumns(
        {
            "user_mean": baseline,
            "movie_deviation": predicted_rating(baseline, deviation),
        }
    )


def add_neighbour_predictions(
    matrix: RatingMatrix, targets: DataFrame, names: Sequence[str], k: int = DEFAULT_K
) -> DataFrame:
    """Apply :func:`add_baseline_predictions`, then add a column for each of the ``NEIGHBOUR_PREDICTORS`` in ``names``."""
    spark = targets.sparkSession
    cosine = cosine_similarity(matrix)
    predictions, jaccard = run_in_parallel(
        spark,
        lambda: add_baseline_predictions(matrix, targets),
        lambda: jaccard_similarity(matrix),
    )
    predictors = {
        "cosine": (cosine, ALL_RATERS),
        "jaccard": (jaccard, ALL_OTHER_RATERS),
        "knn": (cosine, Neighbourhood(k)),
        "jaccard_knn": (jaccard, Neighbourhood(k)),
    }
    vote_steps = (
        partial(neighbour_votes, *predictors[name], targets, merge=True)
        for name in names
    )
    for name, votes in zip(
        names, run_steps_by_size(spark, matrix.n_ratings, *vote_steps), strict=True
    ):
        predictions = with_predictions(predictions, votes, {name: "true"})
    return predictions
