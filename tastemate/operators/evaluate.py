"""Prediction error metrics and hyperparameter sweeps for the neighbour model.

A sweep ranks the neighbours once, for its largest neighbourhood, and evaluates every setting from the same votes.
"""

import itertools
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tastemate.constants import (
    BYTES_PER_SIMILARITY,
    DEFAULT_K,
    MEMORY_BUDGET_BYTES,
    NEUTRAL_DEVIATION,
)
from tastemate.functions.ratings import (
    absolute_error,
    bucketize_count,
    predicted_rating,
    weighted_mean,
)
from tastemate.kernels.errors import error_changes
from tastemate.operators.frames import PAIR_KEYS, alias_columns, union_frames
from tastemate.operators.matrix import RatingMatrix
from tastemate.operators.neighbours import (
    Neighbourhood,
    aggregate_votes_by_user,
    top_k_without_self_filter,
)
from tastemate.operators.predict import (
    BASELINE_PREDICTORS,
    NEIGHBOUR_PREDICTORS,
    VoterCriteria,
    add_baseline_predictions,
    compute_mean_votes,
    add_neighbour_predictions,
    predict,
    with_baseline,
    with_mean_votes,
)
from tastemate.operators.similarity import Similarity, cosine_similarity
from tastemate.sources.scratch import materialize
from tastemate.sources.tables import create_literal_table

# SQL templates for the error metrics. The placeholder is the name of the prediction column.
_ERRORS = {
    "n_test": "count(*)",
    "mae": "avg(abs(rating - {0}))",
    "rmse": "sqrt(avg(pow(rating - {0}, 2)))",
}


def compute_error_metrics(
    predictions: DataFrame, labels: Mapping[str, Mapping[str, Any]], **more: str
) -> DataFrame:
    """Return one row of metrics per prediction column in ``labels``, even if there are no test pairs.

    Each row has the column's label values, ``n_test``, ``mae``, ``rmse`` and any extra metrics in ``more``.
    """
    metric_structs = [
        struct(
            *(lit(value).alias(name) for name, value in label.items()),
            *(
                expr(f"{sql.format(column)} AS {name}")
                for name, sql in (_ERRORS | more).items()
            ),
        )
        for column, label in labels.items()
    ]
    return predictions.agg(array(*metric_structs).alias("rows")).select(inline("rows"))


def _with_global_aggregate(sweep: DataFrame, name: str, aggregate: Column) -> DataFrame:
    """Aggregate over the sweep results, which have one row per setting, and add the value to every row."""
    collected = sweep.agg(
        collect_list(struct(*sweep.columns)).alias("rows"), aggregate.alias(name)
    )
    return collected.select(inline("rows"), name)


def compare_predictors(
    matrix: RatingMatrix, test: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return ``model, n_test, mae, rmse, mae_minus_baseline`` per predictor. The baseline is the user's mean."""
    predictions = add_neighbour_predictions(matrix, test, NEIGHBOUR_PREDICTORS, k)
    errors = compute_error_metrics(
        predictions,
        {name: {"model": name} for name in BASELINE_PREDICTORS + NEIGHBOUR_PREDICTORS},
    )
    errors = _with_global_aggregate(
        errors, "baseline", expr("max(mae) FILTER (WHERE model = 'user_mean')")
    )
    return errors.withColumn("mae_minus_baseline", col("mae") - col("baseline")).drop(
        "baseline"
    )


def sweep_k(
    matrix: RatingMatrix,
    test: DataFrame,
    ks: Sequence[int],
    include_self: bool = False,
    similarity: Similarity | None = None,
) -> DataFrame:
    """Return ``k, n_test, mae, rmse`` per neighbourhood size, plus ``baseline_mae`` for the user-mean baseline.

    Uses cosine similarity by default.
    """
    similarity = similarity or cosine_similarity(matrix)
    filters = {f"k{k}": lambda votes, k=k: votes["place"] <= k for k in ks}
    means = compute_mean_votes(
        similarity, Neighbourhood(max(ks), include_self), test, filters
    )
    predictions = with_mean_votes(with_baseline(test, matrix), means)
    return compute_error_metrics(
        predictions,
        {f"k{k}": {"k": k} for k in ks},
        baseline_mae="avg(abs(rating - baseline))",
    )


def sweep_every_k(matrix: RatingMatrix, test: DataFrame, max_k: int) -> DataFrame:
    """Return ``k, mae`` for every neighbourhood size up to ``max_k``.

    A pair's error changes only at the ranks where it has a vote. Each vote therefore contributes one delta, and the
    curve is the baseline error plus the cumulative sum of the deltas.
    """
    targets = materialize(
        with_baseline(test, matrix).select(*PAIR_KEYS, "rating", "baseline")
    )
    deltas = aggregate_votes_by_user(
        cosine_similarity(matrix),
        Neighbourhood(max_k),
        targets.withColumn("actual", col("rating").cast("double")),
        "actual",
        "baseline",
        in_task=error_changes,
        across_tasks=lambda votes: _error_changes(
            votes.withColumnRenamed("actual", "rating")
        ),
        schema="k int, change double",
    )
    baseline_errors = targets.select(
        *alias_columns(k=lit(1), change=absolute_error("baseline"), n_test=lit(1))
    )
    sums = alias_columns(change=F.sum("change"), n_test=F.sum("n_test"))
    deltas_by_k = (
        union_frames(
            [
                deltas,
                baseline_errors,
                create_literal_table(test.sparkSession, [(1,)], "k int"),
            ]
        )
        .groupBy("k")
        .agg(*sums)
    )
    exploded = deltas_by_k.withColumn("k", explode(sequence("k", lit(max_k))))
    return exploded.groupBy("k").agg(*sums).selectExpr("k", "change / n_test AS mae")


def _error_changes(votes: DataFrame) -> DataFrame:
    window = Window.partitionBy(*PAIR_KEYS).orderBy("place")
    running_predictions = votes.withColumn(
        "expected",
        weighted_mean(
            expr("sum(similarity * deviation)").over(window),
            expr("sum(abs(similarity))").over(window),
        ),
    ).withColumn("prediction", predicted_rating(col("baseline"), col("expected")))
    previous_error = coalesce(
        lag(absolute_error()).over(window), absolute_error("baseline")
    )
    return running_predictions.select(
        *alias_columns(
            k=col("place").cast("int"), change=absolute_error() - previous_error
        )
    )


def with_lowest_adequate_k(sweep: DataFrame, baseline_mae: float | Column) -> DataFrame:
    """Add ``is_lowest``: true for the smallest ``k`` whose ``mae`` beats the baseline, and false elsewhere."""
    with_lowest = _with_global_aggregate(
        sweep, "lowest", F.min(when(col("mae") < baseline_mae, col("k")))
    )
    return with_lowest.selectExpr(*sweep.columns, "k <=> lowest AS is_lowest")


def reserved_bytes(n_users: int) -> Column:
    """Return the bytes needed to store ``k`` neighbours for every user."""
    return least(col("k"), lit(n_users)).cast("bigint") * n_users * BYTES_PER_SIMILARITY


def with_capacity(
    sweep: DataFrame,
    n_users: int,
    baseline_mae: float | Column,
    budget_bytes: int = MEMORY_BUDGET_BYTES,
) -> DataFrame:
    """Add ``storage_bytes``, plus ``margin`` and ``max_users`` within budget for the smallest ``k`` beating the baseline."""
    is_lowest = col("is_lowest")
    capacity_cols = alias_columns(
        storage_bytes=reserved_bytes(n_users),
        margin=when(is_lowest, col("mae") - baseline_mae),
        max_users=when(
            is_lowest, floor(budget_bytes / BYTES_PER_SIMILARITY / col("k"))
        ),
    )
    return with_lowest_adequate_k(sweep, baseline_mae).select(
        *sweep.columns, *capacity_cols
    )


def sweep_rule_choices(matrix: RatingMatrix, test: DataFrame, k: int) -> DataFrame:
    """Compute errors with and without the user as their own neighbour, and with and without zero-deviation votes."""

    def is_eligible(votes: Any, include_self: bool, skip_zero_deviation: bool) -> Any:
        in_top_k = (
            votes["place"] <= k if include_self else top_k_without_self_filter(votes, k)
        )
        return (
            in_top_k & VoterCriteria(NEUTRAL_DEVIATION).have_a_say(votes)
            if skip_zero_deviation
            else in_top_k
        )

    labels = {
        f"choice{index}": {"include_self": include_self, "skip_zero_deviation": skip}
        for index, (include_self, skip) in enumerate(
            itertools.product((True, False), repeat=2)
        )
    }
    filters = {
        name: partial(is_eligible, **options) for name, options in labels.items()
    }
    means = compute_mean_votes(
        cosine_similarity(matrix),
        Neighbourhood(k + 1, include_self=True),
        test,
        filters,
    )
    return compute_error_metrics(
        with_mean_votes(with_baseline(test, matrix), means), labels
    )


def sweep_min_overlap(
    matrix: RatingMatrix, test: DataFrame, overlaps: Sequence[int], k: int = DEFAULT_K
) -> DataFrame:
    """Compute errors per ``min_common``, plus ``n_covered``, the number of pairs with enough neighbour weight."""
    neighbourhood = Neighbourhood(k, min_common=tuple(overlaps))
    filters = {
        f"common{n}": lambda votes, variant=variant: votes["variant"] == variant
        for variant, n in enumerate(overlaps)
    }
    means = compute_mean_votes(
        cosine_similarity(matrix), neighbourhood, test, filters, "variant"
    )
    return compute_error_metrics(
        with_mean_votes(with_baseline(test, matrix), means),
        {f"common{n}": {"min_common": n} for n in overlaps},
        n_covered="count({0}_deviation)",
    )


def compute_errors_by_activity(
    matrix: RatingMatrix, test: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return ``user_band, movie_band, n_test, mae``, bucketed by the user's and movie's training rating counts."""
    means = compute_mean_votes(
        cosine_similarity(matrix),
        Neighbourhood(k),
        test,
        {"prediction": VoterCriteria().have_a_say},
    )
    predictions = with_mean_votes(add_baseline_predictions(matrix, test), means)
    by_band = predictions.groupBy(
        *alias_columns(
            user_band=bucketize_count("n_ratings"),
            movie_band=bucketize_count("n_raters"),
        )
    )
    return by_band.agg(*alias_columns(n_test=count("*"), mae=avg(absolute_error())))


def compute_errors_by_support(
    matrix: RatingMatrix, test: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return ``n_support, n_test, mae, baseline_mae``, grouped by the number of neighbours who rated the movie."""
    predictions = predict(matrix, test, cosine_similarity(matrix), Neighbourhood(k))
    return predictions.groupBy("n_support").agg(
        *alias_columns(
            n_test=count("*"),
            mae=avg(absolute_error()),
            baseline_mae=avg(absolute_error("baseline")),
        )
    )
