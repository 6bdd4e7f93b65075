"""Jobs that fit a model on a training set and evaluate its error on a test set.

Both sets are deduplicated by user and movie, keeping the last line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, count_distinct, count_if

from tastemate.constants import BASELINE_MAE, MEMORY_BUDGET_BYTES, SWEEP_KS, WIDE_K
from tastemate.functions.ratings import absolute_error
from tastemate.operators.evaluate import compute_error_metrics, sweep_k, with_capacity
from tastemate.operators.frames import PAIR_KEYS, alias_columns, cross_join_summaries
from tastemate.operators.matrix import RatingMatrix, build_train_and_test
from tastemate.operators.neighbours import Neighbourhood, compute_votes_with_pair_stats
from tastemate.operators.predict import (
    ALL_OTHER_RATERS,
    ALL_RATERS,
    OPINIONATED_VOTERS,
    VoterCriteria,
    predict,
    with_baseline,
    with_predictions,
)
from tastemate.operators.similarity import cosine_similarity, jaccard_similarity
from tastemate.operators.statistics import describe_overlaps
from tastemate.session import run_in_parallel
from tastemate.sources.intake import MatrixBounds, BatchValidator
from tastemate.sources.reports import write_optional_report
from tastemate.sources.scratch import materialize
from tastemate.sources.text import TAB


def _load(
    train_lines: DataFrame,
    test_lines: DataFrame,
    intake: BatchValidator,
    separator: str = TAB,
    bounds: MatrixBounds = MatrixBounds(),
) -> tuple[RatingMatrix, DataFrame]:
    train_df, test_df, _ = run_in_parallel(
        train_lines.sparkSession,
        lambda: intake.ratings(train_lines, "train", separator, bounds),
        lambda: intake.ratings(test_lines, "test", separator, bounds),
        lambda: intake.check_counts(train_lines, test_lines),
    )
    return build_train_and_test(train_df, test_df, latest_by="line_id")


def similarity_report(
    train_lines: DataFrame,
    test_lines: DataFrame,
    report: str | None = None,
    *,
    intake: BatchValidator | None = None,
    baseline_mae: float = BASELINE_MAE,
) -> DataFrame:
    """Return one row with the MAE of the cosine and Jaccard predictors and the cost of the cosine model."""
    intake = intake or BatchValidator()
    matrix, test_df = _load(train_lines, test_lines, intake)

    def compute_mae(output_col: str, predictions_df: DataFrame) -> DataFrame:
        return materialize(predictions_df.agg(avg(absolute_error()).alias(output_col)))

    def compute_cosine_mae_and_cost() -> tuple[DataFrame, DataFrame]:
        votes_df, pair_stats = compute_votes_with_pair_stats(
            cosine_similarity(matrix), ALL_RATERS, test_df
        )
        predictions_df = with_predictions(with_baseline(test_df, matrix), votes_df)
        return compute_mae("cosine_mae", predictions_df), describe_overlaps(
            matrix, pair_stats
        )

    (cosine_mae_df, cost_df), jaccard_mae_df = run_in_parallel(
        test_df.sparkSession,
        compute_cosine_mae_and_cost,
        lambda: compute_mae(
            "jaccard_mae",
            predict(matrix, test_df, jaccard_similarity(matrix), ALL_OTHER_RATERS),
        ),
    )
    error_cols = alias_columns(
        cosine_mae=col("cosine_mae"),
        cosine_minus_baseline=col("cosine_mae") - baseline_mae,
        jaccard_mae=col("jaccard_mae"),
        jaccard_minus_cosine=col("jaccard_mae") - col("cosine_mae"),
    )

    def build_report(rows: list[Row]) -> dict:
        (row,) = rows
        return {
            "cosine": {
                "mae": row.cosine_mae,
                "baseline": baseline_mae,
                "minus_baseline": row.cosine_minus_baseline,
            },
            "jaccard": {
                "mae": row.jaccard_mae,
                "minus_cosine": row.jaccard_minus_cosine,
            },
            "similarities": {
                "computations": row.n_computations,
                "bytes": row.similarity_bytes,
            },
            "overlap": {
                stat: row[f"overlap_{stat}"]
                for stat in ("min", "max", "mean", "stddev")
            },
            "input_faults": intake.findings,
        }

    return write_optional_report(
        cross_join_summaries(cosine_mae_df, jaccard_mae_df, cost_df).select(
            *error_cols, *cost_df.columns
        ),
        report,
        build_report,
    )


def neighbourhood_sweep(
    train_lines: DataFrame,
    test_lines: DataFrame,
    report: str | None = None,
    *,
    intake: BatchValidator | None = None,
    ks: Sequence[int] = SWEEP_KS,
    baseline_mae: float = BASELINE_MAE,
    budget_bytes: int = MEMORY_BUDGET_BYTES,
) -> DataFrame:
    """Compute the MAE and storage per neighbourhood size, counting each user as one of their own neighbours.

    The smallest size that beats the baseline also reports its ``margin`` and the ``max_users`` that fit in the budget.
    """
    intake = intake or BatchValidator()
    matrix, test_df = _load(train_lines, test_lines, intake)
    mae_df = sweep_k(matrix, test_df, ks, include_self=True).select("k", "mae")

    def build_report(rows: list[Row]) -> dict:
        qualifying_rows = [row for row in rows if row.margin is not None]
        return {
            "sizes": {
                str(row.k): {"mae": row.mae, "storage_bytes": row.storage_bytes}
                for row in sorted(rows)
            },
            "baseline_mae": baseline_mae,
            "lowest_adequate": next(
                ({"k": row.k, "margin": row.margin} for row in qualifying_rows), None
            ),
            "memory": {
                "budget_bytes": budget_bytes,
                "max_users": qualifying_rows[0].max_users if qualifying_rows else None,
            },
            "input_faults": intake.findings,
        }

    return write_optional_report(
        with_capacity(mae_df, matrix.n_users, baseline_mae, budget_bytes),
        report,
        build_report,
    )


def neighbourhood_error(
    train_lines: DataFrame,
    test_lines: DataFrame,
    report: str | None = None,
    *,
    intake: BatchValidator | None = None,
    k: int = WIDE_K,
    separator: str = TAB,
    users: int | None = None,
    movies: int | None = None,
    voters: VoterCriteria = OPINIONATED_VOTERS,
) -> DataFrame:
    """Evaluate predictions from the ``k`` nearest other users and return one row of ``k, n_users, n_movies, n_test, mae``.

    ``users`` and ``movies`` declare the maximum ids. When set, lines with out-of-range ids are rejected as invalid, and
    declared users without ratings occupy neighbour slots with similarity 0.
    """
    intake = intake or BatchValidator()
    matrix, test_df = _load(
        train_lines, test_lines, intake, separator, MatrixBounds(users, movies)
    )
    predictions_df = predict(
        matrix,
        test_df,
        cosine_similarity(matrix).with_declared_users(users),
        Neighbourhood(k),
        voters,
    )
    return _compute_error_metrics(matrix, predictions_df, k, intake, report)


def neighbourhood_predictions(
    train_lines: DataFrame,
    test_lines: DataFrame,
    report: str | None = None,
    *,
    intake: BatchValidator | None = None,
    k: int = WIDE_K,
    separator: str = TAB,
    users: int | None = None,
    movies: int | None = None,
    voters: VoterCriteria = OPINIONATED_VOTERS,
) -> DataFrame:
    """Return the predictions that :func:`neighbourhood_error` evaluates, optionally writing the same report.

    Output columns: ``user_id, movie_id, rating, prediction, n_voters``.
    """
    intake = intake or BatchValidator()
    matrix, test_df = _load(
        train_lines, test_lines, intake, separator, MatrixBounds(users, movies)
    )
    predictions_df = predict(
        matrix,
        test_df,
        cosine_similarity(matrix).with_declared_users(users),
        Neighbourhood(k),
        voters,
    )
    if report:
        _compute_error_metrics(
            matrix, predictions_df := materialize(predictions_df), k, intake, report
        )
    return predictions_df.selectExpr(
        *PAIR_KEYS, "rating", "prediction", "n_support AS n_voters"
    )


def _compute_error_metrics(
    matrix: RatingMatrix,
    predictions_df: DataFrame,
    k: int,
    intake: BatchValidator,
    report: str | None,
) -> DataFrame:
    counts_df = matrix.entries.agg(
        *alias_columns(
            n_users=count_if("is_first"), n_movies=count_distinct("movie_id")
        )
    )
    metrics_df = cross_join_summaries(
        compute_error_metrics(predictions_df, {"prediction": {"k": k}}), counts_df
    )

    def build_report(rows: list[Row]) -> dict:
        (row,) = rows
        return {
            "k": row.k,
            "train": {"users": row.n_users, "movies": row.n_movies},
            "test": {"pairs": row.n_test, "mae": row.mae},
            "input_faults": intake.findings,
        }

    return write_optional_report(
        metrics_df.select("k", "n_users", "n_movies", "n_test", "mae"),
        report,
        build_report,
    )
