"""Queries that evaluate and tune the predictors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tastemate.constants import BASELINE_MAE, SWEEP_KS, WIDE_K
from tastemate.operators import evaluate
from tastemate.operators.validation import backtest_quarters, cross_validate
from tastemate.plans.inputs import load_matrix_and_holdout
from tastemate.sources.reports import write_optional_report
from tastemate.sources.tables import read_table


def model_comparison(
    spark: SparkSession, data_dir: str, *, report: str | None = None
) -> DataFrame:
    """Compare the test errors of all six predictors against the user-mean baseline."""

    def format_report(rows: list[Row]) -> dict:
        metrics = ("mae", "rmse", "mae_minus_baseline")
        return {
            "n_test": rows[0].n_test,
            "models": {row.model: {m: row[m] for m in metrics} for row in rows},
        }

    return write_optional_report(
        evaluate.compare_predictors(*load_matrix_and_holdout(spark, data_dir)),
        report,
        format_report,
    )


def knn_variant_comparison(
    spark: SparkSession, data_dir: str, *, k: int = WIDE_K
) -> DataFrame:
    """Compare kNN MAE with and without the user as their own neighbour, and with and without zero-deviation ratings."""
    errors = evaluate.sweep_rule_choices(*load_matrix_and_holdout(spark, data_dir), k)
    return errors.select("include_self", "skip_zero_deviation", "mae")


def k_sweep_mae(
    spark: SparkSession, data_dir: str, *, ks: Sequence[int] = SWEEP_KS
) -> DataFrame:
    """Compare the MAE for each ``k`` against the measured user-mean baseline, and report storage and capacity."""
    matrix, test_df = load_matrix_and_holdout(spark, data_dir)
    errors = evaluate.sweep_k(matrix, test_df, ks).select("k", "mae", "baseline_mae")
    return evaluate.with_capacity(errors, matrix.n_users, col("baseline_mae"))


def lowest_k_search(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_mae: float = BASELINE_MAE,
    max_k: int = WIDE_K
) -> DataFrame:
    """Compute the MAE for every neighbourhood size up to ``max_k`` and flag the smallest that beats the baseline."""
    error_curve = evaluate.sweep_every_k(
        *load_matrix_and_holdout(spark, data_dir), max_k
    )
    return evaluate.with_lowest_adequate_k(error_curve, baseline_mae)


def min_overlap_sweep(
    spark: SparkSession, data_dir: str, *, overlaps: Sequence[int] = (1, 2, 3, 5)
) -> DataFrame:
    """Tune the minimum number of co-rated movies required to use the similarity between two users."""
    errors = evaluate.sweep_min_overlap(
        *load_matrix_and_holdout(spark, data_dir), overlaps
    )
    return errors.select("min_common", "mae", "n_covered")


def knn_cross_validation(
    spark: SparkSession, data_dir: str, *, ks: Sequence[int] = (10, 30, 100)
) -> DataFrame:
    """Cross-validate the neighbourhood size on five folds of the rating log."""
    return cross_validate(read_table(spark, data_dir, "ratings"), ks)


def temporal_backtest(
    spark: SparkSession, data_dir: str, *, n_quarters: int = 4
) -> DataFrame:
    """Backtest each of the last ``n_quarters`` quarters with a model trained only on earlier ratings."""
    return backtest_quarters(read_table(spark, data_dir, "ratings"), n_quarters)


def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the kNN error by user and movie rating counts."""
    return evaluate.compute_errors_by_activity(
        *load_matrix_and_holdout(spark, data_dir)
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the kNN error by the number of neighbours who rated the movie."""
    return evaluate.compute_errors_by_support(*load_matrix_and_holdout(spark, data_dir))
