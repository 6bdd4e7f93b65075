"""Cross-validation and backtesting of the neighbour model on a rating log. Small splits run in parallel."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tastemate.constants import DEFAULT_K
from tastemate.operators.cleaning import get_latest_ratings, filter_valid_rows
from tastemate.operators.evaluate import sweep_k
from tastemate.operators.frames import union_frames
from tastemate.operators.matrix import RatingMatrix, build_train_and_test
from tastemate.sources.scratch import (
    run_steps_by_size,
    materialize,
    materialize_with_count,
)
from tastemate.sources.tables import create_literal_table


def cross_validate(
    rating_log: DataFrame, k_values: Sequence[int], n_folds: int = 5
) -> DataFrame:
    """Evaluate each fold with a model trained on the other folds, and return ``fold, k, n_test, mae``.

    Fold assignment is deterministic: ``user_id + 2 * movie_id`` modulo the number of folds.
    """
    ratings, n_ratings = materialize_with_count(get_latest_ratings(rating_log))
    # Apply the modulo to each id first, since their sum could overflow.
    fold_expr = expr(
        f"pmod(user_id % {n_folds} + 2 * (movie_id % {n_folds}), {n_folds})"
    )

    def evaluate_fold(fold: int) -> DataFrame:
        matrix = RatingMatrix.build(ratings.filter(fold_expr != fold), latest_by=None)
        errors = sweep_k(matrix, ratings.filter(fold_expr == fold), k_values)
        return materialize(errors.selectExpr(f"{fold} AS fold", "k", "n_test", "mae"))

    return union_frames(
        run_steps_by_size(
            rating_log.sparkSession,
            n_ratings,
            *(partial(evaluate_fold, fold) for fold in range(n_folds)),
        )
    )


def backtest_quarters(
    rating_log: DataFrame, n_quarters: int = 4, k: int = DEFAULT_K
) -> DataFrame:
    """Backtest the latest calendar quarters that have ratings, and return ``quarter_start, n_train, n_test, mae``.

    Each quarter is evaluated with a model trained only on earlier ratings. Rows with a null timestamp are excluded.
    """
    spark = rating_log.sparkSession
    dated_ratings = filter_valid_rows(rating_log).filter("rated_at IS NOT NULL")
    quarter = expr("unix_date(trunc(date(rated_at), 'quarter'))")
    recent_quarters = (
        dated_ratings.select(quarter.alias("first_day"))
        .distinct()
        .orderBy(desc("first_day"))
        .limit(n_quarters)
    )

    def evaluate_quarter(first_day: int) -> DataFrame:
        matrix, test = build_train_and_test(
            dated_ratings.filter(quarter < first_day),
            dated_ratings.filter(quarter == first_day),
        )
        label_exprs = (
            f"date_from_unix_date({first_day}) AS quarter_start",
            f"bigint({matrix.n_ratings}) AS n_train",
        )
        return materialize(
            sweep_k(matrix, test, [k]).selectExpr(*label_exprs, "n_test", "mae")
        )

    steps = (
        partial(evaluate_quarter, row.first_day) for row in recent_quarters.collect()
    )
    results = run_steps_by_size(spark, dated_ratings.count(), *steps)
    empty_result = create_literal_table(
        spark, [], "quarter_start date, n_train bigint, n_test bigint, mae double"
    )
    return union_frames([empty_result, *results])
