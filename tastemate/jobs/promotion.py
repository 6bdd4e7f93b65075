"""Job that retrains the neighbour model with new rating events and promotes it only if its MAE does not regress."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, count, expr

from tastemate.functions.ratings import absolute_error, quantize_score
from tastemate.operators.cleaning import get_latest_ratings
from tastemate.operators.feed import merged_ratings
from tastemate.operators.frames import (
    PAIR_KEYS,
    alias_columns,
    cross_join_summaries,
    total,
)
from tastemate.operators.model import NeighbourModel
from tastemate.session import run_in_parallel
from tastemate.sources.model_store import ModelStore
from tastemate.sources.scratch import materialize, scratch_scope
from tastemate.sources.tables import create_literal_table

_METRICS_SCHEMA = (
    "n_ratings bigint, n_users bigint, n_test bigint, n_supported bigint, mae double"
)


def promote_if_no_worse(
    store: ModelStore, log_df: DataFrame, events_df: DataFrame, test_log_df: DataFrame
) -> DataFrame:
    """Promote the candidate model if its MAE is no worse, and return one row of metrics and ``is_live`` per model.

    The ``current`` model is trained on ``log_df``, and the ``candidate`` on ``log_df`` merged with ``events_df``. Both
    are loaded from the store and evaluated on the test pairs that neither was trained on.

    The job is idempotent: a resumed or repeated run reuses the saved models, ends with the same live model and never
    rolls back a candidate that has passed. An empty store is initialized with the current model. If the store serves
    any other model, ``ValueError`` is raised and that model stays live.
    """
    spark = store.spark
    with scratch_scope(spark):
        saved_models = run_in_parallel(
            spark,
            lambda: store.train(log_df),
            lambda: store.train(materialize(merged_ratings(log_df, events_df))),
        )
        if store.version() < 0:
            store.publish(saved_models[0])
        elif not any(map(store.is_live, saved_models)):
            raise ValueError(
                f"The live model in {store.path} was not trained on this log with the standard settings."
            )
        models, test_df = [
            store.open(metadata) for metadata in saved_models
        ], get_latest_ratings(test_log_df)
        for model in models:
            test_df = test_df.join(model.deviations, PAIR_KEYS, "left_anti")
        test_df = materialize(test_df)
        current_metrics, candidate_metrics = run_in_parallel(
            spark,
            lambda: _evaluate_model(models[0], test_df),
            lambda: _evaluate_model(models[1], test_df),
        )

    should_promote = (
        None not in (current_metrics.mae, candidate_metrics.mae)
        and candidate_metrics.steps <= current_metrics.steps
    )
    store.publish(saved_models[should_promote])
    rows = [
        ("current", *current_metrics[:-1], not should_promote),
        ("candidate", *candidate_metrics[:-1], should_promote),
    ]
    return create_literal_table(
        spark, rows, f"model string, {_METRICS_SCHEMA}, is_live boolean"
    )


def _evaluate_model(model: NeighbourModel, test_df: DataFrame) -> Row:
    """Return the model's ``_METRICS_SCHEMA`` fields followed by ``steps``, the quantized MAE used for comparison."""
    counts_df = model.users.agg(
        *alias_columns(n_ratings=total("n_ratings"), n_users=count("*"))
    )
    mae = avg(absolute_error())
    metric_cols = alias_columns(
        n_test=count("*"),
        n_supported=expr("count_if(n_support > 0)"),
        mae=mae,
        steps=quantize_score(mae),
    )
    return cross_join_summaries(
        counts_df, model.predict(test_df).agg(*metric_cols)
    ).first()
