"""Approximate queries that may trade a small, bounded error for lower compute cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemate.constants import DEFAULT_K
from tastemate.operators.estimates import (
    estimate_errors,
    estimate_like_threshold,
    estimate_model_size,
)
from tastemate.operators.matrix import normalize
from tastemate.operators.shortlists import (
    PruningConfig,
    find_approximate_neighbours,
    find_similar_cosine_pairs,
    find_similar_jaccard_pairs,
)
from tastemate.plans.inputs import load_matrix_and_holdout, load_training_matrix
from tastemate.sources.tables import read_table


def approx_like_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the like threshold in a single pass."""
    return estimate_like_threshold(normalize(read_table(spark, data_dir, "ratings")))


def approx_knn(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    min_recall: float = 0.95,
    **thinning: float
) -> DataFrame:
    """Find each user's approximate ``k`` nearest neighbours, avoiding a full self-join on popular movies.

    Extra keyword arguments are passed to ``PruningConfig``, as in ``approx_cosine_pairs`` and ``approx_jaccard_pairs``.
    """
    return find_approximate_neighbours(
        load_training_matrix(spark, data_dir), k, min_recall, PruningConfig(**thinning)
    )


def approx_cosine_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3, **thinning: float
) -> DataFrame:
    """Find user pairs with high cosine similarity, avoiding a full self-join on popular movies."""
    pairs = find_similar_cosine_pairs(
        load_training_matrix(spark, data_dir), threshold, PruningConfig(**thinning)
    )
    return pairs.withColumnRenamed("similarity", "estimate")


def approx_jaccard_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3, **thinning: float
) -> DataFrame:
    """Find user pairs whose likes have high Jaccard similarity, avoiding a full self-join on popular movies."""
    return find_similar_jaccard_pairs(
        load_training_matrix(spark, data_dir), threshold, PruningConfig(**thinning)
    )


def approx_model_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of similarities and their storage size before building the model."""
    return estimate_model_size(read_table(spark, data_dir, "ratings"))


def approx_knn_mae(
    spark: SparkSession,
    data_dir: str,
    *,
    ks: Sequence[int] = (10, 30, 100, 200),
    max_error: float = 0.02
) -> DataFrame:
    """Estimate the test MAE for each neighbourhood size from the smallest sample that ``max_error`` allows."""
    return estimate_errors(*load_matrix_and_holdout(spark, data_dir), ks, max_error)
