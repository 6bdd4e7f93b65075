"""Cheap approximations of metrics that are expensive to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    posexplode,
)

from tastemate.constants import BYTES_PER_SIMILARITY, LIKE_QUANTILE
from tastemate.functions.ratings import absolute_error
from tastemate.operators.cleaning import filter_valid_rows
from tastemate.operators.evaluate import sweep_k
from tastemate.operators.frames import (
    PAIR_KEYS,
    hash_sample,
    alias_columns,
    cross_join_summaries,
)
from tastemate.operators.matrix import RatingMatrix
from tastemate.operators.predict import with_baseline
from tastemate.operators.similarity import cosine_similarity
from tastemate.operators.skew import salted_join
from tastemate.sources.scratch import materialize

# The relative rank error of the quantile sketch is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# HLL sketches with 2^8 registers have a 6.5% error. Users who share most partners would have correlated errors,
# so they are spread across independently hashed families, which reduces the error of the total to 2.3% at worst.
_SKETCH_BITS = 8
_SKETCH_FAMILIES = 8

# The z-score that keeps an estimated error within its bound at 99% confidence.
_STANDARD_ERRORS = 2.58

# Sampling saves nothing above this fraction.
_LARGEST_SHARE = 0.9


def estimate_like_threshold(
    entries: DataFrame, quantile: float = LIKE_QUANTILE
) -> DataFrame:
    """Return ``n_ratings, threshold`` from one pass over normalized ratings, using a mergeable quantile sketch."""
    threshold = percentile_approx("deviation", quantile, _QUANTILE_ACCURACY)
    return entries.agg(*alias_columns(n_ratings=count("*"), threshold=threshold))


def estimate_model_size(rating_log: DataFrame) -> DataFrame:
    """Return ``est_users, est_movies, est_pairs, est_bytes`` for the similarity model without generating user pairs.

    Each movie's raters are aggregated into a fixed-size HyperLogLog sketch. The union of the sketches of a user's
    movies estimates how many users have a movie in common with them.
    """
    pairs = materialize(filter_valid_rows(rating_log).select(*PAIR_KEYS).distinct())
    sketches_sql = ", ".join(
        f"hll_sketch_agg(xxhash64({family}, user_id), {_SKETCH_BITS})"
        for family in range(_SKETCH_FAMILIES)
    )
    movie_sketches = pairs.groupBy("movie_id").agg(
        expr(f"array({sketches_sql}) AS sketches")
    )
    movie_sketches = movie_sketches.select(
        "movie_id", posexplode("sketches").alias("family", "raters")
    )
    pairs_with_family = pairs.withColumn(
        "family", expr(f"int(pmod(xxhash64(user_id), {_SKETCH_FAMILIES}))")
    )
    sketches_by_user = salted_join(
        pairs_with_family, movie_sketches, ["movie_id", "family"]
    ).groupBy("user_id")
    partner_counts = sketches_by_user.agg(
        expr("hll_sketch_estimate(hll_union_agg(raters)) - 1 AS n_partners")
    )
    user_summary = partner_counts.selectExpr(
        "count(*) AS est_users", "coalesce(sum(n_partners), 0) DIV 2 AS est_pairs"
    )
    estimates = cross_join_summaries(
        user_summary, pairs.selectExpr("count(DISTINCT movie_id) AS est_movies")
    )
    return estimates.selectExpr(
        "est_users",
        "est_movies",
        "est_pairs",
        f"est_pairs * {BYTES_PER_SIMILARITY} AS est_bytes",
    )


def estimate_errors(
    matrix: RatingMatrix, test: DataFrame, ks: Sequence[int], max_error: float
) -> DataFrame:
    """Return ``k, n_test, est_mae`` from a sample of the test pairs, finding neighbours only for the sampled users.

    The error of the user-mean baseline is cheap, so it is computed over all pairs. The sample only estimates how much
    the neighbours change it. That difference has lower variance than the ratings have around their users' means, so the
    latter gives a sample size that keeps the estimate within ``max_error``. If ``max_error`` is 0, all pairs are used.
    """
    error = absolute_error("baseline")
    n_test, baseline_mae, baseline_mse = (
        with_baseline(test, matrix).agg(count("*"), avg(error), avg(error**2)).first()
    )
    fraction = (
        1 / (1 + n_test * (max_error / _STANDARD_ERRORS) ** 2 / baseline_mse)
        if baseline_mse
        else 1.0
    )
    sample = hash_sample(
        test, PAIR_KEYS, fraction if fraction <= _LARGEST_SHARE else 1.0
    )
    similarity = cosine_similarity(matrix).for_users(
        sample.select("user_id").distinct()
    )
    estimate = col("mae") - col("baseline_mae") + lit(baseline_mae)
    errors = sweep_k(matrix, sample, ks, similarity=similarity)
    return errors.select(
        "k", *alias_columns(n_test=lit(n_test).cast("bigint"), est_mae=estimate)
    )
