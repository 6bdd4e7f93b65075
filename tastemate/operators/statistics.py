"""Summary statistics for the rating matrix, test sets and user similarities.

User pairs with no movie in common are never generated. They are accounted for through the total number of pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    sqrt,
    try_divide,
    when,
)

from tastemate.constants import BYTES_PER_SIMILARITY, DECIMALS
from tastemate.operators.evaluate import reserved_bytes
from tastemate.operators.frames import (
    PAIR_KEYS,
    alias_columns,
    cross_join_summaries,
    total,
)
from tastemate.operators.matrix import RatingMatrix
from tastemate.operators.neighbours import Neighbourhood, nearest_neighbours
from tastemate.operators.predict import add_baseline_predictions, compute_movie_profiles
from tastemate.operators.similarity import cosine_similarity, compute_pair_stats
from tastemate.sources.scratch import materialize, materialize_with_metrics
from tastemate.sources.tables import create_literal_table


def describe_matrix(entries: DataFrame) -> DataFrame:
    """Return a one-row summary of normalized ratings. ``pair_products`` is the cost of computing all similarities."""
    movie_stats = entries.groupBy("movie_id").agg(
        *alias_columns(
            n=count("*"),
            rating_sum=F.sum("rating"),
            n_users=count_if("is_first"),
            n_constant_users=expr("count_if(is_first AND norm = 0)"),
            max_user_ratings=F.max("n_ratings"),
        )
    )
    return movie_stats.agg(
        *alias_columns(
            n_ratings=total("n"),
            n_users=total("n_users"),
            n_movies=count("*"),
            density=expr("try_divide(sum(n), double(sum(n_users)) * count(*))"),
            global_mean=expr("sum(rating_sum) / sum(n)"),
            n_constant_users=total("n_constant_users"),
            max_user_ratings=F.max("max_user_ratings"),
            max_movie_ratings=F.max("n"),
            pair_products=total(expr("n * (n - 1) DIV 2")),
        )
    )


def describe_movies(entries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the rating count, mean rating and mean deviation of every catalogued or rated movie."""
    catalogue_movies = catalogue.selectExpr("movie_id", "title", "true AS in_catalogue")
    return catalogue_movies.join(
        compute_movie_profiles(entries), "movie_id", "full"
    ).selectExpr(
        "movie_id",
        "title",
        "in_catalogue IS TRUE AS in_catalogue",
        "coalesce(n_raters, 0) AS n_ratings",
        "mean_rating",
        f"round(mean_deviation, {DECIMALS}) AS mean_deviation",
    )


def audit_test_set(matrix: RatingMatrix, test_pairs: DataFrame) -> DataFrame:
    """Count test pairs by training coverage status, along with the training ratings needed to score them."""
    train_pairs = matrix.entries.selectExpr(*PAIR_KEYS, "true AS is_trained")
    status = """CASE WHEN is_trained THEN 'also_in_training'
                     WHEN n_ratings IS NULL AND n_raters IS NULL THEN 'unknown_both'
                     WHEN n_ratings IS NULL THEN 'unknown_user'
                     WHEN n_raters IS NULL THEN 'unknown_movie'
                     ELSE 'known' END AS status"""
    pairs = add_baseline_predictions(matrix, test_pairs).join(
        train_pairs, PAIR_KEYS, "left"
    )
    pairs = materialize(
        pairs.selectExpr(*PAIR_KEYS, status, "coalesce(n_raters, 0) AS n_raters")
    )
    status_counts = pairs.groupBy("status").agg(
        *alias_columns(n_pairs=count("*"), n_users=count_distinct("user_id"))
    )
    movies_by_status = (
        pairs.groupBy("status", "movie_id", "n_raters").count().groupBy("status")
    )
    workload_aggs = alias_columns(
        n_movies=count("*"),
        n_needed_ratings=F.sum("n_raters"),
        n_rater_links=expr("sum(n_raters * count)"),
    )
    return status_counts.join(movies_by_status.agg(*workload_aggs), "status")


def _with_self_pairs(
    matrix: RatingMatrix, pair_stats: DataFrame | None = None
) -> DataFrame:
    """Return statistics for the unordered user pairs that share a movie, plus one self pair per user."""
    self_pairs = matrix.users.selectExpr(
        "n_ratings", "1", "int(norm > 0)", "0", "double(norm > 0)", "double(norm > 0)"
    )
    return (compute_pair_stats(matrix) if pair_stats is None else pair_stats).union(
        self_pairs
    )


def describe_overlaps(
    matrix: RatingMatrix, pair_stats: DataFrame | None = None
) -> DataFrame:
    """Return a one-row cost summary of the full cosine model, over all unordered user pairs including self pairs.

    Pass ``pair_stats`` to reuse cosine pair statistics that have already been computed.
    """
    n_total_pairs = matrix.n_users * (matrix.n_users + 1) / 2
    overlap_sum, sum_of_squares = (
        F.sum(F.pow("n_common", power) * col("n_pairs")) for power in (1, 2)
    )
    mean = try_divide(overlap_sum, lit(n_total_pairs))
    variance = try_divide(
        F.abs(sum_of_squares - overlap_sum * mean), lit(n_total_pairs - 1)
    )
    return _with_self_pairs(matrix, pair_stats).agg(
        *alias_columns(
            n_computations=total("n_pairs"),
            overlap_min=when(total("n_pairs") < n_total_pairs, 0).otherwise(
                F.min("n_common")
            ),
            overlap_max=F.max("n_common"),
            overlap_mean=mean,
            overlap_stddev=sqrt(variance),
            similarity_bytes=total("n_positive") * BYTES_PER_SIMILARITY,
        )
    )


def compute_control_totals(matrix: RatingMatrix) -> DataFrame:
    """Return one row of deviation and similarity totals that must match between two builds of a model."""
    similarity_totals = _with_self_pairs(matrix).agg(
        *alias_columns(
            similarity_sum=total("score_sum"),
            abs_similarity_sum=total("score_mass"),
            n_positive=total("n_positive"),
            n_negative=total("n_negative"),
        )
    )
    return cross_join_summaries(
        matrix.entries.agg(total("deviation").alias("deviation_sum")), similarity_totals
    )


def compute_overlap_histogram(matrix: RatingMatrix) -> DataFrame:
    """Return pair counts and similarity statistics by number of shared movies (0 and up), excluding self pairs."""
    counts = {name: F.sum(name) for name in ("n_pairs", "n_positive", "n_negative")}
    aggs = alias_columns(
        **counts, mean_abs_similarity=F.sum("score_mass") / F.sum("n_pairs")
    )
    histogram = compute_pair_stats(matrix).groupBy("n_common").agg(*aggs)
    histogram, totals = materialize_with_metrics(histogram, n_pairs=total("n_pairs"))
    n_disjoint_pairs = matrix.n_users * (matrix.n_users - 1) // 2 - totals["n_pairs"]
    zero_overlap_row = create_literal_table(
        histogram.sparkSession, [(0, n_disjoint_pairs, 0, 0, 0.0)], histogram.schema
    )
    return histogram.union(zero_overlap_row).filter("n_pairs > 0")


def compute_neighbour_storage(
    matrix: RatingMatrix, k_values: Sequence[int]
) -> DataFrame:
    """For each ``k``, return the bytes reserved for neighbours (including self) and the bytes used by non-zero ones."""
    edges = nearest_neighbours(
        cosine_similarity(matrix), Neighbourhood(max(k_values), include_self=True)
    )
    edge_counts = [
        expr(
            f"named_struct('k', {k}, 'n_edges', count_if(place <= {k}),"
            f" 'n_negative', count_if(place <= {k} AND similarity < 0))"
        )
        for k in k_values
    ]
    per_user = (
        edges.groupBy("user_id")
        .agg(array(*edge_counts).alias("sizes"))
        .select(inline("sizes"))
    )
    default_rows = create_literal_table(
        edges.sparkSession, [(k, 0, 0) for k in k_values], per_user.schema
    )
    aggs = alias_columns(
        reserved_bytes=reserved_bytes(matrix.n_users),
        n_edges=F.sum("n_edges"),
        n_negative=F.sum("n_negative"),
        stored_bytes=F.sum("n_edges") * BYTES_PER_SIMILARITY,
        n_full_users=expr("count_if(n_edges = k)"),
    )
    return per_user.union(default_rows).groupBy("k").agg(*aggs)
