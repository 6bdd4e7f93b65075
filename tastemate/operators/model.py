"""A trained nearest-neighbour model that scores user-movie pairs without recomputing similarities."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
)

from tastemate.functions.ratings import has_ids, quantize_score
from tastemate.kernels.votes import vote_weights
from tastemate.operators.frames import PAIR_KEYS, union_frames
from tastemate.operators.neighbours import Neighbourhood, aggregate_votes_by_user
from tastemate.operators.predict import with_baseline, with_predictions
from tastemate.operators.ranking import rank_per_group
from tastemate.operators.similarity import Similarity
from tastemate.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_from_counts,
    salted_join,
)
from tastemate.session import Limits
from tastemate.sources.scratch import materialize


@dataclass(frozen=True)
class NeighbourModel:
    """The tables that make up a trained k-nearest-neighbour model.

    Attributes:
        users: ``user_id, n_ratings, mean_rating, norm``.
        deviations: ``user_id, movie_id, deviation`` of the training ratings.
        neighbours: ``user_id, neighbour_id, similarity, place``, at most ``k`` rows per user.
    """

    users: DataFrame
    deviations: DataFrame
    neighbours: DataFrame
    global_mean: float | None
    k: int

    def predict(self, targets: DataFrame) -> DataFrame:
        """Add ``baseline``, ``prediction`` and ``n_support`` to ``targets``, a materialized table with non-null ids.

        Duplicate pairs are allowed. Each distinct pair is scored once, with ``k`` lookups regardless of movie popularity.
        """
        hot = find_hot_keys(targets, "user_id")
        predictions = with_predictions(
            with_baseline(targets, self, hot), self._votes(targets, hot), hot=hot
        )
        return predictions.selectExpr(
            *targets.columns,
            "baseline",
            "prediction",
            "prediction_support AS n_support",
        )

    def _votes(self, targets: DataFrame, hot: HotKeys) -> DataFrame:
        """Return neighbour votes for the distinct target pairs, possibly with extra movies for ``hot`` users.

        Target movies are collected into an array per user, so each user-neighbour edge is joined once. Hot users
        request more movies than their neighbours have rated, so they get all of those ratings instead. Only neighbours
        with too many ratings to collect into one row are joined per movie.
        """
        pairs = targets.select(*PAIR_KEYS)
        edges = self.neighbours.select("user_id", "neighbour_id", "similarity")
        deviations = self.deviations.selectExpr(
            "user_id AS neighbour_id", "movie_id", "deviation"
        )
        rating_counts = self.users.withColumnRenamed("user_id", "neighbour_id")
        hot_neighbours = find_hot_keys(edges, "neighbour_id")
        votes = []
        if heavy_raters := find_hot_keys_from_counts(
            rating_counts,
            "neighbour_id",
            "n_ratings",
            Limits.of(rating_counts.sparkSession).list_entries,
        ):
            lookups = salted_join(
                pairs, edges.filter(heavy_raters.matches), "user_id", hot=hot
            ).distinct()
            votes.append(
                lookups.join(
                    deviations.filter(heavy_raters.matches),
                    ["neighbour_id", "movie_id"],
                )
            )
            edges = edges.filter(~heavy_raters.matches)
            deviations = deviations.filter(~heavy_raters.matches)
        if hot:
            votes.append(
                deviations.join(broadcast(edges.filter(hot.matches)), "neighbour_id")
            )
            pairs = pairs.filter(~hot.matches)
        target_movies = pairs.groupBy("user_id").agg(
            sort_array(collect_set("movie_id")).alias("movies")
        )
        deviation_map = map_from_entries(
            collect_list(struct("movie_id", "deviation"))
        ).alias("rated")
        lookups = edges.join(target_movies, "user_id")
        deviations_by_neighbour = deviations.groupBy("neighbour_id").agg(deviation_map)
        joined = salted_join(
            lookups,
            deviations_by_neighbour,
            "neighbour_id",
            hot=hot_neighbours,
            salt_by=["user_id"],
        )
        common_movies = joined.withColumn(
            "movie_id", explode(array_intersect("movies", map_keys("rated")))
        )
        votes.append(common_movies.withColumn("deviation", expr("rated[movie_id]")))
        return union_frames(
            df.select(*PAIR_KEYS, "similarity", "deviation") for df in votes
        )

    def neighbour_lists(self) -> DataFrame:
        """Return one row per user, with ``neighbour_ids`` and ``similarities`` as arrays in rank order."""
        edge = struct("place", "neighbour_id", "similarity")
        edges_by_user = self.neighbours.groupBy("user_id").agg(
            sort_array(collect_list(edge)).alias("edges")
        )
        return self.users.join(edges_by_user, "user_id", "left").selectExpr(
            "user_id",
            "n_ratings",
            "mean_rating",
            "coalesce(edges.neighbour_id, array()) AS neighbour_ids",
            "coalesce(edges.similarity, array()) AS similarities",
        )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return distinct ``request_id, user_id, movie_id`` rows without null ids. Supports batch and streaming input."""
    return requests.filter(has_ids()).select("request_id", *PAIR_KEYS).dropDuplicates()


def rank_requested_movies(model: NeighbourModel, requests: DataFrame) -> DataFrame:
    """Score and rank movies per request and user. ``place`` orders by prediction descending, then movie id."""
    unique_requests = materialize(deduplicate_requests(requests))
    scored = model.predict(unique_requests).drop("baseline", "n_support")
    order = [quantize_score(col("prediction")).desc(), "movie_id"]
    ranked = rank_per_group(
        scored,
        ["request_id", "user_id"],
        order,
        find_hot_keys(unique_requests, "request_id"),
    )
    return ranked.withColumn("place", col("place").cast("int"))


def compute_weighted_votes(
    similarity: Similarity, rule: Neighbourhood, targets: DataFrame
) -> DataFrame:
    """Return votes for ``targets`` with ``neighbour_rating`` and ``weight``, computed in-task where possible."""
    user_type = dict(similarity.raters.dtypes)["col"]
    movie_type = dict(similarity.raters.dtypes)["key"]
    schema = f"user_id {user_type}, neighbour_id {user_type}, similarity double, movie_id {movie_type}, deviation double"
    votes = aggregate_votes_by_user(
        similarity,
        rule,
        targets,
        "neighbour_rating",
        in_task=vote_weights,
        across_tasks=lambda votes: with_vote_weights(votes.drop("place")),
        schema=f"{schema}, neighbour_rating double, weight double",
    )
    return votes.select(
        *PAIR_KEYS,
        "neighbour_id",
        "similarity",
        "neighbour_rating",
        "deviation",
        "weight",
    )


def with_vote_weights(votes: DataFrame) -> DataFrame:
    """Add ``weight``: similarity divided by the pair's total absolute similarity. A pair has at most ``k`` votes."""
    return votes.withColumn(
        "weight",
        col("similarity")
        / F.sum(F.abs("similarity")).over(Window.partitionBy(*PAIR_KEYS)),
    )
