"""Streaming jobs that consume rating events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnull, when

from tastemate.functions.ratings import is_valid_rating
from tastemate.operators.feed import RatingTable, newest_events, valid_events
from tastemate.operators.frames import alias_columns
from tastemate.operators.matrix import normalize, compute_user_profiles
from tastemate.session import run_in_parallel
from tastemate.sources.scratch import materialize
from tastemate.sources.versioned import KeyedTable
from tastemate.streaming.job import StreamJob


class CurrentRatings(StreamJob):
    """Maintain the latest rating per user and movie. State holds each pair's latest event, including withdrawals."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.ratings = RatingTable(spark, f"{self.folder}/ratings")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return newest_events(stream_df)

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.ratings.update(batch_df, version)

    def result(self) -> DataFrame:
        return self.ratings.read()


class UserStatistics(StreamJob):
    """Maintain each user's rating count, mean and norm, initialized from a rating log.

    A new mean changes all of a user's deviations, so each user in a batch is recomputed from all their ratings.
    """

    def __init__(
        self, spark: SparkSession, rating_log: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        schema = "user_id bigint, n_ratings bigint, mean_rating double, norm double"
        self.ratings = RatingTable(spark, f"{self.folder}/ratings")
        self.users = KeyedTable(spark, f"{self.folder}/users", schema, ["user_id"])
        self.log = rating_log

    def prepare(self) -> None:
        run_in_parallel(
            self.spark,
            lambda: self.ratings.load(self.log),
            lambda: self.users.create(
                lambda: compute_user_profiles(normalize(self.log))
            ),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return valid_events(stream_df)

    def commit(self, batch_df: DataFrame, version: int) -> None:
        batch_users = batch_df.select("user_id").distinct()
        user_ratings = materialize(self.ratings.merge_and_read(batch_df, version))
        profiles = batch_users.join(
            compute_user_profiles(normalize(user_ratings, latest_by=None)),
            "user_id",
            "left",
        )
        self.users.update(
            profiles.withColumn("is_deleted", isnull("n_ratings")), version
        )

    def result(self) -> DataFrame:
        return self.users.read()


class MovieActivity(StreamJob):
    """Aggregate ratings and withdrawals by movie and event date, deduplicating on ``event_id``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = "rated_on date, movie_id bigint, n_ratings bigint, mean_rating double, n_withdrawn bigint"
        self.days = KeyedTable(
            spark, f"{self.folder}/days", schema, ["rated_on", "movie_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events = valid_events(stream_df).dropDuplicates(["event_id"])
        rating = when(is_valid_rating(), col("rating"))
        metrics = alias_columns(
            n_ratings=count(rating),
            mean_rating=avg(rating),
            n_withdrawn=count_if(rating.isNull()),
        )
        return events.groupBy(
            col("rated_at").cast("date").alias("rated_on"), "movie_id"
        ).agg(*metrics)

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.days.update(batch_df, version)

    def result(self) -> DataFrame:
        return self.days.read()
