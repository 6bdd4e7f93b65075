"""Streaming inference jobs backed by static training data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tastemate.constants import DEFAULT_K
from tastemate.functions.ratings import absolute_error
from tastemate.operators.cleaning import filter_valid_rows
from tastemate.operators.frames import PAIR_KEYS
from tastemate.operators.matrix import RatingMatrix
from tastemate.operators.model import NeighbourModel, deduplicate_requests
from tastemate.operators.newcomers import clean_sheets, recommend_for_sheets
from tastemate.operators.refresh import replace_lists
from tastemate.operators.skew import find_hot_keys, salted_join
from tastemate.sources.scratch import materialize
from tastemate.sources.tables import SCHEMAS
from tastemate.sources.versioned import AppendTable, KeyedTable
from tastemate.streaming.job import StreamJob, merge_running_totals


class RequestScoring(StreamJob):
    """Write one prediction per distinct request, user and movie."""

    def __init__(
        self, spark: SparkSession, model: NeighbourModel, folder: str | None = None
    ):
        super().__init__(spark, folder)
        schema = "request_id bigint, user_id bigint, movie_id bigint, prediction double"
        self.model, self.answers = model, AppendTable(
            spark, f"{self.folder}/answers", schema
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_requests(stream_df)

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.answers.append(self.model.predict(batch_df), version)

    def result(self) -> DataFrame:
        return self.answers.read()


class ErrorMonitor(StreamJob):
    """Track the MAE of a model and of the user-mean baseline on new ratings, by arrival date."""

    def __init__(
        self, spark: SparkSession, model: NeighbourModel, folder: str | None = None
    ):
        super().__init__(spark, folder)
        schema = "arrived_on date, n_events bigint, error double, baseline_error double"
        self.model, self.days = model, KeyedTable(
            spark, f"{self.folder}/days", schema, ["arrived_on"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events = filter_valid_rows(stream_df).dropDuplicates(["event_id"])
        return events.selectExpr(
            *PAIR_KEYS, "event_id", "rating", "date(arrived_at) AS arrived_on"
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        metrics = {
            "n_events": lit(1),
            "error": absolute_error(),
            "baseline_error": absolute_error("baseline"),
        }
        errors = self.model.predict(batch_df).withColumns(metrics)
        merge_running_totals(
            self.days, errors, version, **{name: F.sum(name) for name in metrics}
        )

    def result(self) -> DataFrame:
        return self.days.read().selectExpr(
            "arrived_on",
            "n_events",
            "error / n_events AS mae",
            "baseline_error / n_events AS baseline_mae",
        )


class NewcomerLists(StreamJob):
    """Recompute a new user's recommendations from their full rating sheet whenever it receives new rows.

    Each batch scans the training ratings once, keeping only the movies on the affected sheets for later steps.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        matrix: RatingMatrix,
        folder: str | None = None,
        k: int = DEFAULT_K,
    ):
        super().__init__(spark, folder)
        schema = "sheet_id bigint, place int, movie_id bigint, prediction double"
        self.matrix = matrix
        self.k = k
        self.hit_movies = find_hot_keys(matrix.entries, "movie_id")
        self.sheets = KeyedTable(
            spark,
            f"{self.folder}/sheets",
            SCHEMAS["newcomer_sheets"],
            ["sheet_id", "movie_id"],
        )
        self.lists = KeyedTable(
            spark, f"{self.folder}/lists", schema, ["sheet_id", "place"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_sheets(stream_df)

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.sheets.update(batch_df, version)
        updated_sheet_ids = batch_df.select("sheet_id").distinct()
        sheets = materialize(
            salted_join(
                self.sheets.read(near=batch_df),
                updated_sheet_ids,
                "sheet_id",
                "left_semi",
            )
        )
        movie_ids = materialize(sheets.select("movie_id").distinct())
        entries = materialize(
            salted_join(
                self.matrix.entries, movie_ids, "movie_id", "left_semi", self.hit_movies
            )
        )
        recommendations = recommend_for_sheets(
            replace(self.matrix, entries=entries), sheets, [self.k]
        )
        replace_lists(self.lists, updated_sheet_ids, recommendations, version)

    def result(self) -> DataFrame:
        return self.lists.read()
