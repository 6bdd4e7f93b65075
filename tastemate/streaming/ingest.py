"""Streaming ingestion of lines from rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from tastemate.session import run_in_parallel
from tastemate.sources.text import TAB, parse_rating_lines
from tastemate.sources.versioned import AppendTable, KeyedTable
from tastemate.streaming.job import StreamJob, merge_running_totals

_VALID_LINES_SCHEMA = (
    "line_id bigint, set_name string, user_id bigint, movie_id bigint, rating double"
)
_INVALID_LINES_SCHEMA = (
    "line_id bigint, file_name string, reason string, raw_line string"
)
_FILE_STATS_SCHEMA = "file_name string, n_good bigint, n_bad bigint, rating_sum double, last_line_id bigint"


class LineIngest(StreamJob):
    """Appends valid lines to ``ratings`` and invalid ones to ``quarantine``. The result holds per-file statistics."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, separator: str = TAB
    ):
        super().__init__(spark, folder)
        self.separator = separator
        self.ratings = AppendTable(spark, f"{self.folder}/ratings", _VALID_LINES_SCHEMA)
        self.quarantine = AppendTable(
            spark, f"{self.folder}/quarantine", _INVALID_LINES_SCHEMA
        )
        self.tally = KeyedTable(
            spark, f"{self.folder}/tally", _FILE_STATS_SCHEMA, ["file_name"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        parsed = parse_rating_lines(stream, self.separator)
        return parsed.withColumn("raw_line", when(isnotnull("reason"), col("raw_line")))

    def commit(self, batch: DataFrame, version: int) -> None:
        line_stats = batch.selectExpr(
            "file_name",
            "int(reason IS NULL) AS n_good",
            "int(reason IS NOT NULL) AS n_bad",
            "if(reason IS NULL, rating, 0) AS rating_sum",
            "line_id AS last_line_id",
        )
        sums = {name: F.sum(name) for name in ("n_good", "n_bad", "rating_sum")}
        run_in_parallel(
            self.spark,
            lambda: self.ratings.append(batch.filter("reason IS NULL"), version),
            lambda: self.quarantine.append(batch.filter("reason IS NOT NULL"), version),
            lambda: merge_running_totals(
                self.tally,
                line_stats,
                version,
                **sums,
                last_line_id=F.max("last_line_id"),
            ),
        )

    def result(self) -> DataFrame:
        return self.tally.read()
