"""Schemas and readers for the rating service's tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RATINGS_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
)
_RATING_LINES_SCHEMA = (
    "line_id bigint, file_name string, set_name string, raw_line string"
)

SCHEMAS = {
    "ratings": _RATINGS_SCHEMA,
    "holdout_ratings": _RATINGS_SCHEMA,
    "movies": "movie_id bigint, title string",
    "rating_events": f"event_id bigint, {_RATINGS_SCHEMA}, arrived_at timestamp_ntz",
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp_ntz",
    "newcomer_sheets": "sheet_id bigint, movie_id bigint, rating double",
    "rating_lines": _RATING_LINES_SCHEMA,
    "export_lines": _RATING_LINES_SCHEMA,
    "profile_lines": "line_id bigint, file_name string, raw_line string",
    "file_manifest": "file_name string, expected_lines bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the table as a file stream with a fixed schema. A backlog is processed in multiple micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of literal rows, such as parameter sweep settings, embedded in the query plan."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
