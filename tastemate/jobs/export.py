"""Export a raw rating log to the text files that the other jobs consume, and read such exports back.

An export directory contains:

* ``train`` and ``test``: rating files with sequential user ids 1..U and movie ids 1..M.
* ``sheet``: an unrated user profile with one line per movie.
* ``users`` and ``movies``: Parquet tables that map the original ids to the sequential ids.
* ``summary.json``: an :class:`ExportSummary`. It is written last, so an export without it is incomplete.
"""

import json
import re
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tastemate.operators.cleaning import get_latest_ratings
from tastemate.operators.frames import PAIR_KEYS, union_frames
from tastemate.operators.skew import find_hot_keys, salted_join
from tastemate.operators.splitting import TEST, TRAIN, split_pairs, with_sequential_ids
from tastemate.session import run_in_parallel
from tastemate.sources.files import write_text_atomically, read_text
from tastemate.sources.intake import BatchValidationError, BatchValidator
from tastemate.sources.scratch import materialize, scratch_scope, write_table
from tastemate.sources.text import (
    TAB,
    format_unrated_profile_line,
    format_rating_line,
    read_lines,
    write_lines,
)


@dataclass(frozen=True)
class ExportSummary:
    """Metadata that downstream jobs need to read an export, plus the seed to reproduce it.

    Attributes:
        users, movies: The maximum sequential ids.
        lines: The line counts of ``train``, ``test`` and ``sheet``.
        separator: The field delimiter of the rating files.
        seed: The seed of the train/test split.
    """

    users: int
    movies: int
    lines: dict[str, int]
    separator: str
    seed: int


def export_data_set(
    log_df: DataFrame,
    catalogue_df: DataFrame,
    output_dir: str,
    *,
    separator: str = TAB,
    seed: int = 0,
) -> ExportSummary:
    """Export the latest valid rating per user and movie to the new directory ``output_dir``, with an 80/20 train/test split.

    Users with a valid rating, and movies that have one or are in the catalogue, get sequential ids in order of their
    original id. The same seed produces the same lines regardless of row order, partitioning or duplicates in the log.
    An empty log produces empty rating files. An existing export is never overwritten.
    """
    spark = log_df.sparkSession
    line_col = format_rating_line("user_no", "movie_no", separator)
    with scratch_scope(spark):
        ratings_df = materialize(get_latest_ratings(log_df))
        titles_df = union_frames(
            [
                catalogue_df.select("movie_id", "title"),
                ratings_df.select("movie_id").distinct(),
            ]
        )
        titles_df = (
            titles_df.dropna(subset="movie_id")
            .groupBy("movie_id")
            .agg(F.max("title").alias("title"))
        )
        users_df, movies_df, split_df = run_in_parallel(
            spark,
            lambda: with_sequential_ids(
                ratings_df.select("user_id").distinct(), "user_id", "user_no"
            ),
            lambda: with_sequential_ids(titles_df, "movie_id", "movie_no"),
            lambda: split_pairs(ratings_df, seed),
        )
        user_mapping_df = write_table(users_df, f"{output_dir}/users", "users")
        movie_mapping_df = write_table(
            movies_df.drop("title"), f"{output_dir}/movies", "movies"
        )
        indexed_df = materialize(
            _looked_up(
                split_df, ratings_df, user_id=user_mapping_df, movie_id=movie_mapping_df
            )
        )
        output_dfs = {
            name: indexed_df.filter(col("set_name") == name).select(line_col)
            for name in (TRAIN, TEST)
        }
        output_dfs["sheet"] = movies_df.orderBy("movie_no").select(
            format_unrated_profile_line("movie_no")
        )
        line_counts = run_in_parallel(
            spark,
            *(
                partial(write_lines, lines, f"{output_dir}/{name}")
                for name, lines in output_dfs.items()
            ),
        )
    summary = ExportSummary(
        user_mapping_df.count(),
        movie_mapping_df.count(),
        dict(zip(output_dfs, line_counts)),
        separator,
        seed,
    )
    write_text_atomically(
        spark,
        f"{output_dir}/summary.json",
        json.dumps(asdict(summary), indent=2) + "\n",
    )
    return summary


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a complete export as ``user_id, movie_id, user_no, movie_no, rating, set_name``.

    Raises ``BatchValidationError`` if a line is invalid or a split's line count does not match the summary.
    """
    summary = ExportSummary(
        **json.loads(read_text(spark, f"{export_dir}/summary.json"))
    )
    validator = BatchValidator(strict=True)

    def load_split(name: str) -> DataFrame:
        split_df = validator.ratings(
            read_lines(spark, f"{export_dir}/{name}"),
            name,
            separator=re.escape(summary.separator),
        )
        if (n_lines := validator.set_counts[name].actual_lines) != summary.lines[name]:
            raise BatchValidationError(
                f"{export_dir}/{name} has {n_lines} lines instead of {summary.lines[name]}"
            )
        return split_df.selectExpr(
            "user_id AS user_no",
            "movie_id AS movie_no",
            "rating",
            f"'{name}' AS set_name",
        )

    ratings_df = union_frames(
        run_in_parallel(spark, partial(load_split, TRAIN), partial(load_split, TEST))
    )
    user_mapping_df, movie_mapping_df = (
        spark.read.parquet(f"{export_dir}/{name}") for name in ("users", "movies")
    )
    restored_df = _looked_up(
        ratings_df, ratings_df, user_no=user_mapping_df, movie_no=movie_mapping_df
    )
    return restored_df.select(*PAIR_KEYS, "user_no", "movie_no", "rating", "set_name")


def _looked_up(
    df: DataFrame, materialized_df: DataFrame, **mappings: DataFrame
) -> DataFrame:
    """Join each mapping table to ``df`` with a salted join, using its keyword as the join key.

    ``materialized_df`` has the same keys as ``df`` and is used to detect hot keys.
    """
    for join_key, mapping_df in mappings.items():
        df = salted_join(
            df, mapping_df, join_key, hot=find_hot_keys(materialized_df, join_key)
        )
    return df
