"""Jobs that validate input datasets and load rating files into a typed table."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemate.session import run_in_parallel
from tastemate.sources.intake import BatchValidator, build_dataset_count_table
from tastemate.sources.reports import write_report
from tastemate.sources.scratch import write_table
from tastemate.sources.text import TAB


def check_data_sets(
    spark: SparkSession,
    ratings: Mapping[str, DataFrame],
    sheets: Mapping[str, DataFrame],
    intake: BatchValidator,
) -> DataFrame:
    """Count the total and invalid lines in each dataset and compare them with the expected counts.

    ``ratings`` and ``sheets`` map dataset names to their raw lines, and ``intake`` holds the expected counts.
    """
    intake = replace(intake, only_counts=True)
    rating_tasks = [
        partial(intake.ratings, lines, name) for name, lines in ratings.items()
    ]
    run_in_parallel(
        spark,
        *rating_tasks,
        *(partial(intake.profile, lines, name) for name, lines in sheets.items()),
    )
    return build_dataset_count_table(
        spark, [intake.set_counts[name] for name in (*ratings, *sheets)]
    )


def load_ratings(
    lines: DataFrame,
    report: str | None = None,
    *,
    intake: BatchValidator | None = None,
    separator: str = TAB,
    output: str | None = None,
) -> DataFrame:
    """Write the valid lines to a Parquet table of ``user_id, movie_id, rating``.

    Duplicate lines and user-movie pairs are all retained, each with its ``line_id``.
    """
    intake = intake or BatchValidator()
    valid_df, _ = run_in_parallel(
        lines.sparkSession,
        lambda: intake.ratings(lines, separator=separator),
        lambda: intake.check_counts(lines),
    )
    ratings_df = write_table(valid_df, output, "ratings")
    if report:
        write_report(
            lines.sparkSession,
            report,
            {"rows": ratings_df.count(), "input_faults": intake.findings},
        )
    return ratings_df
