"""Queries that export the rating log to files."""

from pyspark.sql import DataFrame, SparkSession

from tastemate.jobs import export_data_set, read_export
from tastemate.sources.scratch import new_folder
from tastemate.sources.tables import read_table
from tastemate.sources.text import TAB


def dataset_export_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    separator: str = TAB,
    seed: int = 0
) -> DataFrame:
    """Export training and test files with contiguous ids and a blank rating sheet, then read the ratings back."""
    output = output or new_folder(spark, "export")
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    export_data_set(ratings, movies, output, separator=separator, seed=seed)
    return read_export(spark, output)
