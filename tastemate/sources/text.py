"""Read, parse and write rating files and profile sheets as text.

Parsers take a DataFrame of ``line_id, file_name, raw_line``, where ``line_id`` increases in line order.
:func:`read_lines` builds one from text files. Parsers keep every line and add a rejection ``reason``,
which is null for valid lines.
"""

import re

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    format_string,
    get,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from tastemate.functions.fields import parse_id, parse_number, parse_title, trim_padding
from tastemate.functions.ratings import is_valid_rating, is_valid_or_unrated
from tastemate.operators.frames import alias_columns
from tastemate.operators.ranking import with_running_total
from tastemate.sources.files import get_absolute_path, glob_paths
from tastemate.sources.scratch import materialize
from tastemate.sources.tables import SCHEMAS, create_literal_table

TAB = "\t"
DOUBLE_COLON = "::"


def read_lines(
    spark: SparkSession,
    path: str,
    root: str | None = None,
    may_be_missing: bool = False,
) -> DataFrame:
    """Read the lines of a text file, folder or glob, numbered from 1 in file name order.

    ``file_name`` is the file's path, relative to ``root`` if the file is under it. Large files are read in parallel
    splits, with each split's line numbers offset by the preceding line count. With ``may_be_missing``, a path that
    matches nothing returns an empty DataFrame, leaving the line count checks to report it.
    """
    if may_be_missing and not glob_paths(spark, path):
        return create_literal_table(
            spark, [], "line_id bigint, file_name string, raw_line string"
        )
    file_path = expr(
        "url_decode(replace(parse_url(_metadata.file_path, 'PATH'), '+', '%2B'))"
    )
    prefix = get_absolute_path(spark, root).rstrip("/") + "/" if root else ""
    raw_lines = spark.read.schema("raw_line string").text(path, lineSep="\n")
    position_cols = alias_columns(
        file_name=substr(
            file_path, when(file_path.startswith(prefix), len(prefix) + 1).otherwise(1)
        ),
        split=col("_metadata.file_block_start"),
        position=monotonically_increasing_id(),
    )
    lines = materialize(raw_lines.select("raw_line", *position_cols))
    splits = lines.groupBy("file_name", "split").agg(
        *alias_columns(n_lines=count("*"), last=F.max("position"))
    )
    with_offsets = lines.join(
        with_running_total(splits, ["file_name", "split"], "n_lines"),
        ["file_name", "split"],
    )
    return with_offsets.selectExpr(
        "position - last + running_total AS line_id", "file_name", "raw_line"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV manifest with the header ``file_name,expected_lines``."""
    return spark.read.csv(
        path, SCHEMAS["file_manifest"], header=True, escape='"', mode="FAILFAST"
    )


def _with_parsed_fields(lines: DataFrame, **fields: Column) -> DataFrame:
    """Add parsed columns through a generator, so that downstream filters reuse them instead of parsing again."""
    return lines.select("*", inline(array(struct(*alias_columns(**fields)))))


def parse_rating_lines(lines: DataFrame, separator: str = TAB) -> DataFrame:
    """Add ``user_id, movie_id, rating, reason`` from the first three fields; ``separator`` is a regex."""
    raw_user, raw_movie, raw_rating = (get("fields", position) for position in range(3))
    parsed = _with_parsed_fields(
        lines.withColumn("fields", split("raw_line", separator, 4)),
        is_complete=raw_rating.isNotNull(),
        user_id=parse_id(raw_user),
        movie_id=parse_id(raw_movie),
        rating=parse_number(raw_rating),
    )
    reason = (
        when(~col("is_complete"), "too_few_fields")
        .when(isnull("user_id"), "bad_user")
        .when(isnull("movie_id"), "bad_movie")
        .when(isnull("rating"), "bad_rating")
        .when(~is_valid_rating(), "out_of_range")
    )
    return parsed.withColumn("reason", reason).drop("fields", "is_complete")


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Add ``movie_id, title, rating, reason`` from lines of the form ``movie,title,rating``.

    The title is whatever lies between the first and the last comma. A rating of 0 marks an unseen movie.
    """
    title_field = regexp_extract("raw_line", r"(?s)\A[^,]*+,(.*),", 1)
    parsed = _with_parsed_fields(
        lines.withColumn("raw_title", trim_padding(title_field)),
        is_complete=coalesce(col("raw_line").rlike(",[^,]*+,"), lit(False)),
        movie_id=parse_id(substring_index("raw_line", ",", 1)),
        title=parse_title(col("raw_title")),
        rating=parse_number(substring_index("raw_line", ",", -1)),
    )
    reason = (
        when(~col("is_complete"), "too_few_fields")
        .when(isnull("movie_id"), "bad_movie")
        .when(isnull("title"), "bad_title")
        .when(isnull("rating"), "bad_rating")
        .when(~is_valid_or_unrated(), "out_of_range")
    )
    return parsed.withColumn("reason", reason).drop("raw_title", "is_complete")


def format_rating_line(user_col: str, movie_col: str, separator: str = TAB) -> Column:
    """Format two id columns and the full-precision ``rating`` as a line. ``separator`` is a literal, not a regex."""
    if not re.fullmatch(r"[^0-9.\r\n]+", separator):
        raise ValueError(
            f"The separator {separator!r} must not be empty or hold a digit, a point or a line break."
        )
    return concat_ws(separator, user_col, movie_col, "rating")


def format_unrated_profile_line(movie_col: str) -> Column:
    """Format the profile line for an unrated movie.

    ``title`` is quoted to preserve its padding. A null title becomes an empty string, and line breaks become spaces.
    """
    title = regexp_replace(coalesce("title", lit("")), r"\r\n|[\r\n]", " ")
    return format_string('%s,"%s",0', movie_col, replace(title, lit('"'), lit('""')))


def write_lines(lines: DataFrame, path: str) -> int:
    """Write a DataFrame with one string column to a new folder of text files, and return the line count."""
    observation = Observation()
    lines.observe(observation, count("*").alias("n_lines")).write.text(
        path, lineSep="\n"
    )
    return observation.get["n_lines"]
