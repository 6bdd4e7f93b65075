"""Test that exports are lossless, have an exact and unbiased train/test split, and are readable by downstream jobs.

All ratings and titles are synthetic.
"""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tastemate.jobs import export_data_set, read_export
from tastemate.operators.splitting import split_pairs
from tastemate.plans.exports import dataset_export_job
from tastemate.sources.intake import BatchValidationError
from tastemate.sources.tables import SCHEMAS, read_table, create_literal_table
from tastemate.sources.text import parse_profile_lines, read_lines
from tests.compare import get_latest_ratings
from tests.samples import create_ratings_df, generate_random_ratings


def numbers(ids) -> dict[int, int]:
    return {original_id: index for index, original_id in enumerate(sorted(set(ids)), 1)}


def assert_exact_split(rows) -> None:
    pair_counts = Counter(row.user_id for row in rows)
    holdout_counts = Counter(row.user_id for row in rows if row.set_name == "test")
    assert {row.set_name for row in rows} <= {"train", "test"}
    assert holdout_counts.total() == len(rows) // 5
    assert all(
        n // 5 <= holdout_counts[user] <= -(-n // 5) for user, n in pair_counts.items()
    )


@pytest.mark.parametrize(
    ("tables", "separator"),
    [("small_dir", "\t"), ("awkward_dir", "|"), ("empty_dir", "::")],
)
def test_ratings_round_trip_with_contiguous_ids(
    spark, request, set_limits, tmp_path, tables, separator
):
    data_dir = request.getfixturevalue(tables)
    if tables == "awkward_dir":
        set_limits(small_table_bytes=0, hot_key_rows=6)
    rows = dataset_export_job(
        spark, data_dir, output=str(tmp_path), separator=separator
    ).collect()

    ratings = get_latest_ratings(data_dir)
    catalogue_ids = [
        row.movie_id for row in read_table(spark, data_dir, "movies").collect()
    ]
    user_index = numbers(user for user, _, _ in ratings)
    movie_index = numbers([*catalogue_ids, *(movie for _, movie, _ in ratings)])
    expected = [
        (user, movie, user_index[user], movie_index[movie], rating)
        for user, movie, rating in ratings
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert_exact_split(rows)
    line_counts = {
        "train": len(rows) - len(rows) // 5,
        "test": len(rows) // 5,
        "sheet": len(movie_index),
    }
    summary = {
        "users": len(user_index),
        "movies": len(movie_index),
        "lines": line_counts,
        "separator": separator,
        "seed": 0,
    }
    assert json.loads((tmp_path / "summary.json").read_text()) == summary


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_split_is_deterministic_per_seed_and_unbiased_across_movies(spark, many_ranges):
    ratings = generate_random_ratings(1, 2000, 10, 6) + [
        (0, movie, 3.0) for movie in range(1, 3500)
    ]
    baseline, reordered, reseeded = (
        sorted(split_pairs(ratings_df, seed).collect())
        for ratings_df, seed in [
            (create_ratings_df(spark, ratings), 0),
            (create_ratings_df(spark, ratings[::-1]).repartition(5), 0),
            (create_ratings_df(spark, ratings), 2**40),
        ]
    )
    assert baseline == reordered != reseeded
    for rows in (baseline, reseeded):
        assert_exact_split(rows)
        for movie in range(1, 11):
            split_counts = Counter(
                row.set_name for row in rows if row.movie_id == movie
            )
            assert split_counts["test"] / split_counts.total() == pytest.approx(
                0.2, abs=0.05
            )


def test_preserves_titles_and_fractional_ratings_and_detects_corruption(
    spark, tmp_path
):
    titles = [None, "", "  padded ", 'a "b", c', '"', "one\r\ntwo\nthree", "é" * 5000]
    movies_df = create_literal_table(
        spark, [(10 * i, title) for i, title in enumerate(titles)], SCHEMAS["movies"]
    )
    ratings_df = create_literal_table(
        spark, [(7, 999, 10 / 3, None)] * 2, SCHEMAS["ratings"]
    ).withColumn("place", lit("other"))
    export_data_set(ratings_df, movies_df, str(tmp_path))

    sheet_df = parse_profile_lines(read_lines(spark, f"{tmp_path}/sheet")).orderBy(
        "line_id"
    )
    expected_titles = [
        "",
        "",
        "  padded ",
        'a "b", c',
        '"',
        "one two three",
        "é" * 5000,
        "",
    ]
    actual = sheet_df.select("movie_id", "title", "rating", "reason").collect()
    assert actual == [
        (movie_id, title, 0, None) for movie_id, title in enumerate(expected_titles, 1)
    ]
    assert read_export(spark, str(tmp_path)).collect() == [
        (7, 999, 1, 8, 10 / 3, "train")
    ]

    with pytest.raises(AnalysisException, match="already exists"):
        export_data_set(ratings_df, movies_df, str(tmp_path))
    Path(tmp_path, "train", "surplus.txt").write_text("1\t1\t4.0\n")
    with pytest.raises(BatchValidationError):
        read_export(spark, str(tmp_path))


@pytest.mark.parametrize("separator", ["", ".", "1", "\n"])
def test_rejects_ambiguous_separators(spark, empty_dir, separator):
    with pytest.raises(ValueError, match="separator"):
        dataset_export_job(spark, empty_dir, separator=separator)
