"""Ingestion queries for the raw text files, and the end-to-end jobs that consume them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tastemate import jobs
from tastemate.constants import NEUTRAL_DEVIATION, UNRATED, WIDE_K
from tastemate.operators.frames import union_frames
from tastemate.operators.newcomers import add_profile, get_latest_profile
from tastemate.operators.predict import VoterCriteria
from tastemate.session import run_in_parallel
from tastemate.sources.intake import QUARANTINE_COLUMNS, BatchValidator
from tastemate.sources.scratch import write_table
from tastemate.sources.tables import read_table
from tastemate.sources.text import DOUBLE_COLON, TAB, parse_rating_lines

# Three upstream sources share the manifest. These are the path prefixes of the export and the user profile.
EXPORT_FOLDER = "export/"
PROFILE_FOLDER = "profile/"

# Expected line count of each dataset in the standard batch.
STANDARD_LINES = {
    "train": 80_000,
    "test": 20_000,
    "all_ratings": 100_000,
    "sheet": 1_682,
}


def _train_and_test_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return lines.filter("set_name = 'train'"), lines.filter("set_name = 'test'")


def _build_validated_intake(
    spark: SparkSession,
    data_dir: str,
    strict: bool,
    other_deliveries: Sequence[str],
    expected_lines: Mapping[str, int] | None,
) -> BatchValidator:
    manifest = read_table(spark, data_dir, "file_manifest")
    return BatchValidator(
        manifest,
        strict,
        other_deliveries=other_deliveries,
        expected_lines=expected_lines or {},
    )


def read_tab_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load the tab-separated rating files into a typed table, one row per valid line."""
    return jobs.load_ratings(
        read_table(spark, data_dir, "rating_lines"),
        intake=BatchValidator(strict=strict),
        output=output,
    )


def read_separated_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    separator: str = DOUBLE_COLON,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load the exported rating files into a typed table. ``separator`` is a regular expression."""
    lines = read_table(spark, data_dir, "export_lines")
    return jobs.load_ratings(
        lines, intake=BatchValidator(strict=strict), separator=separator, output=output
    )


def read_profile_sheet(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Load a user's profile CSV, adding ``is_rated`` to distinguish rated from unseen movies."""
    profile = BatchValidator(strict=strict).profile(
        read_table(spark, data_dir, "profile_lines")
    )
    return profile.withColumn("is_rated", col("rating") > UNRATED)


def quarantine_rating_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write invalid rating lines to a quarantine table, with their source and rejection reason."""

    def get_invalid_lines(table: str, separator: str) -> DataFrame:
        parsed = parse_rating_lines(read_table(spark, data_dir, table), separator)
        return parsed.filter("reason IS NOT NULL").select(
            lit(table).alias("source_table"), *QUARANTINE_COLUMNS
        )

    lines = union_frames(
        [
            get_invalid_lines("rating_lines", TAB),
            get_invalid_lines("export_lines", DOUBLE_COLON),
        ]
    )
    return write_table(lines, output, "quarantine")


def line_count_check(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Reconcile each input file's line count with the count declared in the manifest."""
    raw_tables = [
        read_table(spark, data_dir, name)
        for name in ("rating_lines", "export_lines", "profile_lines")
    ]
    return BatchValidator(
        read_table(spark, data_dir, "file_manifest"), strict
    ).check_counts(*raw_tables)


def dataset_count_check(
    spark: SparkSession,
    data_dir: str,
    *,
    expected_lines: Mapping[str, int] = STANDARD_LINES,
    strict: bool = False,
) -> DataFrame:
    """Check that each dataset is present, has the expected line count and can be loaded.

    ``sheet`` selects the user profile, ``all_ratings`` all rating lines, and any other name the matching ``set_name``.
    """
    lines = read_table(spark, data_dir, "rating_lines")
    profile_lines = read_table(spark, data_dir, "profile_lines")
    profiles = {"sheet": profile_lines} if "sheet" in expected_lines else {}
    ratings = {
        name: lines if name == "all_ratings" else lines.filter(col("set_name") == name)
        for name in expected_lines
        if name not in profiles
    }
    return jobs.check_data_sets(
        spark,
        ratings,
        profiles,
        BatchValidator(strict=strict, expected_lines=expected_lines),
    )


def train_with_profile(
    spark: SparkSession, data_dir: str, *, user_id: int | None = None
) -> DataFrame:
    """Append the profile's rated movies to the loaded ratings as a new user."""
    validator = BatchValidator()
    ratings, profile = run_in_parallel(
        spark,
        lambda: validator.ratings(read_table(spark, data_dir, "rating_lines")),
        lambda: validator.profile(read_table(spark, data_dir, "profile_lines")),
    )
    return add_profile(ratings, get_latest_profile(profile), user_id)


def similarity_report_job(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    report: str | None = None,
    other_deliveries: Sequence[str] = (EXPORT_FOLDER, PROFILE_FOLDER),
    expected_lines: Mapping[str, int] | None = None,
) -> DataFrame:
    """Report the errors of the cosine and Jaccard predictors, and the cost of the cosine model."""
    lines = read_table(spark, data_dir, "rating_lines")
    validator = _build_validated_intake(
        spark, data_dir, strict, other_deliveries, expected_lines
    )
    return jobs.similarity_report(
        *_train_and_test_lines(lines), report, intake=validator
    )


def knn_sweep_job(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    report: str | None = None,
    other_deliveries: Sequence[str] = (EXPORT_FOLDER, PROFILE_FOLDER),
    expected_lines: Mapping[str, int] | None = None,
) -> DataFrame:
    """Report error and storage per neighbourhood size, and the capacity at the smallest adequate size."""
    lines = read_table(spark, data_dir, "rating_lines")
    validator = _build_validated_intake(
        spark, data_dir, strict, other_deliveries, expected_lines
    )
    return jobs.neighbourhood_sweep(
        *_train_and_test_lines(lines), report, intake=validator
    )


def personal_recommendation_job(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    report: str | None = None,
    other_deliveries: Sequence[str] = (EXPORT_FOLDER,),
    expected_lines: Mapping[str, int] | None = None,
) -> DataFrame:
    """Report the top five unseen movies for the user profile, using 30 and 300 neighbours."""
    lines = read_table(spark, data_dir, "rating_lines")
    profile_lines = read_table(spark, data_dir, "profile_lines")
    validator = _build_validated_intake(
        spark, data_dir, strict, other_deliveries, expected_lines
    )
    return jobs.personal_recommendations(lines, profile_lines, report, intake=validator)


def scaled_knn_job(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = WIDE_K,
    separator: str = DOUBLE_COLON,
    strict: bool = False,
    report: str | None = None,
) -> DataFrame:
    """Report the k-NN error on the exported rating files, using 200 neighbours by default and no self-matches."""
    train, test = _train_and_test_lines(read_table(spark, data_dir, "export_lines"))
    return jobs.neighbourhood_error(
        train,
        test,
        report,
        intake=BatchValidator(strict=strict),
        k=k,
        separator=separator,
    )


def declared_matrix_job(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = WIDE_K,
    separator: str = DOUBLE_COLON,
    users: int | None = None,
    movies: int | None = None,
    min_deviation: float | None = NEUTRAL_DEVIATION,
    min_weight: float = 0.0,
    strict: bool = False,
    report: str | None = None,
) -> DataFrame:
    """Predict the exported test ratings within the given matrix dimensions (default: the export's maximum ids)."""
    lines = read_table(spark, data_dir, "export_lines")
    if users is None or movies is None:
        valid_lines = parse_rating_lines(lines, separator).filter("reason IS NULL")
        max_ids = valid_lines.selectExpr(
            "zeroifnull(max(user_id))", "zeroifnull(max(movie_id))"
        ).first()
        users, movies = (
            inferred if declared is None else declared
            for declared, inferred in zip((users, movies), max_ids)
        )
    voter_criteria = VoterCriteria(min_deviation, min_weight)
    options = {
        "k": k,
        "separator": separator,
        "users": users,
        "movies": movies,
        "voters": voter_criteria,
    }
    train, test = _train_and_test_lines(lines)
    return jobs.neighbourhood_predictions(
        train, test, report, intake=BatchValidator(strict=strict), **options
    )
