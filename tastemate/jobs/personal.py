"""Job that recommends movies to a single user based on their rating profile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from tastemate.constants import DEFAULT_TOP_N, COLD_START_KS
from tastemate.operators.matrix import RatingMatrix
from tastemate.operators.newcomers import get_latest_profile, recommend_for_sheets
from tastemate.session import run_in_parallel
from tastemate.sources.intake import BatchValidator
from tastemate.sources.reports import write_optional_report
from tastemate.sources.scratch import materialize


def personal_recommendations(
    rating_lines: DataFrame,
    profile_lines: DataFrame,
    report: str | None = None,
    *,
    intake: BatchValidator | None = None,
    ks: Sequence[int] = COLD_START_KS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Recommend the top ``n`` movies marked as unrated (0) in the profile, for each neighbourhood size.

    Output columns: ``k, place, movie_id, title, prediction``.
    """
    intake = intake or BatchValidator()
    matrix, profile_df, _ = run_in_parallel(
        rating_lines.sparkSession,
        lambda: RatingMatrix.build(intake.ratings(rating_lines), latest_by="line_id"),
        lambda: materialize(get_latest_profile(intake.profile(profile_lines))),
        lambda: intake.check_counts(rating_lines, profile_lines),
    )
    recommendations_df = recommend_for_sheets(
        matrix, profile_df.selectExpr("0L AS sheet_id", "*"), ks, n
    )

    def build_report(rows: list[Row]) -> dict:
        recommendations_by_k: dict[str, list] = {str(k): [] for k in ks}
        for row in sorted(rows):
            recommendations_by_k[str(row.k)].append(
                {
                    "movie_id": row.movie_id,
                    "title": row.title,
                    "prediction": row.prediction,
                }
            )
        return {
            "recommendations": recommendations_by_k,
            "input_faults": intake.findings,
        }

    return write_optional_report(
        recommendations_df.select("k", "place", "movie_id", "title", "prediction"),
        report,
        build_report,
    )
