"""End-to-end jobs that turn text files into a table and an optional JSON report, or export a rating log as text files."""

from tastemate.jobs.accuracy import (
    neighbourhood_error,
    neighbourhood_predictions,
    neighbourhood_sweep,
    similarity_report,
)
from tastemate.jobs.export import export_data_set, read_export
from tastemate.jobs.loading import check_data_sets, load_ratings
from tastemate.jobs.personal import personal_recommendations

__all__ = [
    "check_data_sets",
    "export_data_set",
    "load_ratings",
    "neighbourhood_error",
    "neighbourhood_predictions",
    "neighbourhood_sweep",
    "personal_recommendations",
    "read_export",
    "similarity_report",
]
