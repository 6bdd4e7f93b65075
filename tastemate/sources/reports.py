"""JSON reports of a job's summary metrics."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from tastemate.sources.files import write_text
from tastemate.sources.scratch import materialize


def write_report(spark: SparkSession, path: str, report: dict[str, Any]) -> None:
    """Write the report as a single JSON file, overwriting any existing file at ``path``."""
    write_text(
        spark,
        path,
        json.dumps(report, indent=2, ensure_ascii=False, allow_nan=False) + "\n",
    )


def write_optional_report(
    metrics: DataFrame, path: str | None, formatter: Callable[[list[Row]], dict]
) -> DataFrame:
    """Write ``formatter(rows)`` as a report if ``path`` is given, and return the metrics.

    ``metrics`` is collected to the driver, so it must have a small, fixed number of rows, such as one per job setting.
    """
    if path is None:
        return metrics
    metrics = materialize(metrics)
    write_report(metrics.sparkSession, path, formatter(metrics.collect()))
    return metrics
