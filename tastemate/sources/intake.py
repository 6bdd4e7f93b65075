"""Batch ingestion of text files: reconcile line counts, quarantine invalid lines and load valid ones."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from tastemate.operators.frames import PAIR_KEYS, union_frames
from tastemate.sources.scratch import materialize_with_metrics, new_folder
from tastemate.sources.tables import create_literal_table
from tastemate.sources.text import TAB, parse_profile_lines, parse_rating_lines

logger = logging.getLogger(__name__)

QUARANTINE_COLUMNS = ["line_id", "file_name", "reason", "raw_line"]

_IS_COUNT_MISMATCH = "status IN ('missing', 'mismatch')"


class BatchValidationError(ValueError):
    """Raised in strict mode for an invalid line, or for a file or dataset with an unexpected line count."""


class MatrixBounds(NamedTuple):
    """The id ranges of a rating matrix: users 1 to ``users`` and movies 1 to ``movies``. None allows any id."""

    users: int | None = None
    movies: int | None = None

    def holds(self) -> Column:
        in_bounds = lit(True)
        for column, max_id in zip(PAIR_KEYS, self, strict=True):
            in_bounds = (
                in_bounds
                if max_id is None
                else in_bounds & col(column).between(1, max_id)
            )
        return in_bounds


class DatasetLineCount(NamedTuple):
    """Expected, actual and invalid line counts across all files of a dataset."""

    data_set: str
    expected_lines: int | None
    actual_lines: int
    n_bad: int

    @property
    def is_miscounted(self) -> bool:
        return self.expected_lines is not None and (
            self.actual_lines != self.expected_lines or not self.actual_lines
        )

    @property
    def status(self) -> str:
        if not self.actual_lines:
            return "missing"
        if self.is_miscounted:
            return "too_few" if self.actual_lines < self.expected_lines else "too_many"
        return "bad_lines" if self.n_bad else "ok"


def build_dataset_count_table(
    spark: SparkSession, counts: Sequence[DatasetLineCount]
) -> DataFrame:
    schema = "data_set string, expected_lines bigint, actual_lines bigint, n_bad bigint, status string"
    return create_literal_table(
        spark, [(*count, count.status) for count in counts], schema
    )


def _count_lines(line_dfs: tuple[DataFrame, ...]) -> DataFrame:
    return (
        union_frames(lines.select("file_name") for lines in line_dfs)
        .groupBy("file_name")
        .count()
    )


def reconcile_line_counts(manifest: DataFrame, *line_dfs: DataFrame) -> DataFrame:
    """Return ``file_name, expected_lines, actual_lines, status`` for every file in the manifest or the input lines."""
    listed_files = manifest.withColumn("is_listed", lit(True))
    file_counts = listed_files.join(_count_lines(line_dfs), "file_name", "full").fillna(
        {"count": 0}
    )
    return file_counts.selectExpr(
        "file_name",
        "expected_lines",
        "count AS actual_lines",
        """CASE WHEN is_listed IS NULL THEN 'unlisted'
                WHEN expected_lines IS NULL THEN 'unchecked'
                WHEN expected_lines = count THEN 'ok'
                WHEN count = 0 THEN 'missing'
                ELSE 'mismatch' END AS status""",
    )


def _generate_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"


@dataclass
class BatchValidator:
    """Validates one batch of input files.

    Attributes:
        manifest: ``file_name, expected_lines`` for each required file. If None, per-file count checks are skipped.
        strict: Raise :class:`BatchValidationError` after quarantining a failure, instead of logging a warning.
        quarantine: Output folder for validation failures, with one table per failure type, partitioned by ``run``.
            Defaults to a new folder in the shared checkpoint directory.
        other_deliveries: File name prefixes that belong to other jobs in a shared manifest. Only matching files
            may be missing without being reported.
        expected_lines: Expected line count by dataset name.
        only_counts: Count and quarantine as usual, but do not materialize or return the valid lines.
        findings: Failure counts recorded so far by type, for the job report.
        set_counts: Line counts for each dataset loaded so far.
    """

    manifest: DataFrame | None = None
    strict: bool = False
    quarantine: str | None = None
    other_deliveries: Sequence[str] = ()
    expected_lines: Mapping[str, int] = field(default_factory=dict)
    only_counts: bool = False
    findings: dict[str, int] = field(default_factory=dict)
    set_counts: dict[str, DatasetLineCount] = field(default_factory=dict)
    run: str = field(default_factory=_generate_run_id)

    def ratings(
        self,
        lines: DataFrame,
        name: str = "ratings",
        separator: str = TAB,
        bounds: MatrixBounds = MatrixBounds(),
    ) -> DataFrame:
        """Return valid lines within ``bounds``, with ``user_id, movie_id, rating``. Duplicates are not removed."""
        reason = coalesce("reason", when(~bounds.holds(), "outside_extent"))
        return self._load(
            parse_rating_lines(lines, separator).withColumn("reason", reason), name
        )

    def profile(self, lines: DataFrame, name: str = "profile") -> DataFrame:
        """Return the valid lines of one user's profile sheet, with ``movie_id, title, rating``."""
        return self._load(parse_profile_lines(lines), name)

    def check_counts(self, *line_dfs: DataFrame) -> DataFrame | None:
        """Validate line counts against the manifest, if any, and return the :func:`reconcile_line_counts` result."""
        if self.manifest is None:
            return None
        counts = reconcile_line_counts(self.manifest, *line_dfs)
        for prefix in self.other_deliveries:
            counts = counts.filter(
                (col("actual_lines") > 0) | ~col("file_name").startswith(prefix)
            )
        counts, metrics = materialize_with_metrics(
            counts, n_faults=expr(f"count_if({_IS_COUNT_MISMATCH})")
        )
        self._set_aside(
            counts.filter(_IS_COUNT_MISMATCH), metrics["n_faults"], "miscounted_files"
        )
        return counts

    def _load(self, parsed: DataFrame, name: str) -> DataFrame:
        is_invalid = isnotnull("reason")
        source_cols = {
            column: when(is_invalid, col(column))
            for column in ("file_name", "raw_line")
        }
        aggs = {"lines": F.count("*"), "bad": F.count("reason")}
        lines, metrics = materialize_with_metrics(
            parsed.withColumns(source_cols),
            is_invalid if self.only_counts else None,
            **aggs,
        )
        count = self.set_counts[name] = DatasetLineCount(
            name, self.expected_lines.get(name), metrics["lines"], metrics["bad"]
        )
        self._set_aside(
            lines.filter(is_invalid).select(*QUARANTINE_COLUMNS),
            count.n_bad,
            f"bad_{name}_lines",
        )
        if count.expected_lines is not None:
            count_df = build_dataset_count_table(lines.sparkSession, [count])
            self._set_aside(
                count_df, int(count.is_miscounted), f"miscounted_{name}_set"
            )
        return lines.filter(~is_invalid).drop("reason", *source_cols)

    def _set_aside(
        self, failures: DataFrame, n_failures: int, failure_type: str
    ) -> None:
        self.findings[failure_type] = n_failures
        if not n_failures:
            return
        folder = f"{self.quarantine or new_folder(failures.sparkSession, 'quarantine')}/{failure_type}/run={self.run}"
        failures.write.parquet(folder)
        message = f"{n_failures} {failure_type.replace('_', ' ')}; see {folder}"
        if self.strict:
            raise BatchValidationError(message)
        logger.warning(message)
