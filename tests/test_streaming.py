"""Streaming jobs converge to the batch result regardless of row order, micro-batch boundaries and restarts."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastemate import streaming
from tastemate.plans import deliveries_sql, updates_sql
from tastemate.plans.inputs import load_live_model, load_training_matrix
from tastemate.sources.tables import read_table, stream_table
from tests.compare import assert_rows_equal, assert_tables_equal, run_subtests, run_sql
from tests.samples import build_arrow_table, day

JOBS = {
    streaming.LineIngest: ("rating_lines", updates_sql.STREAM_INGEST_LINES),
    streaming.CurrentRatings: ("rating_events", updates_sql.STREAM_CURRENT_RATINGS),
    streaming.UserStatistics: ("rating_events", updates_sql.STREAM_USER_STATS),
    streaming.MovieActivity: ("rating_events", updates_sql.STREAM_MOVIE_ACTIVITY),
    streaming.RequestScoring: ("score_requests", updates_sql.STREAM_SCORE_REQUESTS),
    streaming.ErrorMonitor: ("rating_events", updates_sql.STREAM_ERROR_MONITOR),
    streaming.NewcomerLists: (
        "newcomer_sheets",
        updates_sql.STREAM_NEWCOMER_RECOMMENDATIONS,
    ),
}


@pytest.fixture(scope="module")
def fixed_inputs(spark, awkward_dir):
    model = load_live_model(spark, awkward_dir, None)
    return {
        streaming.UserStatistics: [read_table(spark, awkward_dir, "ratings")],
        streaming.RequestScoring: [model],
        streaming.ErrorMonitor: [model],
        streaming.NewcomerLists: [load_training_matrix(spark, awkward_dir)],
    }


def write_input_batch(input_dir: Path, table: str, batch_id: int, rows) -> None:
    (input_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, input_dir / f"{table}.parquet" / f"{batch_id}.parquet")


def crash_and_resume(spark, awkward_dir, fixed_inputs, tmp_path, job_type):
    tmp_path = tmp_path / job_type.__name__
    table, sql = JOBS[job_type]
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    permutation = random.Random(1).sample(range(len(rows)), len(rows))
    for batch_id in range(3):
        write_input_batch(
            tmp_path, table, batch_id, rows.take(permutation[batch_id::3])
        )
    stream = stream_table(spark, str(tmp_path), table, files_per_batch=1)
    job_args = (spark, *fixed_inputs.get(job_type, []), str(tmp_path / "job"))

    class CrashingJob(job_type):
        def commit(self, batch, version):
            super().commit(batch, version)
            if version == 2:
                raise RuntimeError("stopped before the checkpoint")

    with pytest.raises(StreamingQueryException, match="stopped before the checkpoint"):
        CrashingJob(*job_args).catch_up(stream)
    job = job_type(*job_args)
    assert_tables_equal(job.catch_up(stream), run_sql(sql, awkward_dir))
    if job_type is streaming.LineIngest:
        valid_ratings = run_sql(deliveries_sql.READ_TAB_RATINGS, awkward_dir)
        assert_tables_equal(job.ratings.read(), valid_ratings)
        assert job.quarantine.read().count() == len(rows) - len(valid_ratings)


def test_out_of_order_stream_matches_batch_result_after_crash(
    spark, awkward_dir, fixed_inputs, tmp_path, subtests
):
    run_subtests(
        subtests,
        partial(crash_and_resume, spark, awkward_dir, fixed_inputs, tmp_path),
        JOBS,
    )


def test_late_event_does_not_restore_deleted_rating(spark, tmp_path):
    def process_event(event_id: int, rating: float, rated_on: int):
        event = build_arrow_table(
            "rating_events", [(event_id, 1, 1, rating, day(rated_on), day(400))]
        )
        write_input_batch(tmp_path, "rating_events", event_id, event)
        job = streaming.CurrentRatings(spark, str(tmp_path / "job"))
        return job.catch_up(stream_table(spark, str(tmp_path), "rating_events")).select(
            "rating"
        )

    assert_rows_equal(process_event(1, 0.0, rated_on=370), [])
    assert_rows_equal(process_event(2, 4.0, rated_on=1), [])
    assert_rows_equal(process_event(3, 2.0, rated_on=370), [(2.0,)])
    assert any(
        (tmp_path / "job" / "checkpoint").rglob("*.changelog")
    ), "the state should be in RocksDB"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
