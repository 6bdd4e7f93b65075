"""Intermediate tables in the cluster's shared checkpoint directory.

Reused results are written as Parquet and read back. This truncates their lineage, protects them against
executor loss, and gives the optimizer accurate size statistics for choosing a join strategy.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tastemate.session import Limits, run_in_parallel
from tastemate.sources.files import resolve_hadoop_path

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)
_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastemate-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the checkpoint directory, for an output with no explicit location."""
    return f"{get_checkpoint_dir(spark)}/tastemate/{name}-{uuid4().hex}"


def write_table(rows: DataFrame, path: str | None, name: str) -> DataFrame:
    """Write a new Parquet table to ``path``, or to a new folder prefixed with ``name``, and read it back."""
    path = path or new_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given.

    The table is deleted when the enclosing :func:`scratch_scope` exits, or at application exit if there is none.
    """
    spark = reader or rows.sparkSession
    folder = new_folder(spark, "scratch")
    rows.write.option("parquet.enable.dictionary", "false").parquet(folder)
    _register_cleanup(spark, folder, _scoped_folders.get())
    materialized = spark.read.schema(rows.schema).parquet(folder)
    _folder_by_df[materialized] = folder
    return materialized


def materialize_with_metrics(
    rows: DataFrame, write_filter: Column | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also aggregate ``metrics`` in the same pass, before ``write_filter`` is applied."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return (
        materialize(
            observed if write_filter is None else observed.filter(write_filter)
        ),
        observation.get,
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized, metrics["n_rows"]


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. DataFrames not returned by :func:`materialize` are ignored."""
    for table in tables:
        if folder := _folder_by_df.pop(table, None):
            _delete_folder(table.sparkSession, folder)


def replace_materialized(previous: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration's state, then drop the previous iteration's scratch table."""
    materialized = materialize(rows)
    drop_scratch_tables(previous)
    return materialized


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created inside the block on exit, so that they do not accumulate in long jobs.

    Yields a ``keep`` function that moves a table to the enclosing scope, letting it outlive the block.
    """
    current_scope: list[str] = []
    parent_scope = _scoped_folders.get()

    def keep(table: DataFrame) -> DataFrame:
        current_scope.remove(_folder_by_df[table])
        _register_cleanup(spark, _folder_by_df[table], parent_scope)
        return table

    token = _scoped_folders.set(current_scope)
    try:
        yield keep
    finally:
        _scoped_folders.reset(token)
        for folder in current_scope:
            _delete_folder(spark, folder)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


@contextmanager
def staged_work(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`scratch_scope` with eager shuffle file cleanup, for steps that materialize their results.

    Shuffle files can be as large as the full dataset and would otherwise remain until the next garbage collection.
    """
    with setting(spark, _DROP_SHUFFLES, "true"), scratch_scope(spark) as keep:
        yield keep


def run_steps_by_size(
    spark: SparkSession, n_rows: int, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent steps that each process about ``n_rows`` rows, and return their results.

    Small steps run in parallel. Large ones saturate the cluster, so they run sequentially: each materializes its
    result and deletes its scratch tables and shuffle files, so only one step's intermediate data is on disk at a time.
    """
    if n_rows * len(steps) <= Limits.of(spark).block_entries:
        return run_in_parallel(spark, *steps)
    results = []
    for step in steps:
        with staged_work(spark) as keep:
            results.append(keep(materialize(step())))
    return results


def _register_cleanup(
    spark: SparkSession, folder: str, scope: list[str] | None
) -> None:
    if scope is None:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
    else:
        scope.append(folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
