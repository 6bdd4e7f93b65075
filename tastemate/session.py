"""Spark session setup, configurable size limits and parallel execution of independent steps."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, fields
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.tastemate."

_MIN_TASK_ROWS = 20_000
_FULL_TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class Limits:
    """Size thresholds at which operators switch strategy. They affect results only through summation order.

    Each can be overridden with the session config ``spark.tastemate.<name>``.

    Attributes:
        small_table_bytes: Tables up to this size skip hot key detection.
        hot_key_rows: Keys with more rows than this are treated as skewed and split across tasks.
        block_entries: Number of matrix entries that one task of a sparse matrix product holds at a time.
        list_entries: Maximum entries per key that are shuffled together; longer lists are split into chunks.
        pruning_products: Number of multiplications the longest lists must require before they are pruned.
    """

    small_table_bytes: int = 4 * 1024 * 1024
    hot_key_rows: int = 100_000
    block_entries: int = 5_000_000
    list_entries: int = 5_000
    pruning_products: int = 500_000_000

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        return cls(
            *(
                int(spark.conf.get(SETTING_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            )
        )


def get_session(
    app_name: str = "tastemate", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. The launcher or ``settings`` sets master and resources."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Iterative jobs run more distinct stages than fit in the default codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Block sizes are already bounded, and checking the Arrow batch size after every row doubles the write cost.
        "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
        # These features are meant for shared, interactive sessions and add planning overhead to every stage.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(spark: SparkSession, n_rows: float) -> int:
    """Return the task count for a stage that is more expensive than Spark would estimate from its input size.

    Uses all cores once there are enough rows to justify a task on each, then scales up to the shuffle partition count.
    """
    n_cores = core_count(spark)
    n_active_cores = min(math.ceil(n_rows / _MIN_TASK_ROWS), n_cores)
    return max(
        1,
        n_active_cores,
        min(math.ceil(n_rows / _FULL_TASK_ROWS), get_shuffle_partitions(spark)),
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that their Spark jobs share the cluster, and return their results."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
