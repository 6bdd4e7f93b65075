"""Estimate the cost of a sparse product before running it, and partition its keys accordingly."""

import math
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr

from tastemate.operators.flocks import (
    assign_row_groups,
    with_key_clusters,
    refine_key_clusters,
)
from tastemate.operators.skew import find_hot_keys, salted_join
from tastemate.session import Limits, core_count, choose_task_count
from tastemate.sources.scratch import materialize, materialize_with_metrics

# Multiplications per block: the minimum justifies the task overhead, the maximum keeps a failed task quick to retry.
_MIN_BLOCK_WORK = 250_000
_MAX_BLOCK_WORK = 200_000_000

# A table of keys is broadcast only if it is known to have no more rows than this.
MAX_BROADCAST_KEYS = 200_000

_SUMMARY_EXPRS = {
    "n_left": "sum(n_left)",
    "n_right": "sum(if(n_left > 0, greatest(n_right, 1), 0))",
    "n_unwanted": "sum(if(n_left = 0, n_right, 0))",
    "n_shared_keys": "count_if(work > 0)",
    "work": "sum(work)",
    "longest": "max(greatest(n_left, n_right))",
    "heaviest": "max(work)",
}


@dataclass(frozen=True)
class Workload:
    """Size and cost statistics of a sparse product.

    Attributes:
        keys: Per-key entry counts (``n_left``, ``n_right``) and number of multiplications (``work``).
        n_left: Total number of left entries.
        n_right: Number of right entries matching a left key, counting at least one per left key.
        n_unwanted: Number of right entries with no matching left key.
        n_shared_keys: Number of keys present on both sides.
        work: Total number of multiplications.
        longest: Maximum number of entries for a single key on either side.
        heaviest: Maximum number of multiplications for a single key.
        entry_width: Memory footprint of one entry, as a multiple of a standard entry.
    """

    keys: DataFrame
    n_left: int
    n_right: int
    n_unwanted: int
    n_shared_keys: int
    work: float
    longest: int
    heaviest: float
    entry_width: int = 1

    @classmethod
    def measure(
        cls, left: DataFrame, right: DataFrame, entry_width: int = 1
    ) -> "Workload":
        tagged_keys = left.selectExpr("key", "true AS is_left").union(
            right.selectExpr("key", "false")
        )
        count_exprs = expr("count_if(is_left) AS n_left"), expr(
            "count_if(NOT is_left) AS n_right"
        )
        return cls._of_keys(tagged_keys.groupBy("key").agg(*count_exprs), entry_width)

    @classmethod
    def measure_mirrored(
        cls, right: DataFrame, is_left: str, probes: DataFrame, entry_width: int = 1
    ) -> "Workload":
        """Like :meth:`measure`, but the left terms are the right entries matching the SQL predicate ``is_left``."""
        tagged_keys = right.selectExpr(
            "key", f"{is_left} AS is_left", "true AS is_right"
        )
        tagged_keys = tagged_keys.union(probes.selectExpr("key", "true", "false"))
        count_exprs = expr("count_if(is_left) AS n_left"), expr(
            "count_if(is_right) AS n_right"
        )
        return cls._of_keys(tagged_keys.groupBy("key").agg(*count_exprs), entry_width)

    @classmethod
    def _of_keys(cls, counts: DataFrame, entry_width: int) -> "Workload":
        key_stats = counts.selectExpr(
            "key", "n_left", "n_right", "double(n_left) * n_right AS work"
        )
        metric_exprs = {
            name: expr(f"coalesce({sql}, 0)") for name, sql in _SUMMARY_EXPRS.items()
        }
        key_stats, metrics = materialize_with_metrics(key_stats, **metric_exprs)
        return cls(key_stats, **metrics, entry_width=entry_width)

    def divide(self, left_subset: DataFrame) -> list["Workload"]:
        """Split into workloads for ``left_subset`` and the remaining left entries, without recounting the product."""
        counts = self.keys.join(
            left_subset.groupBy("key").count(), "key", "left"
        ).fillna(0, ["count"])
        counts, left_counts = materialize(counts), (
            col("count"),
            col("n_left") - col("count"),
        )
        return [
            self._of_keys(counts.withColumn("n_left", n_left), self.entry_width)
            for n_left in left_counts
        ]

    @cached_property
    def limits(self) -> Limits:
        limits = Limits.of(self.keys.sparkSession)
        return replace(
            limits, block_entries=max(limits.block_entries // self.entry_width, 1)
        )

    @property
    def row_limit(self) -> float:
        """Maximum work per row before its block overflows or becomes a straggler."""
        work_per_core = self.work / core_count(self.keys.sparkSession)
        block_capacity = self.limits.block_entries
        return min(max(work_per_core, block_capacity / 10), block_capacity / 2)

    def homes(self, left: DataFrame) -> DataFrame:
        """Cluster keys that share many rows. Materialize ``key, n_left, weight, home``; ``home`` is the cluster id."""
        keys = self.keys.filter("n_left > 0").selectExpr(
            "key", "n_left", "greatest(n_right, 1) AS weight"
        )
        return with_key_clusters(left, keys)

    def flocks(self, left: DataFrame) -> DataFrame:
        """Group rows that should share a block. Return ``row, flock``, with a null group for rows over the work limit.

        Shared posting lists are shuffled once per group. A group's expected work is a small fraction of a block's.
        """
        hot_rows = find_hot_keys(left, "row")
        key_clusters = refine_key_clusters(
            left.filter(~hot_rows.matches) if hot_rows else left, self.homes(left)
        )
        row_groups = assign_row_groups(left, key_clusters, self.row_limit / 3)
        return row_groups.selectExpr(
            "row", f"if(work <= {self.row_limit}, flock, NULL) AS flock"
        )

    def block_count(self) -> int:
        """Return the minimum block count that uses all cores and is expected to keep blocks within the size limit."""
        n_cores = core_count(self.keys.sparkSession)
        n_blocks = n_cores * math.ceil(self.work / _MAX_BLOCK_WORK / n_cores)
        n_blocks = max(1, min(n_blocks, math.ceil(self.work / _MIN_BLOCK_WORK)))
        while not self._fits(n_blocks):
            n_blocks *= 2
        return n_blocks

    def _fits(self, n_blocks: int) -> bool:
        """Return whether the estimated block size is within the limit.

        A posting list is sent to each block at most once, and to no more blocks than its key has left entries.
        """
        capacity = self.limits.block_entries - self.n_left / n_blocks
        return (
            self.n_right <= capacity
            or sum(min(n_right, work / n_blocks) for _, n_right, work in self._bands)
            <= capacity
        )

    @cached_property
    def _bands(self) -> list[Row]:
        """Histogram of right entries and work by log2 bucket of ``n_left``. Collects at most 65 rows."""
        return (
            self.keys.groupBy(expr("floor(log2(n_left))"))
            .sum("n_right", "work")
            .collect()
        )

    def co_partition(
        self, left: DataFrame, right: DataFrame, split_by: str, max_per_key: int
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Co-partition both sides, and return them with the join keys.

        Hot keys are salted on both sides: each side is split into buckets, and each bucket is replicated for every
        bucket of the other side. ``left`` has at most ``max_per_key`` values of ``split_by`` per key.
        """
        join_keys = ["key"]
        bucket_size = self.limits.list_entries
        if self.n_unwanted > self.n_right and self.n_shared_keys <= MAX_BROADCAST_KEYS:
            right = right.join(
                broadcast(self.keys.filter("work > 0")), "key", "left_semi"
            )
        if self.longest > bucket_size:
            bucket_counts = self.keys.filter(
                f"greatest(n_left, n_right) > {bucket_size}"
            ).selectExpr(
                "key",
                f"ceil(least(n_left, {max_per_key}) / {bucket_size}) AS left_piece",
                f"ceil(n_right / {bucket_size}) AS right_piece",
            )
            left = self._on_grid(
                left, bucket_counts, split_by, "left_piece", "right_piece"
            )
            right = self._on_grid(
                right, bucket_counts, "col", "right_piece", "left_piece"
            )
            join_keys = bucket_counts.columns
        n_tasks = choose_task_count(
            left.sparkSession,
            max(self.n_left + self.n_right + self.n_unwanted, self.work / 10),
        )
        return (
            left.repartition(n_tasks, *join_keys),
            right.repartition(n_tasks, *join_keys),
            join_keys,
        )

    def _on_grid(
        self,
        entries: DataFrame,
        bucket_counts: DataFrame,
        split_by: str,
        salt_col: str,
        other_salt_col: str,
    ) -> DataFrame:
        """Hash each entry into a ``salt_col`` bucket and replicate it for every ``other_salt_col`` bucket."""
        max_hot_keys = (
            self.n_left + self.n_right + self.n_unwanted
        ) / self.limits.list_entries
        if max_hot_keys <= MAX_BROADCAST_KEYS:
            joined = entries.join(broadcast(bucket_counts), "key", "left")
        else:
            joined = salted_join(entries, bucket_counts, "key", "left")
        return joined.filter(f"{other_salt_col} IS DISTINCT FROM 0").selectExpr(
            *entries.columns,
            f"pmod(xxhash64({split_by}), coalesce({salt_col}, 1)) AS {salt_col}",
            f"explode(sequence(0, coalesce({other_salt_col}, 1) - 1)) AS {other_salt_col}",
        )
