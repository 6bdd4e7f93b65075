"""Exact ranks and order statistics that never sort a whole group in one task.

Every ``order`` must be a total ordering within a group, so that row numbers are deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from tastemate.operators.skew import HotKeys
from tastemate.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_DIGIT_BITS = 16


def _with_row_number(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    return rows.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )


def rank_across_tasks(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add the rank column ``place`` within groups of any size, using range partitioning and partition offsets."""
    sorted_rows = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    partitioned = materialize(
        sorted_rows.withColumns(
            {"piece": spark_partition_id(), "position": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*keys, "piece").agg(
        count("*").alias("size"), F.max("position").alias("last")
    )
    last_rank = F.sum("size").over(Window.partitionBy(*keys).orderBy("piece"))
    offsets = partition_stats.select(
        *keys, "piece", (last_rank - col("last")).alias("shift")
    )
    return partitioned.join(offsets, [*keys, "piece"]).selectExpr(
        *rows.columns, "position + shift AS place"
    )


def with_running_total(rows: DataFrame, order: SortOrder, value_col: str) -> DataFrame:
    """Add a global ``running_total`` of ``value_col``. Only the per-partition sums go through a single task."""
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("piece", spark_partition_id())
    )
    partition_sums = partitioned.groupBy("piece").agg(F.sum(value_col).alias("own"))
    offset = F.sum("own").over(Window.orderBy("piece")) - col("own")
    running_total = col("earlier") + F.sum(value_col).over(
        Window.partitionBy("piece").orderBy(*order)
    )
    with_offsets = partitioned.join(
        partition_sums.select("piece", offset.alias("earlier")), "piece"
    )
    return with_offsets.select(*rows.columns, running_total.alias("running_total"))


def rank_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, hot_keys: HotKeys
) -> DataFrame:
    """Add the rank column ``place`` within each group. Only ``hot_keys`` incur the cost of a range sort."""
    if not hot_keys:
        return _with_row_number(rows, keys, order)
    rows = materialize(rows)
    ranked_hot_rows = rank_across_tasks(rows.filter(hot_keys.matches), keys, order)
    return _with_row_number(rows.filter(~hot_keys.matches), keys, order).unionByName(
        ranked_hot_rows
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``place``.

    Up to ``windowGroupLimitThreshold``, Spark limits every group to ``n`` rows per task before the shuffle. Above
    it, a window would shuffle each whole group to one task, so a range sort is used instead.
    """
    can_push_down_limit = n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    rank_fn = _with_row_number if can_push_down_limit else rank_across_tasks
    return rank_fn(rows, keys, order).filter(col("place") <= n)


def get_value_at_position(rows: DataFrame, value: Column, position: int) -> int:
    """Return the 32-bit integer at a 0-based position in ascending order, counting duplicates.

    Uses radix selection: a histogram of the high 16 bits finds the bucket, and one of the low 16 bits finds the value.
    Each has at most 65,536 rows regardless of table size, and only the histograms are sorted.
    """
    n_below = 0
    for shift in (_DIGIT_BITS, 0):
        digit = shiftright(value, shift)
        histogram = (
            rows.groupBy(digit.alias("digit")).count().toArrow().sort_by("digit")
        )
        counts = histogram["count"].to_numpy()
        cumulative_counts = n_below + counts.cumsum()
        bucket = int(cumulative_counts.searchsorted(position, side="right"))
        bucket_value = histogram["digit"][bucket].as_py()
        rows = rows.filter(digit == bucket_value)
        n_below = cumulative_counts[bucket] - counts[bucket]
    return bucket_value
