"""Tiled cross product of rows and columns with bounded task size, for dense products where most pairs match anyway."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from tastemate.operators.frames import union_frames
from tastemate.session import core_count

Batches = Iterator[pa.RecordBatch]

# Minimum fraction of a full task's work that justifies the overhead of launching a task.
_MIN_SHARE = 1 / 500


def owner_size_agg(entries: DataFrame, side: str) -> Column:
    """Return the aggregate expression for a row's or column's size, which is 1 unless the measure defines one."""
    return F.max(f"{side}_size" if f"{side}_size" in entries.columns else lit(1.0))


def choose_row_block_count(
    spark: SparkSession, n_shards: int, min_blocks_by_size: float, n_full_tasks: float
) -> int:
    """Return the minimum row block count that meets the per-task size and work limits and uses all cores."""
    n_cores = core_count(spark)
    n_tiles = min(
        n_cores * math.ceil(n_full_tasks / n_cores), n_full_tasks / _MIN_SHARE
    )
    return max(math.ceil(min_blocks_by_size), math.ceil(n_tiles / n_shards), 1)


def in_tiles(
    rows: DataFrame,
    n_blocks: int,
    columns: DataFrame,
    n_shards: int,
    function: Callable[[pa.Table, pa.Table], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to every pair of a non-empty ``rows`` block and a non-empty ``columns`` shard.

    Both inputs are hash-partitioned by their first column. ``is_first_tile`` flags one tile per row.
    """
    block_expr = f"pmod(hash({rows.columns[0]}), {n_blocks})"
    shard_expr = f"pmod(hash({columns.columns[0]}), {n_shards})"
    sides = [
        rows.selectExpr(
            "*",
            f"{block_expr} AS block",
            f"explode(sequence(0, {n_shards - 1})) AS shard",
            "true AS is_row",
        ),
        columns.selectExpr(
            "*",
            f"explode(sequence(0, {n_blocks - 1})) AS block",
            f"{shard_expr} AS shard",
        ),
    ]
    # Fill each side's missing array columns with empty arrays, since writing consecutive null arrays to Arrow takes
    # quadratic time.
    array_cols = {
        name
        for side in sides
        for name, dtype in side.dtypes
        if dtype.startswith("array")
    }
    combined = union_frames(
        side.withColumns(dict.fromkeys(array_cols - {*side.columns}, array()))
        for side in sides
    )
    combined = combined.withColumns(
        {
            "tile": expr(f"block * {n_shards} + shard"),
            "is_first_tile": col("shard") == 0,
        }
    )

    def process_tile(batches: Batches) -> Batches:
        tile = pa.Table.from_batches(batches)
        tile_rows = tile.filter(tile["is_row"])
        tile_columns = tile.filter(tile["is_row"].is_null())
        if len(tile_rows) and len(tile_columns):
            yield from function(tile_rows, tile_columns)

    return (
        combined.repartitionById(n_blocks * n_shards, "tile")
        .groupBy("tile")
        .applyInArrow(process_tile, schema)
    )
