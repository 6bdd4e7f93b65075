"""Helpers for common DataFrame operations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, xxhash64

PAIR_KEYS = ["user_id", "movie_id"]


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def union_frames(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine several single-row DataFrames into one row with all their columns."""
    combined = union_frames(summaries)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is close for a stored table but too high after a join."""
    return min(
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())), 2**63
    )


def hash_sample(df: DataFrame, keys: Sequence[str], fraction: float) -> DataFrame:
    """Sample about ``fraction`` of the keys. The sample depends only on the key values, so it is deterministic."""
    if fraction >= 1:
        return df
    return df.filter(
        shiftrightunsigned(xxhash64(lit("sample"), *keys), 1) < int(fraction * 2**63)
    )
