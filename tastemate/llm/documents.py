"""Spark helpers shared by the corpus operators: adding columns without name collisions, and Arrow UDFs over text."""

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    sha2,
    substring,
    transform,
    unhex,
)
from pyspark.sql.types import DataType

from tastemate.llm.arrays import chunk_by_size
from tastemate.operators.frames import estimate_size_bytes, alias_columns
from tastemate.session import get_shuffle_partitions

T = TypeVar("T")

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text passed to an Arrow function per call, chosen so that its working arrays stay in the CPU cache.
SLICE_BYTES = 512 * 1024

# Maximum on-disk size per shuffle partition for a materialized table to be the build side of a hash join.
_HASH_JOIN_PARTITION_BYTES = 16 * 1024 * 1024


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def digest(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, as a compact join or grouping key for a long value."""
    return unhex(substring(sha2(value, 256), 1, 32))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it for every element."""
    return transform(array(value), lambda bound: func(bound))[0]


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``doc`` struct to avoid name collisions, and add the given working columns."""
    return docs.select(F.struct("*").alias("doc"), *alias_columns(**columns))


def unpack_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Restore the columns nested by :func:`packed`, and add or overwrite the given columns."""
    new_cols = {name.lower(): column.alias(name) for name, column in columns.items()}
    doc_cols = [
        new_cols.pop(name.lower(), col("doc")[name].alias(name))
        for name in rows.schema["doc"].dataType.names
    ]
    return rows.select(*doc_cols, *new_cols.values())


def with_hash_join_hint(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if a materialized table's partitions are small enough, to skip sorting the other side."""
    fits_in_memory = estimate_size_bytes(
        lookup
    ) <= _HASH_JOIN_PARTITION_BYTES * get_shuffle_partitions(lookup.sparkSession)
    return lookup.hint("shuffle_hash") if fits_in_memory else lookup


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str | DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on whole, non-null texts, in slices of about ``slice_bytes``."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in chunk_by_size(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                yield func(texts[start:stop])

    return arrow_udf(apply_in_slices, return_type)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, so that later filters do not re-evaluate it."""
    temp_col = "_" * (1 + max(map(len, rows.columns)))
    rows = rows.withColumn(temp_col, explode(array(struct)))
    return rows.withColumns(
        {name: rows[temp_col][name] for name in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *data: Any
) -> Callable[[], T]:
    """Broadcast ``data`` and return a getter that lazily calls ``factory(*data)`` and caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_create
