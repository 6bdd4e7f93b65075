"""Pack tokenized documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A chunk longer than ``capacity / (j + 1)`` and no longer than ``capacity / j`` belongs to size class ``j``, and a
sequence of that class holds exactly ``j`` chunks. A chunk's rank within its class therefore determines its sequence,
with no search or state. Chunks are hash-partitioned into *lanes* of bounded size, and each class of each lane is packed
independently.

Plain harmonic packing pads up to half of a sequence. Two steps reduce that to about one percent. First, a document
that underfills its class's slot is split to fit the next class exactly, and the remainder goes to a much higher class.
Second, the final partial bins of all classes in a lane are packed together into shared sequences.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    expr,
    floor,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tastemate.llm.arrays import counts_to_offsets
from tastemate.llm.documents import bind, packed, unpack_columns
from tastemate.llm.tokens import ID, pack_token_id
from tastemate.operators.frames import alias_columns
from tastemate.operators.ranking import with_running_total
from tastemate.sources.scratch import (
    materialize,
    materialize_with_metrics,
    staged_work,
    replace_materialized,
)

SEQUENCE_CAPACITY = 2048
MAX_PADDING = 0.02
PIECES_PER_LANE = 50_000

# Each split at least squares the size class of the remainder, so this many splits are enough for any capacity.
_MAX_CUTS = 7

_LAYOUT_SCHEMA = "lane bigint, class bigint, n_full bigint, first_full bigint, shared bigint, shared_offset bigint, n_in_lane bigint"


def chunk_documents(
    tokenized: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Split ``packed_ids`` into one row per chunk, with ``packed_ids``, ``start``, ``length`` and ``doc_tokens``.

    Every token belongs to exactly one chunk. A document is split into full-capacity chunks, and the remainder is split
    until it leaves at most a ``max_padding`` fraction of its class's slot unused. With a value of 1, a document that
    fits in one sequence is never split.

    Null or empty ``packed_ids`` produce no chunks, duplicate rows are each chunked, and empty input returns no rows.
    Other columns are copied to every chunk, including nulls, unless an output column of the same name overwrites them.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "The capacity must be positive, and the padding a share from 0 to 1."
        )
    n_tokens = col("n_tokens")

    def split_remainder(starts: Column, _: Column) -> Column:
        start = element_at(starts, -1)
        size_class = floor(capacity / (n_tokens - start))
        is_underfilled = n_tokens - start < floor(capacity / size_class) * (
            1 - max_padding
        )
        next_slot_size = floor(capacity / (size_class + 1))
        return when(
            is_underfilled, array_append(starts, start + next_slot_size)
        ).otherwise(starts)

    def build_chunks(ids: Column, starts: Column) -> Column:
        def build_chunk(start: Column, stop: Column) -> Column:
            token_ids = substr(
                ids, 1 + ID.itemsize * start, ID.itemsize * (stop - start)
            )
            return struct(
                *alias_columns(start=start, length=stop - start, packed_ids=token_ids)
            )

        return zip_with(
            starts,
            F.slice(array_append(starts, n_tokens), 2, size(starts)),
            build_chunk,
        )

    df = packed(tokenized, ids=col("packed_ids")).withColumn(
        "doc", col("doc").withField("packed_ids", lit(0))
    )
    df = df.withColumn("n_tokens", expr(f"length(ids) div {ID.itemsize}"))
    initial_starts = sequence(lit(0).cast("bigint"), n_tokens - 1, lit(capacity))
    starts = aggregate(array_repeat(lit(0), _MAX_CUTS), initial_starts, split_remainder)
    chunks = bind(
        col("ids"), lambda ids: bind(starts, lambda starts: build_chunks(ids, starts))
    )
    df = df.select("doc", "n_tokens", inline(when(n_tokens > 0, chunks)))
    return unpack_columns(
        df,
        **{name: col(name) for name in ("packed_ids", "start", "length")},
        doc_tokens=n_tokens,
    )


def assign_sequences(
    chunks: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    lane_pieces: int = PIECES_PER_LANE,
) -> DataFrame:
    """Add ``sequence_id`` and the ``offset`` within it, both contiguous from 0, to ``doc_id, start, length`` chunks.

    Drop ``packed_ids`` first if only the assignment is needed, since all columns are materialized and shuffled once.
    Each size class is filled in ``doc_id, start`` order, so with unique ids the result does not depend on the cluster
    or on row order. Duplicate rows and rows with null ids are each assigned a position. A length that is null, or not
    between 1 and the capacity, raises ``ValueError``.

    Empty input returns no rows. Other columns pass through, unless an output column of the same name overwrites them.
    """
    with staged_work(chunks.sparkSession) as retain:
        df = packed(
            chunks,
            id=col("doc_id"),
            start=col("start"),
            length=col("length").cast("bigint"),
        )
        metric_exprs = {
            "all": count("*"),
            "fitting": count_if(col("length").between(1, capacity)),
        }
        df, metrics = materialize_with_metrics(
            df.withColumn("piece", monotonically_increasing_id()), **metric_exprs
        )
        if metrics["fitting"] < metrics["all"]:
            raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
        binned = retain(
            replace_materialized(
                df,
                _assign_bins(
                    df, capacity, max(1, math.ceil(metrics["all"] / lane_pieces))
                ),
            )
        )
        layout = retain(materialize(_compute_sequence_layout(binned, capacity)))

    is_full = col("bin") < col("n_full")
    return unpack_columns(
        binned.join(layout, ["lane", "class"]),
        sequence_id=col("lane_start")
        + when(is_full, expr("first_full + bin")).otherwise(col("shared")),
        offset=col("offset") + when(is_full, 0).otherwise(col("shared_offset")),
    )


def assemble_sequences(
    assigned_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Build training sequences ``sequence_id, packed_ids, n_tokens, pieces``, where ``pieces`` locates each chunk.

    A sequence is padded to the capacity, unless its ``n_tokens`` is a power of two, which is treated as its own shape.
    """
    chunk_struct = struct("offset", "length", "doc_id", "start", "packed_ids")
    agg_exprs = alias_columns(
        pieces=sort_array(collect_list(chunk_struct)), n_tokens=F.sum("length")
    )
    ids = aggregate("pieces.packed_ids", lit(b""), lambda acc, x: concat(acc, x))
    n_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
        * ID.itemsize
    )
    columns = alias_columns(
        packed_ids=call_function(
            "rpad", ids, n_bytes.cast("int"), lit(pack_token_id(pad_id))
        ),
        n_tokens=col("n_tokens"),
        pieces=transform("pieces", lambda chunk: chunk.dropFields("packed_ids")),
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(*agg_exprs)
        .select("sequence_id", *columns)
    )


def _assign_bins(df: DataFrame, capacity: int, n_lanes: int) -> DataFrame:
    """Add ``lane``, ``class``, the ``bin`` within that lane and class, and the ``offset`` in the bin, in one shuffle."""
    chunk_hash = xxhash64("id", "start", when(isnull("id"), col("piece")))
    df = df.withColumns(
        {
            "lane": pmod(chunk_hash, lit(n_lanes)),
            "class": expr(f"{capacity} div length"),
        }
    )
    class_window = Window.partitionBy("lane", "class").orderBy("id", "start", "piece")
    df = df.withColumn("rank", row_number().over(class_window) - 1).withColumn(
        "bin", expr("rank div class")
    )
    running_length = F.sum("length").over(
        Window.partitionBy("lane", "class", "bin").orderBy("rank")
    )
    return df.select(
        "doc",
        "lane",
        "class",
        "bin",
        "length",
        (running_length - col("length")).alias("offset"),
    )


def _compute_sequence_layout(binned: DataFrame, capacity: int) -> DataFrame:
    """For each lane and class, compute the sequence ids of the full bins and the position of the partial bin."""

    def compute_lane_layout(classes: pa.Table) -> pa.Table:
        classes = classes.sort_by([("n_open", "descending"), ("class", "ascending")])
        starts = counts_to_offsets(classes["n_full"].to_numpy())
        shared_bins, offsets, n_shared = first_fit(
            classes["n_open"].to_numpy(), capacity
        )
        layout_columns = [
            starts[:-1],
            starts[-1] + shared_bins,
            offsets,
            np.full(len(classes), starts[-1] + n_shared),
        ]
        names = [field.split()[0] for field in _LAYOUT_SCHEMA.split(",")]
        return pa.table([*classes.select(names[:3]).columns, *layout_columns], names)

    classes = binned.groupBy("lane", "class").agg(
        expr("count(*) div class AS n_full"),
        expr(
            "if(count(*) % class = 0, 0, max_by(offset + length, (bin, offset))) AS n_open"
        ),
    )
    layout = materialize(
        classes.groupBy("lane").applyInArrow(compute_lane_layout, _LAYOUT_SCHEMA)
    )
    lanes = with_running_total(
        layout.select("lane", "n_in_lane").distinct(), ["lane"], "n_in_lane"
    )
    return layout.join(
        lanes.selectExpr("lane", "running_total - n_in_lane AS lane_start"), "lane"
    )


def first_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Run first-fit bin packing and return each item's bin, its offset in that bin, and the number of bins used."""
    bin_loads, bins, offsets = np.zeros((3, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        bins[i] = np.argmax(bin_loads + length <= capacity)
        offsets[i] = bin_loads[bins[i]]
        bin_loads[bins[i]] += length
    return bins, offsets, np.count_nonzero(bin_loads)
