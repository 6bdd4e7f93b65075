"""Balance shards by bytes, tokens and row count simultaneously using vector bin packing.

Documents with identical text form a group, which is assigned to a single shard. Groups are processed in descending
order of their largest load. Among the shards with enough byte capacity left, each group goes to the one whose free
capacity has the highest weighted dot product with the group's load vector (Panigrahy et al., 2011).

This greedy heuristic is sequential, so it runs in two stages. The few heavy groups are assigned first. The rest are
hash-partitioned into bounded-size buckets (lanes), each of which independently fills its share of the free capacity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tastemate.llm.documents import (
    WORD_PATTERN,
    digest,
    packed,
    unpack_columns,
    text_or_empty,
)
from tastemate.operators.frames import alias_columns, total
from tastemate.operators.ranking import rank_per_group
from tastemate.operators.skew import find_hot_keys_from_counts, salted_join
from tastemate.session import Limits, get_shuffle_partitions
from tastemate.sources.scratch import materialize, materialize_with_metrics, staged_work

LOAD_COLUMNS = ("size", "n_tokens", "n_rows")
LANE_GROUPS = 10_000

# A group is heavy if it exceeds half of one lane's contribution to a shard. The threshold, as a fraction of shard
# capacity, is clamped to this range to bound the number of heavy groups.
_HEAVY_SHARES = (1 / 1000, 1 / 16)

# A group is split only if it exceeds the capacity of an entire shard by more than this fraction.
MAX_EXCESS = 0.02

# Bytes get the highest weight in the dot product so that no shard runs out of byte capacity long before the others.
_LOAD_WEIGHTS = np.array([16, 1, 1])

# Number of smallest groups per shard that are deferred to the end to even out the byte sizes.
_FILLERS_PER_SHARD = 2

# Groups with at most this many rows are never worth spreading across tasks.
_SMALL_ROW_COUNT = 100

_PIECE_SCHEMA = (
    "digest binary, piece bigint, size double, n_tokens double, n_rows bigint"
)
_PLACEMENT_SCHEMA = f"{_PIECE_SCHEMA}, lane bigint, shard int, before bigint"


def measure_documents(docs: DataFrame, n_tokens: Column | None = None) -> DataFrame:
    """Add the text's ``digest``, ``size`` (UTF-8 bytes plus one for a separator) and ``n_tokens``.

    ``n_tokens`` defaults to the word count, and a null count becomes 0. Null and empty texts share a digest and have
    size 1.
    """
    text = text_or_empty()
    n_tokens = regexp_count(text, lit(WORD_PATTERN)) if n_tokens is None else n_tokens
    size = octet_length(text).cast("bigint") + 1
    return docs.withColumns(
        {
            "digest": digest(text),
            "size": size,
            "n_tokens": zeroifnull(n_tokens).cast("bigint"),
        }
    )


def assign_shards(
    measured_docs: DataFrame, n_shards: int, lane_groups: int = LANE_GROUPS
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a contiguous 0-based index per shard) to the output of :func:`measure_documents`.

    All columns are materialized and shuffled, so drop ``text`` first if only the assignment is needed. Bytes take
    priority when the three loads cannot all be balanced. A group is split only if it exceeds shard capacity by more
    than ``MAX_EXCESS``, and then into the fewest pieces within that limit. Rows in a group get consecutive slots
    ordered by ``doc_id``, nulls first; duplicate rows each get their own slot. Ties between groups are broken by
    digest, so the result is independent of the cluster and the input row order.

    Texts are never truncated, and empty input returns no rows. Other columns pass through unchanged, including nulls,
    unless overwritten by an output column of the same name.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = measured_docs.sparkSession
    with staged_work(spark) as retain:
        rows = packed(
            measured_docs,
            id=col("doc_id"),
            **{name: col(name) for name in ("digest", "size", "n_tokens")},
        )
        rows = retain(materialize(rows))
        groups = rows.groupBy("digest").agg(
            *alias_columns(
                size=F.sum("size"), n_tokens=F.sum("n_tokens"), n_rows=count("*")
            )
        )
        groups, totals = materialize_with_metrics(
            groups, n_groups=count("*"), **{name: total(name) for name in LOAD_COLUMNS}
        )
        capacity = np.array([max(totals[name], 1) / n_shards for name in LOAD_COLUMNS])
        n_lanes = max(
            1, math.ceil(totals["n_groups"] / max(lane_groups, 50 * n_shards))
        )
        pieces = _compute_slot_offsets(
            _place_pieces(
                _split_into_pieces(groups, capacity[0]), capacity, n_shards, n_lanes
            )
        )
        pieces = retain(materialize(pieces))
        # Duplicate groups large enough to double a task's row count are treated as hot keys and ranked across tasks.
        rows_per_task = max(
            totals["n_rows"] / get_shuffle_partitions(spark), _SMALL_ROW_COUNT
        )
        hot_keys = find_hot_keys_from_counts(
            groups,
            "digest",
            "n_rows",
            min(rows_per_task, Limits.of(spark).hot_key_rows),
        )

    rows = rank_per_group(rows, ["digest"], ["id"], hot_keys).withColumn(
        "rank", col("place") - 1
    )
    rows = salted_join(rows, pieces, "digest", hot=hot_keys, salt_by=["rank"])
    piece = col("pieces")[expr("rank div piece_rows")]
    return unpack_columns(
        rows,
        shard=piece["shard"],
        slot=piece["first_slot"] + col("rank") % col("piece_rows"),
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, n_tokens: Column | None = None
) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file holding a sorted, contiguous range of slots.

    Null texts and duplicate rows are preserved. Empty shards get no partition directory, and the write fails if
    ``path`` already exists.
    """
    rows = materialize(
        assign_shards(measure_documents(docs, n_tokens), n_shards).drop("digest")
    )
    sorted_rows = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.parquet(path, partitionBy="shard")


def place(loads: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Assign ``loads[group, dim]`` to shards greedily, given ``free_capacity[shard, dim]``. Dimension 0 is bytes."""
    shards = np.empty(len(loads), np.int32)
    free_capacity = free_capacity.copy()
    priority = loads.max(axis=1)
    filler_groups = np.argsort(loads.sum(axis=1), kind="stable")[
        : _FILLERS_PER_SHARD * len(free_capacity)
    ]
    priority[filler_groups] = loads[filler_groups, 0]
    for group in np.argsort(-priority, kind="stable"):
        fits = free_capacity[:, 0] >= loads[group, 0]
        scores = (
            np.where(fits, free_capacity @ (_LOAD_WEIGHTS * loads[group]), -np.inf)
            if fits.any()
            else free_capacity[:, 0]
        )
        shards[group] = scores.argmax()
        free_capacity[shards[group]] -= loads[group]
    return shards


def _split_into_pieces(groups: DataFrame, shard_bytes: float) -> DataFrame:
    """Return ``digest, piece`` and the loads of each piece: a whole group, or a row range of an oversized group."""
    n_rows = col("n_rows")
    max_piece_rows = greatest(
        floor(n_rows * ((1 + MAX_EXCESS) * shard_bytes) / col("size")), lit(1)
    )
    groups = groups.withColumn("run", ceil(n_rows / ceil(n_rows / max_piece_rows)))
    groups = groups.withColumn(
        "piece", explode(expr("sequence(0L, (n_rows - 1) div run)"))
    )
    piece_rows = expr("least(run, n_rows - piece * run)")
    loads = {name: col(name) / n_rows * piece_rows for name in ("size", "n_tokens")}
    return groups.select("digest", "piece", *alias_columns(**loads, n_rows=piece_rows))


def _place_pieces(
    pieces: DataFrame, capacity: np.ndarray, n_shards: int, n_lanes: int
) -> DataFrame:
    """Materialize each piece with its ``lane``, ``shard`` and row offset (``before``) within that lane and shard."""
    load_fraction = greatest(
        *(col(name) / float(limit) for name, limit in zip(LOAD_COLUMNS, capacity))
    )
    is_heavy = load_fraction > float(np.clip(0.5 / n_lanes, *_HEAVY_SHARES))
    free_capacity = np.ones((n_shards, len(LOAD_COLUMNS)))
    heavy_pieces = _pack_lanes(
        pieces.where(is_heavy), lit(n_lanes).cast("bigint"), capacity, free_capacity
    )
    for shard, *used in (
        heavy_pieces.groupBy("shard")
        .agg(*(F.round(F.sum(name)) for name in LOAD_COLUMNS))
        .collect()
    ):
        free_capacity[shard] = np.maximum(1 - np.array(used) / capacity, 0)
    lane = pmod(xxhash64("digest", "piece"), lit(n_lanes))
    return heavy_pieces.unionByName(
        _pack_lanes(pieces.where(~is_heavy), lane, capacity, free_capacity)
    )


def _pack_lanes(
    pieces: DataFrame, lane: Column, capacity: np.ndarray, free_capacity: np.ndarray
) -> DataFrame:
    """Bin-pack each lane independently, distributing its load across shards in proportion to ``free_capacity``."""
    quota = free_capacity / np.maximum(free_capacity.sum(axis=0), 1e-12)

    def pack_lane(table: pa.Table) -> pa.Table:
        table = table.sort_by([("digest", "ascending"), ("piece", "ascending")])
        loads = (
            np.column_stack([table[name].to_numpy() for name in LOAD_COLUMNS])
            / capacity
        )
        # Rotate the tie-breaking order per lane so that remainders do not accumulate in a single shard.
        shift = table["lane"][0].as_py() % len(quota)
        shards = (
            place(loads, np.roll(quota, -shift, axis=0) * loads.sum(axis=0)) + shift
        ) % len(quota)
        n_rows = table["n_rows"].to_pandas()
        row_offsets = n_rows.groupby(shards).cumsum() - n_rows
        return table.append_column("shard", pa.array(shards)).append_column(
            "before", pa.array(row_offsets)
        )

    return materialize(
        pieces.withColumn("lane", lane)
        .groupBy("lane")
        .applyInArrow(pack_lane, _PLACEMENT_SCHEMA)
    )


def _compute_slot_offsets(placements: DataFrame) -> DataFrame:
    """Return ``digest, piece_rows, pieces`` with the first slot of each piece, ordering each shard by lane."""
    lane_sizes = placements.groupBy("shard", "lane").agg(F.sum("n_rows").alias("n"))
    lane_start = F.sum("n").over(Window.partitionBy("shard").orderBy("lane")) - col("n")
    placements = placements.join(
        lane_sizes.select("shard", "lane", lane_start.alias("lane_start")),
        ["shard", "lane"],
    )
    piece = struct(
        "piece", "shard", (col("lane_start") + col("before")).alias("first_slot")
    )
    return placements.groupBy("digest").agg(
        *alias_columns(
            piece_rows=F.max("n_rows"), pieces=sort_array(collect_list(piece))
        )
    )
