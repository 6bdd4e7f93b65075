"""Group lines into candidate buckets, so that any two lines with a common seed and similar sketches share a bucket.

Nearly all seeds occur in only one line, so seeds are shuffled once as packed 13-byte records and only the shared ones
are expanded into rows. Each bucket is then keyed by its minimum node ID, which merges the dozens of buckets produced
by a group of near-duplicates.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, collect_list, expr, flatten

from tastemate.llm import arrays
from tastemate.llm.documents import SLICE_BYTES, with_hash_join_hint
from tastemate.llm.linking import find_close_pairs, apply_in_blocks
from tastemate.operators.skew import salted_join
from tastemate.session import core_count
from tastemate.sources.scratch import materialize, scratch_scope, setting

Batches = Iterator[pa.RecordBatch]

# Maps texts to parallel arrays of seeds, line lengths and line node IDs.
SeedFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

# The upper 32 bits of a seed determine its shuffle partition. Lengths are quantized on a log scale.
_ENTRY = np.dtype([("seed", "<u4"), ("length", "u1"), ("node", "<i8")])
_LENGTH_STEPS = 11

# Target number of seeds per map-side chunk and per shuffle partition.
_BUNDLE_SEEDS, _PART_SEEDS = 1_000_000, 800_000

# A seed is *hot* if its line count exceeds these thresholds, per chunk or overall. To avoid skew, a chunk salts the
# entries of its hot seeds and sends only one, with a sentinel in place of the length, to the seed's own partition.
CROWD_IN_BUNDLE = 32
CROWD = 2048
_CROWD_MARK = 255

# The lines of a hot seed are shuffled as arrays: one per chunk that salted them, plus this many for the remaining lines.
_CROWD_PIECES = 16


def build_line_buckets(shared_seeds: DataFrame, lines: DataFrame) -> DataFrame:
    """Return a materialized table ``bucket, node, centre`` for :func:`tastemate.llm.linking.connect_buckets`.

    Args:
        shared_seeds: The materialized output of :func:`find_shared_seeds` for a corpus.
        lines: A materialized table ``node, bits, slack`` of the distinct lines in the corpus.
    """
    with scratch_scope(lines.sparkSession) as retain:
        hot_members = _merge_hot_buckets(shared_seeds.filter("piece IS NOT NULL"))
        # These rows have a small, fixed size, so skip Spark's per-row check of the Arrow batch size.
        with setting(
            lines.sparkSession,
            "spark.sql.execution.arrow.maxBytesPerBatch",
            str(2**31 - 1),
        ):
            members = materialize(
                _filter_by_sketch_distance(
                    shared_seeds.filter("piece IS NULL"), lines
                ).union(hot_members)
            )

        # A bucket may not contain its group's minimum node, so remap it to the lowest bucket its own minimum node is in.
        bucket_mapping = (
            members.groupBy("node").agg(F.min("bucket")).toDF("bucket", "home")
        )
        remapped = salted_join(members, bucket_mapping, "bucket", "left").withColumn(
            "bucket", coalesce("home", "bucket")
        )
        return retain(
            materialize(
                remapped.groupBy("bucket", "node").agg(F.min("centre").alias("centre"))
            )
        )


def _merge_hot_buckets(pieces: DataFrame) -> DataFrame:
    """Merge hot buckets that have the same minimum node, then explode them into ``bucket, node, centre`` rows."""
    centres = pieces.groupBy("bucket").agg(F.min("node").alias("centre"))
    with_centres = salted_join(pieces, centres, "bucket", salt_by=["piece"])
    merged = with_centres.groupBy("centre", "piece").agg(
        array_distinct(flatten(collect_list("nodes"))).alias("nodes")
    )
    return merged.selectExpr("centre AS bucket", "explode(nodes) AS node", "centre")


def find_shared_seeds(
    texts: DataFrame, seed_fn: SeedFunction, n_seeds: int, min_percent: int
) -> DataFrame:
    """Bucket lines by shared seed and return ``bucket, node, piece, nodes``.

    A regular bucket is keyed by its minimum node and has one row for each other member. A hot bucket is keyed by its
    seed and has one row per shard (``piece``), with the shard's members in ``nodes`` and their minimum in ``node``.

    Args:
        texts: The corpus, with a ``text`` column.
        seed_fn: Computes the seeds on the executors.
        n_seeds: Estimated total number of seeds.
        min_percent: Lines never match if one is shorter than this percentage of the other's length.
    """
    n_partitions = max(math.ceil(n_seeds / _PART_SEEDS), core_count(texts.sparkSession))
    max_length_gap = 1 + _LENGTH_STEPS * math.log(100 / max(min_percent, 1e-9))

    def generate_entries(batches: Batches) -> Iterator[pa.Table]:
        for batch in batches:
            for start, stop in arrays.chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                seeds, lengths, nodes = seed_fn(batch["text"][start:stop])
                seed_keys = (
                    seeds >> 32
                ) * n_partitions >> 32 << 32 | seeds & 0xFFFFFFFF
                length_bins = (_LENGTH_STEPS * np.log(lengths)).astype(np.uint8)
                yield pa.table(
                    [seed_keys.view(np.int64), length_bins, nodes], _ENTRY.names
                )

    def partition_entries(batches: Batches) -> Batches:
        for chunk in arrays.coalesce_parts(
            generate_entries(batches), _BUNDLE_SEEDS, pa.concat_tables
        ):
            order = np.argsort(chunk["seed"].to_numpy())
            seed_keys, lengths, nodes = (
                column.to_numpy()[order] for column in chunk.columns
            )
            run_starts = arrays.find_run_starts(seed_keys)
            run_sizes = np.diff(run_starts, append=len(seed_keys))
            is_salted = np.repeat(run_sizes > CROWD_IN_BUNDLE, run_sizes)
            sentinel_idx = run_starts[run_sizes > CROWD_IN_BUNDLE]
            is_salted[sentinel_idx], lengths[sentinel_idx] = False, _CROWD_MARK
            for salt, mask in ((0, ~is_salted), (int(nodes.sum()) | 1, is_salted)):
                if mask.any():
                    yield _packed(salt, seed_keys[mask], lengths[mask], nodes[mask])

    def bucket_partition(partition: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(partition["entries"].to_numpy()), _ENTRY)
        salt = partition["salt"][0].as_py()
        seeds, min_nodes, nodes, is_hot = _assign_seed_buckets(
            entries, salt != 0, max_length_gap
        )
        buckets = np.where(
            is_hot,
            seeds.astype(np.int64) | partition["part"][0].as_py() << 32,
            min_nodes,
        )
        members = pa.table({"bucket": buckets, "node": nodes})
        hot_nodes = nodes[is_hot]
        shard_ids = pa.array(
            np.full_like(hot_nodes, salt) if salt else hot_nodes % _CROWD_PIECES
        )
        hot_members = members.filter(is_hot).append_column("piece", shard_ids)
        shards = hot_members.group_by(["bucket", "piece"], use_threads=False).aggregate(
            [("node", "min"), ("node", "list")]
        )
        shards = shards.rename_columns({"node_min": "node", "node_list": "nodes"})
        return pa.concat_tables(
            [members.filter(~is_hot & (nodes != min_nodes)), shards],
            promote_options="default",
        )

    packed_entries = texts.select("text").mapInArrow(
        partition_entries, "part bigint, salt bigint, entries binary"
    )
    # Assign partition IDs explicitly: with few, equally sized groups, hash partitioning would give some tasks several and others none.
    with_task_ids = packed_entries.withColumn(
        "task", expr(f"int((part + pmod(salt, {n_partitions})) % {n_partitions})")
    )
    grouped = with_task_ids.repartitionById(n_partitions, "task").groupBy(
        "task", "part", "salt"
    )
    return grouped.applyInArrow(
        bucket_partition,
        "bucket bigint, node bigint, piece bigint, nodes array<bigint>",
    )


def _packed(
    salt: int, seed_keys: np.ndarray, lengths: np.ndarray, nodes: np.ndarray
) -> pa.RecordBatch:
    entries = np.rec.fromarrays([seed_keys, lengths, nodes], _ENTRY)
    partition_starts = arrays.find_run_starts(seed_keys >> 32)
    payloads = [
        partition.tobytes() for partition in np.split(entries, partition_starts[1:])
    ]
    return pa.record_batch(
        {
            "part": seed_keys[partition_starts] >> 32,
            "salt": np.full(len(partition_starts), salt),
            "entries": payloads,
        }
    )


def _assign_seed_buckets(
    entries: np.ndarray, is_salted: bool, max_length_gap: float
) -> tuple[np.ndarray, ...]:
    """Return the seed, bucket's minimum node, node and hot flag of each distinct entry. Large length gaps split buckets."""
    keys = entries["seed"].astype(np.int64) << 8 | entries["length"]
    order = np.argsort(keys << 23 | entries["node"] & 2**23 - 1)
    keys, nodes = keys[order], entries["node"][order]
    is_distinct = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))
    seeds = keys[is_distinct] >> 8
    lengths = keys[is_distinct] & 255
    nodes = nodes[is_distinct]
    run_starts = arrays.find_run_starts(seeds)
    run_sizes = np.diff(run_starts, append=len(seeds))
    is_hot = np.repeat(
        is_salted
        | (run_sizes > CROWD)
        | (lengths[run_starts + run_sizes - 1] == _CROWD_MARK),
        run_sizes,
    )
    run_starts = np.flatnonzero(
        np.append(True, (np.diff(seeds) > 0) | (np.diff(lengths) > max_length_gap))
    )
    return (
        seeds,
        np.minimum.reduceat(nodes, run_starts).repeat(
            np.diff(run_starts, append=len(seeds))
        ),
        nodes,
        is_hot,
    )


def _filter_by_sketch_distance(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep members whose sketch is close to another in their bucket. ``centre`` is the nearest one with a lower node ID."""

    def filter_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("bucket", "ascending"), ("node", "ascending")])
        bucket, node, slack = (
            block[name].to_numpy() for name in ("bucket", "node", "slack")
        )
        bucket_starts = bucket.searchsorted(bucket)
        row_idx = np.arange(len(node))
        nearest = row_idx | 2**62
        is_close = np.zeros(len(node), bool)
        for rows, neighbours, distances in find_close_pairs(
            arrays.to_bit_matrix(block["bits"]),
            slack,
            bucket_starts,
            row_idx - bucket_starts,
        ):
            np.minimum.at(nearest, rows, distances.astype(np.int64) << 32 | neighbours)
            is_close[rows] = is_close[neighbours] = True
        return pa.table(
            {"bucket": bucket, "node": node, "centre": node[nearest & 0xFFFFFFFF]}
        ).filter(is_close)

    # Repartition by node so that deduplication and the sketch join share a single shuffle.
    all_members = (
        members.selectExpr("bucket", "explode(array(node, bucket)) AS node")
        .repartition("node")
        .distinct()
    )
    with_sketches = all_members.join(
        with_hash_join_hint(lines.select("node", "bits", "slack")), "node"
    )
    return apply_in_blocks(
        with_sketches,
        ["bucket"],
        members.count(),
        filter_block,
        "bucket bigint, node bigint, centre bigint",
    )
