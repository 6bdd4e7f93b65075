"""Compute connected components from hash buckets without materializing all pairs in a bucket or missing a link.

Every member of a bucket is first compared with a single *centre* node. The resulting star graph has fewer edges than
the bucket has members, and it connects the whole bucket when the members are duplicates of one another.

A member that does not match its centre may still match another member. Buckets that still span several components are
therefore searched again using their *probe nodes*: the members outside the bucket's largest component. That search
runs in tiles of bounded size. Small bit sketches first filter out most members of a tile; the rest are compared in
full, and a task emits only the edges that merge two components. The resulting components are the same as if every
pair in every bucket had been verified.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, struct, xxhash64

from tastemate.llm.arrays import (
    to_bit_matrix,
    coalesce_parts,
    concat_ranges,
    find_run_starts,
    chunk_by_size,
)
from tastemate.operators.components import find_component_roots
from tastemate.operators.frames import alias_columns
from tastemate.operators.skew import find_hot_keys_from_counts, salted_join
from tastemate.session import get_shuffle_partitions
from tastemate.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
    replace_materialized,
)

Matches = Screen = Callable[[np.ndarray, np.ndarray], np.ndarray]
ClosePairs = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]

# Number of members on each side of a tile. Every part of a bucket is replicated to many tiles, so a bucket that would
# have more than _PARTS parts uses larger tiles, up to a limit.
TILE_MEMBERS = 128
_PARTS, _MAX_TILE_GROWTH = 32, 16

_BLOCK_ROWS = 400_000
_PAIRS_PER_BATCH = 65_536

# At or above this many pairs, rows with the same candidates are compared as a dense matrix instead of a list of pairs.
_MATRIX_PAIRS = 1024


def connect_buckets(
    members: DataFrame,
    items: DataFrame,
    match_fn: Matches,
    tile_members: int,
    batch_size: int = 16,
    prefilter: Screen | None = None,
) -> DataFrame:
    """Return a materialized ``node, component`` table for all ``items``, connecting matching members of each bucket.

    Args:
        members: Materialized table of ``bucket, node, centre``. Node ids are non-negative integers.
        items: Materialized table of ``node, content, bits, slack`` with one row per node in ``members``. Two items are
            never linked if the Hamming distance between their ``bits`` exceeds the sum of their ``slack``.
        match_fn: Takes two arrays of contents and returns a boolean mask of the pairs that match.
        tile_members: Tile size, which bounds the work per task. It does not affect the result.
        batch_size: Approximate number of members of small tiles, and of pairs, to verify together.
        prefilter: Takes contents and two rows of indices into them, and cheaply flags the pairs that may match.
    """
    with scratch_scope(members.sparkSession) as retain:
        labels = items.selectExpr("node", "node AS component")
        labels = materialize(
            _merge_components(labels, _verify_star_edges(members, items, match_fn))
        )
        # Search one part of each large bucket first. If the centre was a poor choice, this connects most of the bucket
        # and leaves few probe nodes to compare with all of its parts.
        for last_part_sql in ("0L", "n_parts - 1"):
            labelled = materialize(
                members.select("bucket", "node").join(labels, "node")
            )
            buckets, metrics = materialize_with_metrics(
                _find_multi_component_buckets(labelled, tile_members),
                entries=F.sum("n_entries"),
                parts=F.max("n_parts"),
            )
            if not metrics["entries"]:
                break
            hot_keys = find_hot_keys_from_counts(buckets, "bucket", "size")
            members = replace_materialized(
                labelled, salted_join(labelled, buckets, "bucket", hot=hot_keys)
            )
            tiles = _build_tiles(
                members.join(items.select("node", "bits", "slack"), "node"),
                last_part_sql,
            )
            links = _find_links_in_tiles(
                tiles, metrics["entries"], items, match_fn, batch_size, prefilter
            )
            labels = replace_materialized(labels, _merge_components(labels, links))
            if metrics["parts"] == 1:
                break
            members = members.filter("n_parts > 1")
        return retain(labels)


def apply_in_blocks(
    df: DataFrame, keys: list[str], n_rows: int, func: Callable, schema: str
) -> DataFrame:
    """Apply an Arrow function to bounded-size hash partitions, one per task, each holding many complete key groups."""
    n_blocks = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(n_rows / _BLOCK_ROWS)
    )
    blocks = df.withColumn("block", pmod(xxhash64(*keys), lit(n_blocks)).cast("int"))
    return (
        blocks.repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(func, schema)
    )


def find_close_pairs(
    bits: np.ndarray, slack: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> ClosePairs:
    """Yield batches of ``row, candidate, distance`` for pairs whose Hamming distance is within their combined slack.

    Row ``i`` is compared with the ``counts[i]`` rows starting at ``offsets[i]``.
    """
    starts = find_run_starts(np.where(counts > 0, offsets, -1))
    counts = counts.copy()
    is_large = np.add.reduceat(counts, starts) >= _MATRIX_PAIRS
    for start, stop in zip(
        starts[is_large], np.append(starts, len(counts))[1:][is_large]
    ):
        yield from _find_close_pairs_dense(
            bits, slack, np.arange(start, stop), offsets[start], counts
        )
        counts[start:stop] = 0
    for start, stop in chunk_by_size(counts, _PAIRS_PER_BATCH):
        rows = np.repeat(np.arange(start, stop), counts[start:stop])
        candidates = concat_ranges(offsets[start:stop], counts[start:stop])
        popcounts = np.bitwise_count(
            bits.take(rows, axis=0) ^ bits.take(candidates, axis=0)
        )
        distances = popcounts.astype(np.float32) @ np.ones(bits.shape[1], np.float32)
        is_close = distances <= slack[rows] + slack[candidates]
        yield rows[is_close], candidates[is_close], distances[is_close]


def _find_close_pairs_dense(
    bits: np.ndarray,
    slack: np.ndarray,
    run: np.ndarray,
    offset: int,
    counts: np.ndarray,
) -> ClosePairs:
    """Dense-matrix version of :func:`find_close_pairs` for a run of rows whose candidates all start at ``offset``."""
    words = bits[offset : offset + counts[run].max()].T.copy()
    for rows in np.array_split(
        run, min(len(run), 1 + len(run) * words.shape[1] // _PAIRS_PER_BATCH)
    ):
        width = counts[rows].max()
        distances = np.zeros((len(rows), width), np.min_scalar_type(64 * len(words)))
        for row_words, candidate_words in zip(bits[rows].T, words):
            distances += np.bitwise_count(row_words[:, None] ^ candidate_words[:width])
        close_idx = np.flatnonzero(
            distances <= slack[rows, None] + slack[offset : offset + width]
        )
        close_idx = close_idx[close_idx % width < counts[rows[close_idx // width]]]
        yield rows[close_idx // width], offset + close_idx % width, distances.ravel()[
            close_idx
        ].astype(np.float32)


def _verify_star_edges(
    members: DataFrame, items: DataFrame, match_fn: Matches
) -> DataFrame:
    """Return the distinct edges where member ``a`` matches centre ``b``. A centre's degree is unbounded."""

    def verify_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            match_fn(*(side.to_numpy(zero_copy_only=False) for side in (left, right)))
        )

    edges = materialize(
        members.filter("node != centre")
        .selectExpr("node AS a", "centre AS b")
        .distinct()
    )
    contents = items.select("node", "content")
    hot_keys = find_hot_keys_from_counts(edges.groupBy("b").count(), "b", "count")
    edges = edges.join(contents.toDF("a", "content_a"), "a")
    edges = salted_join(
        edges, contents.toDF("b", "content_b"), "b", hot=hot_keys, salt_by=["a"]
    )
    return edges.filter(arrow_udf(verify_pairs, "boolean")("content_a", "content_b"))


def _merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``labels`` with components ``a`` and ``b`` of each link merged."""
    with_roots = salted_join(
        labels,
        find_component_roots(links).toDF("component", "root"),
        "component",
        "left",
    )
    return with_roots.selectExpr("node", "coalesce(root, component) AS component")


def _find_multi_component_buckets(labelled: DataFrame, tile_members: int) -> DataFrame:
    """Return buckets spanning several components, with the largest (``main``) and the number of parts to split into."""
    counts = labelled.groupBy("bucket", "component").count()
    buckets = counts.groupBy("bucket").agg(
        *alias_columns(size=F.sum("count"), largest=F.max(struct("count", "component")))
    )
    tile_size_sql = f"least(greatest(size / {_PARTS}, {tile_members}), {_MAX_TILE_GROWTH * tile_members})"
    buckets = buckets.filter("size > largest.count").selectExpr(
        "bucket",
        "size",
        "largest.component AS main",
        f"ceil(size / {tile_size_sql}) AS n_parts",
        f"ceil((size - largest.count) / {tile_size_sql}) AS n_seeker_parts",
    )
    return buckets.withColumn("n_entries", expr("2 * size * n_seeker_parts"))


def _build_tiles(members: DataFrame, last_part_sql: str) -> DataFrame:
    """Pair each part of a bucket's probe nodes with each part of the whole bucket, up to ``last_part_sql``.

    ``seeks`` is true on the probe side of a tile and false on the build side. A probe node is compared only with nodes
    that have a lower ``turn``, so each pair of probe nodes is compared once.
    """
    build_part = "pmod(xxhash64(node), n_parts)"
    probe_part = "pmod(xxhash64(node), n_seeker_parts)"
    build_side = f"transform(sequence(0L, n_seeker_parts - 1), p -> (xxhash64(bucket, p, {build_part}), false))"
    probe_side = f"transform(sequence(0L, {last_part_sql}), q -> (xxhash64(bucket, {probe_part}, q), true))"
    entries = f"concat(if({build_part} <= {last_part_sql}, {build_side}, array()), if(component != main, {probe_side}, array()))"
    order_key = "if(component = main, -1, node) AS turn"
    return members.selectExpr(
        "node",
        "component",
        order_key,
        "bits",
        "slack",
        f"inline({entries}) AS (tile, seeks)",
    )


def _find_links_in_tiles(
    tiles: DataFrame,
    n_entries: int,
    items: DataFrame,
    match_fn: Matches,
    batch_size: int,
    prefilter: Screen | None,
) -> DataFrame:
    """Return links ``a, b`` between components. Contents are joined only for members that pass the sketch filter."""

    def filter_by_sketch(block: pa.Table) -> pa.Table:
        block, is_candidate = _sort_tile_entries(block), np.zeros(len(block), bool)
        for probe_idx, build_idx, _ in _find_cross_component_pairs(block):
            is_candidate[probe_idx] = is_candidate[build_idx] = True
        return block.filter(is_candidate).drop_columns("block")

    def find_spanning_links(group: pa.Table) -> pa.Table:
        group, links = _sort_tile_entries(group), []
        content = group["content"].to_numpy()
        component = group["component"].to_numpy().copy()
        pair_chunks = (
            np.column_stack(pairs).astype(np.int64)
            for pairs in _find_cross_component_pairs(group)
        )
        for chunk in coalesce_parts(
            pair_chunks, _PAIRS_PER_BATCH if prefilter else 1, np.concatenate
        ):
            pending = chunk[chunk[:, 2].argsort(), :2].T
            high_match_rate = True
            is_prefiltered = prefilter is None
            while (pending := pending[:, np.not_equal(*component[pending])]).size:
                # At a high match rate, verify one pair per component at a time: that usually makes the rest redundant.
                max_label = component[pending].max(axis=0)
                next_idx = (
                    np.sort(np.unique(max_label, return_index=True)[1])
                    if high_match_rate
                    else np.arange(len(max_label))
                )
                batch = pending[:, next_idx[:batch_size]]
                pending = np.delete(pending, next_idx[:batch_size], axis=1)
                is_match = (
                    np.ones(batch.shape[1], bool)
                    if is_prefiltered
                    else prefilter(content, batch)
                )
                is_match[np.flatnonzero(is_match)] = match_fn(
                    *content[batch[:, is_match]]
                )
                high_match_rate = is_match.mean() > 1 / 4
                for a, b in batch.T[is_match].tolist():
                    if component[a] != component[b]:
                        links.append((component[a], component[b]))
                        component[component == component[a]] = component[b]
                if not (high_match_rate or is_prefiltered):
                    pending = pending[:, np.not_equal(*component[pending])]
                    pending = pending[:, prefilter(content, pending)]
                    is_prefiltered = True
        return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])

    candidates, n_candidates = materialize_with_count(
        apply_in_blocks(
            tiles, ["tile"], n_entries, filter_by_sketch, tiles.schema.toDDL()
        )
    )
    with_content = salted_join(
        candidates, items.select("node", "content"), "node", salt_by=["tile"]
    )
    groups = with_content.withColumn(
        "lot", pmod("tile", lit(n_candidates // batch_size + 1))
    ).groupBy("lot")
    return groups.applyInArrow(find_spanning_links, "a bigint, b bigint")


def _sort_tile_entries(entries: pa.Table) -> pa.Table:
    return entries.sort_by([("seeks", "ascending"), ("tile", "ascending")])


def _find_cross_component_pairs(entries: pa.Table) -> ClosePairs:
    """Run :func:`find_close_pairs` between the two sides of each tile, keeping pairs from different components."""
    tile, is_probe, order_key, component = (
        entries[name].to_numpy() for name in ("tile", "seeks", "turn", "component")
    )
    starts, ends = (
        tile[~is_probe].searchsorted(tile, side) for side in ("left", "right")
    )
    bits = to_bit_matrix(entries["bits"])
    slack = entries["slack"].to_numpy()
    for probe_idx, build_idx, distances in find_close_pairs(
        bits, slack, starts, np.where(is_probe, ends - starts, 0)
    ):
        is_candidate = (component[probe_idx] != component[build_idx]) & (
            order_key[probe_idx] > order_key[build_idx]
        )
        yield probe_idx[is_candidate], build_idx[is_candidate], distances[is_candidate]
