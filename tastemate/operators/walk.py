"""Exact top-k search for long-tailed popularity, where thousands of posting lists are long and none dominates.

Each posting list is split by sign and sorted by descending weight. A row only needs the lists that match its signs,
since no other entry can raise a score, and scans them in order (MaxScore; Turtle and Flood, 1995). Its current ``k``-th
best score is the pruning threshold (``bar``). The scan stops once the combined remainder of all lists is well below the
threshold, and only columns that could still reach it are fully scored. A row whose sign differs from most columns on
some key also scans the opposite-sign lists, which is cheaper than scoring every column that the same-sign lists alone
would overestimate.

Columns are hash-partitioned into shards of complete vectors, so each task scans and scores independently and emits at
most ``k`` cells per row. Shards are searched in rounds of increasing size. Each round starts from the thresholds of the
previous rounds, which rise with the number of users searched, so each shard costs less than the one before.
"""

import logging
import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tastemate.kernels.blocks import ProductRequest
from tastemate.kernels.scoring import ADDITIVE_MEASURES
from tastemate.kernels.walk import FOUND, search_tile
from tastemate.operators.frames import alias_columns, union_frames, total
from tastemate.operators.products import Product
from tastemate.operators.ranking import top_per_group
from tastemate.operators.skew import find_hot_keys, salted_join
from tastemate.operators.tiles import in_tiles, choose_row_block_count, owner_size_agg
from tastemate.session import run_in_parallel
from tastemate.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_CELL = ["row", "col", "score", "n_terms", "place"]

# Factor by which the number of searched shards grows each round.
_ROUND_GROWTH = 4

# Maximum multiplications of the full product covered by one tile, so that a failed task is quick to retry.
_TILE_WORK = 2_000_000_000

# Every row is replicated to every shard, which only pays off with this many multiplications per entry and shard.
_MIN_WORK_PER_ENTRY = 20


class WalkResult(NamedTuple):
    """The result of :func:`walk_lists`.

    Attributes:
        found: The top-k results for all rows except ``open_rows``.
        open_rows: A materialized table of the unresolved rows, whose top k might include a negative score.
        work: The number of entries scanned or read for full scoring.
    """

    found: DataFrame
    open_rows: DataFrame
    work: int


def is_walkable(product: Product, request: ProductRequest) -> bool:
    """Return whether the request ranks by a single additive similarity and the product is dense enough to shard."""
    scoring, workload = request.scoring, product.load
    is_supported = (
        scoring.measure in ADDITIVE_MEASURES
        and scoring.n_variants == 1
        and {*request.columns} <= {*_CELL, "variant"}
    )
    return (
        is_supported
        and workload.work
        >= _MIN_WORK_PER_ENTRY * workload.n_left * _get_shard_count(product)
    )


def walk_lists(product: Product, request: ProductRequest) -> WalkResult:
    """Find the top ``k`` cells per row of a product that has no probes."""
    spark = product.left.sparkSession
    workload = product.load
    n_shards = _get_shard_count(product)
    (rows, large_rows), (columns, large_columns) = run_in_parallel(
        spark,
        partial(_build_sparse_vectors, product.left, "row", "left"),
        partial(_build_sparse_vectors, product.right, "col", "right"),
    )
    search = partial(
        search_tile,
        request.scoring.score,
        ADDITIVE_MEASURES[request.scoring.measure],
        request.k,
    )
    shard = pmod(xxhash64("id"), lit(n_shards))
    top_k, entries_read, n_searched = None, 0, 0
    while n_searched < n_shards:
        n_round_shards = min(
            max(n_searched * (_ROUND_GROWTH - 1), 1), n_shards - n_searched
        )
        n_tasks = workload.work * n_round_shards / n_shards / _TILE_WORK
        n_blocks = choose_row_block_count(
            spark,
            n_round_shards,
            workload.n_left / _max_entries_per_side(product),
            n_tasks,
        )
        round_columns = columns.filter(
            shard.between(n_searched, n_searched + n_round_shards - 1)
        )
        tiles = in_tiles(
            _with_score_thresholds(rows, top_k, request.k),
            n_blocks,
            round_columns,
            n_round_shards,
            search,
            FOUND,
        )
        candidates, metrics = materialize_with_metrics(tiles, work=total("work"))
        top_k = _merge_top_k([top_k, candidates], request.k) if top_k else candidates
        entries_read = entries_read + metrics["work"]
        n_searched = n_searched + n_round_shards
    log.info(
        "Walking the lists read %d entries for a product of %d multiplications.",
        entries_read,
        workload.work,
    )

    # The few accounts too large for a single vector fall back to the standard product.
    fallback_inputs = [(large_rows, product.right)] if large_rows else []
    if large_columns:
        regular_rows = salted_join(
            product.left, rows.selectExpr("id AS row"), "row", "left_semi"
        )
        fallback_inputs.append((materialize(regular_rows), large_columns))
    if fallback_inputs:
        fallback_request = ProductRequest(
            request.scoring._replace(population=None), _CELL, request.k
        )
        top_k = _merge_top_k(
            [
                top_k,
                *(
                    Product(*sides).compute(fallback_request).filter("score > 0")
                    for sides in fallback_inputs
                ),
            ],
            request.k,
        )
    unresolved_rows = materialize(_find_rows_needing_negatives(product, request, top_k))
    return WalkResult(
        top_k.join(unresolved_rows, "row", "left_anti").withColumn(
            "variant", expr("0L")
        ),
        unresolved_rows,
        entries_read,
    )


def _max_entries_per_side(product: Product) -> float:
    return product.load.limits.block_entries / 2


def _get_shard_count(product: Product) -> int:
    return max(
        math.ceil(
            (product.load.n_right + product.load.n_unwanted)
            / _max_entries_per_side(product)
        ),
        1,
    )


def _build_sparse_vectors(
    entries: DataFrame, owner: str, side: str
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize ``id, size, keys, values`` for each non-hot ``owner``, and separately any entries of hot ones."""
    hot_keys = find_hot_keys(entries, owner)
    sorted_entries = sort_array(
        collect_list(struct("key", col(f"{side}_value").alias("value")))
    )
    grouped = (entries.filter(~hot_keys.matches) if hot_keys else entries).groupBy(
        owner
    )
    vectors = grouped.agg(
        *alias_columns(size=owner_size_agg(entries, side), listed=sorted_entries)
    )
    vectors = vectors.selectExpr(
        f"bigint({owner}) AS id", "size", "listed.key AS keys", "listed.value AS values"
    )
    return materialize(vectors), (
        materialize(entries.filter(hot_keys.matches)) if hot_keys else None
    )


def _with_score_thresholds(
    rows: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    if not top_k:
        return rows.withColumn("bar", lit(0.0))
    thresholds = top_k.filter(col("place") == k).selectExpr("row AS id", "score AS bar")
    return rows.join(thresholds, "id", "left").fillna(0.0, "bar")


def _merge_top_k(parts: list[DataFrame], k: int) -> DataFrame:
    cells = union_frames(part.select(*_CELL).drop("place") for part in parts)
    top_k = top_per_group(cells, ["row"], [desc("score"), "col"], k)
    return materialize(top_k.withColumn("place", col("place").cast("bigint")))


def _find_rows_needing_negatives(
    product: Product, request: ProductRequest, top_k: DataFrame
) -> DataFrame:
    """Return rows with fewer than ``k`` results whose posting lists could cover nearly all ranked columns."""
    terms = salted_join(
        product.left,
        top_k.filter(col("place") == request.k).select("row"),
        "row",
        "left_anti",
    )
    keys_by_row = salted_join(
        materialize(terms.select("row", "key")), product.load.keys, "key"
    ).groupBy("row")
    is_unresolved = col("reach") > (request.scoring.population or 0) - request.k
    return (
        keys_by_row.agg(F.sum("n_right").alias("reach"))
        .filter(is_unresolved)
        .select("row")
    )
