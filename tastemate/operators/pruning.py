"""Exact sparse product queries that avoid a full cross product on hot keys.

A movie rated by everyone, or many identical accounts, would generate nearly all user pairs. In such cases a pruned
product is searched first, and its result shows whether each row is exact. The few unresolved rows are retried with
less pruning, falling back to the full product. When popularity is long-tailed and no small set of keys dominates
the work, each row scans its posting lists only as far as needed to determine its top k.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from tastemate.kernels.blocks import ProductRequest
from tastemate.operators.classes import (
    MAX_CLASS_KEYS,
    probe_by_classes,
    tally_by_classes,
)
from tastemate.operators.cones import MAX_CONE_KEYS, search_cones
from tastemate.operators.frames import union_frames
from tastemate.operators.heads import truncate_posting_lists, drop_posting_lists
from tastemate.operators.products import Product
from tastemate.operators.ranking import top_per_group
from tastemate.operators.skew import find_hot_keys, salted_join
from tastemate.operators.walk import is_walkable, walk_lists
from tastemate.session import run_in_parallel
from tastemate.sources.scratch import materialize, materialize_with_count

SearchFn = Callable[[Product, ProductRequest], DataFrame]

# Truncated posting list lengths to try, as multiples of k, and the maximum length one task may assemble.
_HEAD_FACTORS = (3, 100)
_MAX_HEAD = 100_000

# Prune a posting list only if it is at least this many times longer than the part searched first.
_MIN_SAVING = 4

# Pruning repeats the work for the other keys, so hot keys must account for at least this fraction of the work.
_DOMINANT_SHARE = 0.75

# Average posting list length above which pruning is tried: a base length plus an increment per requested rank.
_CROWD = 1_000
_CROWD_PER_PLACE = 4


def answer(product: Product, request: ProductRequest) -> DataFrame:
    """Return the result of ``product.compute(request)``, pruning where that saves work."""
    if request.tally:
        return _search_with_pair_stats(product, request)
    if request.k is None:
        return (
            _probe_all(product, request)
            if request.probing
            else product.compute(request)
        )
    if request.k > _MAX_HEAD:
        return product.compute(request)
    return (
        _probe_top_k(product, request)
        if request.probing
        else _search_top_k(product, request)
    )


def find_dominant_keys(product: Product, n_keys: int, min_length: int) -> list[int]:
    """Return up to ``n_keys`` keys that each have at least ``min_length`` entries and together dominate the work."""
    min_work = max(
        _DOMINANT_SHARE * product.load.work, product.load.limits.pruning_products
    )
    if n_keys * product.load.heaviest < min_work:
        return []
    long_lists = product.load.keys.filter(col("n_right") >= min_length)
    top_keys = long_lists.orderBy(desc("work"), "key").limit(n_keys).collect()
    other_work = product.load.work - sum(row.work for row in top_keys)
    dominant_keys = [
        row for row in top_keys if row.work > other_work / max(n_keys - 1, 2)
    ]
    return (
        [row.key for row in dominant_keys]
        if sum(row.work for row in dominant_keys) >= min_work
        else []
    )


def _exceeds_pruning_threshold(product: Product, k: int) -> bool:
    load = product.load
    return load.work > max(
        load.limits.pruning_products, (_CROWD + _CROWD_PER_PLACE * k) * load.n_left
    )


def _search_top_k(product: Product, request: ProductRequest) -> DataFrame:
    """Find each row's top ``k``. Among identical columns, only the lowest ``k + 1`` ids (one for self) can rank."""
    if not _exceeds_pruning_threshold(product, request.k):
        return _search_pruning_hot_lists(product, request)
    duplicates, n_duplicates = materialize_with_count(
        _find_excess_duplicates(product.right, request.k + 1)
    )
    if not n_duplicates:
        return _search_pruning_hot_lists(product, request)
    pruned = Product(
        product.left,
        materialize(salted_join(product.right, duplicates, "col", "left_anti")),
    )
    # Dropping duplicates makes negative scores rank too high, so any row that contains one must be retried.
    population = (
        request.scoring.population and request.scoring.population - n_duplicates
    )
    pruned_request = _with_columns(request, "row", "score")._replace(
        scoring=request.scoring._replace(population=population)
    )
    return _retry_uncertain_rows(
        product,
        request,
        _search_pruning_hot_lists(pruned, pruned_request),
        "score < 0",
        _search_pruning_hot_lists,
    )


def _find_excess_duplicates(right: DataFrame, max_copies: int) -> DataFrame:
    """Return duplicate columns beyond the ``max_copies`` lowest ids. Hot columns are skipped as too long to compare."""
    hot = find_hot_keys(right, "col")
    entry = struct(*right.drop("col").columns)
    columns = (right.filter(~hot.matches) if hot else right).groupBy("col")
    columns = materialize(columns.agg(sort_array(collect_list(entry)).alias("content")))
    return columns.select("col").join(
        top_per_group(columns, ["content"], ["col"], max_copies), "col", "left_anti"
    )


def _find_prunable_keys(product: Product, request: ProductRequest) -> list[int]:
    """Return the keys whose posting lists are long and expensive enough to prune."""
    min_length = _MIN_SAVING * _HEAD_FACTORS[0] * request.k
    keys = find_dominant_keys(product, request.scoring.max_cut_lists, min_length)
    return keys or (
        find_dominant_keys(product, MAX_CONE_KEYS, min_length)
        if request.scoring.measure
        else []
    )


def _search_pruning_hot_lists(product: Product, request: ProductRequest) -> DataFrame:
    """Truncate a single hot list, whose best columns are at its ends. For several, search in each row's direction."""
    keys = _find_prunable_keys(product, request) if request.scoring.measure else []
    if len(keys) < 2:
        return _search_truncated_lists(product, request, _HEAD_FACTORS)
    results, unresolved_rows = search_cones(product, request, keys)
    return _retry_unresolved_rows(
        product, request, results, unresolved_rows, _search_all_lists
    )


def _search_all_lists(product: Product, request: ProductRequest) -> DataFrame:
    """Search without truncation. If the lists are still long, each row scans only their highest-weight entries."""
    if not (
        _exceeds_pruning_threshold(product, request.k) and is_walkable(product, request)
    ):
        return product.compute(request)
    scan_result = walk_lists(product, request)
    return _retry_unresolved_rows(
        product, request, scan_result.found, scan_result.open_rows, Product.compute
    )


def _search_truncated_lists(
    product: Product, request: ProductRequest, factors: Sequence[int]
) -> DataFrame:
    """Search truncated lists. If no ``stand_in`` placeholder ranks in a row's top ``k``, no omitted column could."""
    depth = factors[0] * request.k if factors else _MAX_HEAD
    keys = (
        find_dominant_keys(product, request.scoring.max_cut_lists, _MIN_SAVING * depth)
        if depth < _MAX_HEAD
        else []
    )
    if not keys:
        return _search_all_lists(product, request)
    truncated = truncate_posting_lists(product, keys, depth, request.scoring)
    results = truncated.compute(_with_columns(request, "row", "stand_in"))
    return _retry_uncertain_rows(
        product,
        request,
        results,
        "stand_in > 0",
        partial(_search_truncated_lists, factors=factors[1:]),
    )


def _with_columns(request: ProductRequest, *names: str) -> ProductRequest:
    return request._replace(columns=sorted({*request.columns, *names}))


def _retry_uncertain_rows(
    product: Product,
    request: ProductRequest,
    results: DataFrame,
    retry_condition: str,
    retry_fn: SearchFn,
) -> DataFrame:
    """Return ``results``, using ``retry_fn`` to recompute rows where any cell matches the SQL ``retry_condition``."""
    results = materialize(results)
    unresolved_rows = materialize(
        results.filter(retry_condition).select("row").distinct()
    )
    return _retry_unresolved_rows(
        product,
        request,
        results.join(unresolved_rows, "row", "left_anti"),
        unresolved_rows,
        retry_fn,
    )


def _retry_unresolved_rows(
    product: Product,
    request: ProductRequest,
    results: DataFrame,
    unresolved_rows: DataFrame,
    retry_fn: SearchFn,
) -> DataFrame:
    results = results.select(*request.columns)
    if unresolved_rows.isEmpty():
        return results
    retry_product = Product(
        materialize(salted_join(product.left, unresolved_rows, "row", "left_semi")),
        product.right,
    )
    return results.unionByName(retry_fn(retry_product, request))


def _probe_top_k(product: Product, request: ProductRequest) -> DataFrame:
    """Look up each probe's key in its row's top ``k`` columns. With long lists, only probed rows are searched."""
    if not (
        _exceeds_pruning_threshold(product, request.k)
        or _find_prunable_keys(product, request)
    ):
        return product.compute(request)
    top_k_request = ProductRequest(
        request.scoring,
        ["row", "col", "variant", "score", "place"],
        request.k,
        probed=request.probed,
    )
    probed_product = Product(
        materialize(_get_probed_row_terms(product, product.probes)), product.right
    )
    top_k = materialize(_search_top_k(probed_product, top_k_request))
    return (
        salted_join(product.probes, top_k, "row")
        .join(product.right, ["key", "col"])
        .select(*request.columns)
    )


def _get_probed_row_terms(product: Product, probes: DataFrame) -> DataFrame:
    return salted_join(
        product.terms, probes.select("row").distinct(), "row", "left_semi"
    )


def _find_class_keys(product: Product, request: ProductRequest) -> list[int]:
    """Return the hot keys that are cheaper to aggregate by class. Only applies to a single-variant similarity."""
    is_supported = request.scoring.measure and request.scoring.n_variants == 1
    keys = (
        find_dominant_keys(product, request.scoring.max_cut_lists, min_length=1)
        if is_supported
        else []
    )
    return keys or (
        find_dominant_keys(product, MAX_CLASS_KEYS, _CROWD) if is_supported else []
    )


def _search_with_pair_stats(product: Product, request: ProductRequest) -> DataFrame:
    """Compute pair statistics and other results in one pass, unless hot keys make separate pruning cheaper."""
    keys = _find_class_keys(product, request)
    if not keys:
        return product.compute(request)
    steps = (
        [partial(answer, product, request._replace(tally=False))]
        if request.columns
        else []
    )
    stats_product = Product(
        product.terms, product.right.select("key", "col", "right_value")
    )
    return union_frames(
        run_in_parallel(
            product.left.sparkSession,
            *steps,
            partial(tally_by_classes, stats_product, keys),
        )
    )


def _probe_all(product: Product, request: ProductRequest) -> DataFrame:
    """Evaluate all probes. Only a row that both contains and probes a hot key is scored against its whole list."""
    class_keys = _find_class_keys(product, request) if request.combine else []
    keys = class_keys or find_dominant_keys(
        product, request.scoring.max_cut_lists, min_length=1
    )
    if not keys:
        return product.compute(request)
    right = product.right
    is_hot = col("key").isin(keys)
    hot_terms = product.terms.filter(is_hot)
    hot_probes = product.probes.filter(is_hot)

    def probe_regular_keys() -> DataFrame:
        return drop_posting_lists(product, keys).compute(request)

    def probe_rows_with_hot_terms() -> DataFrame:
        probes = hot_probes.join(hot_terms, "row", "left_semi")
        hot_product = Product(
            materialize(_get_probed_row_terms(product, probes).unionByName(probes)),
            right,
        )
        use_classes = (
            class_keys
            and hot_product.load.work > hot_product.load.limits.pruning_products
        )
        return (
            probe_by_classes(hot_product, request, keys)
            if use_classes
            else hot_product.compute(request)
        )

    def probe_rows_without_hot_terms() -> DataFrame:
        probes = materialize(hot_probes.join(hot_terms, "row", "left_anti"))
        score_request = ProductRequest(
            request.scoring, ["row", "col", "variant", "score"], probed=request.probed
        )
        scored_pairs = materialize(
            Product(materialize(_get_probed_row_terms(product, probes)), right).compute(
                score_request
            )
        )
        return (
            salted_join(scored_pairs, probes, "row")
            .join(right, ["key", "col"])
            .select(*request.columns)
        )

    return union_frames(
        run_in_parallel(
            right.sparkSession,
            probe_regular_keys,
            probe_rows_with_hot_terms,
            probe_rows_without_hot_terms,
        )
    )
