"""Exact top-k search when several hot keys, such as popular movies, have posting lists that cover most columns.

Projected onto those keys, every column is a low-dimensional vector. Columns with similar direction and norm are
clustered into *cones*. A cone's angle, norm and min/max values give an upper bound on a row's score with any column in
it (based on Ram and Gray, 2012). The first pass searches each row's most promising cones and takes the ``k``-th score
as its pruning threshold (``bar``). The second pass searches every cone whose upper bound meets that threshold.

The long posting lists are dropped, and their terms are added back to every cell, whether it is found through a cone or
through any other key. The number of cones grows with the square root of the column count, and each row needs only a few.
"""

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from tastemate.functions.vectors import aggregate_elementwise, length
from tastemate.kernels.blocks import ProductRequest
from tastemate.kernels.cones import ConeBounds, normalize_vectors, find_nearest_axes
from tastemate.operators.frames import alias_columns, union_frames
from tastemate.operators.heads import build_cut_profiles, drop_posting_lists
from tastemate.operators.products import Product
from tastemate.operators.skew import salted_join
from tastemate.session import run_in_parallel, choose_task_count
from tastemate.sources.scratch import materialize, materialize_with_count

# Every entry carries one value per dropped posting list, so the number of keys is capped.
MAX_CONE_KEYS = 64

# There is one cone per axis and strength band. The cone bounds are broadcast and take at most 20 MB.
_MAX_AXES = 2_048
_STRENGTH_BANDS = 4

# The first pass scores this many columns per requested result.
_TRIAL_FACTOR = 4


def search_cones(
    product: Product, request: ProductRequest, keys: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Return the top-k results for most rows, and a materialized table of the rows where a full search is cheaper.

    A row is left unresolved if its best cones yield fewer than ``k`` positive scores or too many cones meet its threshold.
    """
    spark = product.left.sparkSession
    scoring = request.scoring
    is_cut = col("key").isin(keys)
    (members, cones), pruned, (row_profiles, n_rows) = run_in_parallel(
        spark,
        lambda: _cluster_into_cones(
            product.right.filter(is_cut), keys, scoring.strength
        ),
        lambda: drop_posting_lists(product, keys),
        lambda: materialize_with_count(
            build_cut_profiles(product.left.filter(is_cut), "row", "left", keys)
        ),
    )
    cone_key = col("cone") + product.unused_keys(int(cones.cone.max()) + 1)
    right = union_frames(
        [
            pruned.right,
            members.withColumns({"key": cone_key, "stand_in": lit(0)}).drop("cone"),
        ]
    )
    attribute_cols = product.left.drop("row", "key", "left_value").columns

    def with_cones(
        profiles: DataFrame, selector: Callable[[pa.Array], pa.Array], *extra_cols: str
    ) -> DataFrame:
        def select_cones(batch: pa.Array) -> pa.Array:
            return selector(batch)

        features = struct(
            _cut_vector_expr("left", keys).alias("vector"), *attribute_cols, *extra_cols
        )
        repartitioned = profiles.repartition(
            choose_task_count(spark, n_rows * len(cones.cone) / 100), "row"
        )
        return materialize(
            repartitioned.withColumn(
                "cones", arrow_udf(select_cones, "array<bigint>")(features)
            )
        )

    def build_cone_product(left: DataFrame, selections: DataFrame) -> Product:
        probes = selections.withColumn("cone", explode("cones")).withColumns(
            {"key": cone_key, "left_value": lit(0.0)}
        )
        return replace(
            pruned,
            left=union_frames([left, probes.drop("cone", "cones", "bar")]),
            right=right,
        )

    initial_cones = with_cones(
        row_profiles,
        partial(cones.most_promising, scoring.measure, _TRIAL_FACTOR * request.k),
    )
    first_pass = build_cone_product(pruned.left, initial_cones).compute(
        ProductRequest(scoring, ["row", "score", "place"], request.k)
    )
    kth_scores = first_pass.filter(f"place = {request.k} AND score > 0").groupBy("row")
    thresholds = (
        kth_scores.agg(*alias_columns(bar=F.min("score"), n=count("*")))
        .filter(f"n = {scoring.n_variants}")
        .drop("n")
    )

    candidate_cones = with_cones(
        row_profiles.join(thresholds, "row"),
        partial(cones.within_reach, scoring.measure),
        "bar",
    )
    unresolved_rows = materialize(
        row_profiles.select("row").join(
            candidate_cones.filter("size(cones) > 0"), "row", "left_anti"
        )
    )
    resolved_left = materialize(
        salted_join(pruned.left, unresolved_rows, "row", "left_anti")
    )
    return (
        build_cone_product(resolved_left, candidate_cones).compute(request),
        unresolved_rows,
    )


def _cut_vector_expr(side: str, keys: list[int]) -> Column:
    return expr(
        f"array({', '.join(f'zeroifnull({side}_cut_{index})' for index in range(len(keys)))})"
    )


def _cluster_into_cones(
    postings: DataFrame, keys: list[int], strength_sql: str
) -> tuple[DataFrame, ConeBounds]:
    """Return one row per matrix column with its cut values and assigned ``cone``, along with the cone bounds.

    The axes are the directions of a sample of columns. The sample affects how much is pruned, but not the results.
    """
    band_sql = f"least(ceil({_STRENGTH_BANDS} * sum(pow(if(right_value = 0, 0, {strength_sql}), 2))), {_STRENGTH_BANDS})"
    col_profiles = build_cut_profiles(postings, "col", "right", keys)
    banded = col_profiles.join(
        postings.groupBy("col").agg(expr(band_sql).alias("band")), "col"
    )
    banded, n_columns = materialize_with_count(
        banded.withColumn("vector", _cut_vector_expr("right", keys))
    )
    sample = (
        banded.orderBy(xxhash64("col"))
        .limit(min(2 * math.isqrt(n_columns), _MAX_AXES))
        .select("vector")
    )
    axes = normalize_vectors(np.array([row.vector for row in sample.collect()]))

    def assign_axes(vectors: pa.Array) -> pa.Array:
        return find_nearest_axes(vectors, axes)

    assigned = banded.withColumn(
        "nearest", arrow_udf(assign_axes, "axis bigint, cosine double")("vector")
    )
    assigned = materialize(
        assigned.withColumn(
            "cone", col("nearest.axis") * (_STRENGTH_BANDS + 1) + col("band")
        )
    )
    attribute_cols = postings.drop("col", "key", "right_value").columns
    bound_aggs = alias_columns(
        size=count("*"),
        axis=F.min("nearest.axis"),
        cosine=F.min("nearest.cosine"),
        length=F.max(length("vector")),
        low=aggregate_elementwise("min", "vector", len(keys)),
        high=aggregate_elementwise("max", "vector", len(keys)),
        mean=aggregate_elementwise("avg", "vector", len(keys)),
        **{name: F.min(name) for name in attribute_cols},
    )
    table = assigned.groupBy("cone").agg(*bound_aggs).toArrow()
    bounds = {name: np.array(values) for name, values in table.to_pydict().items()}
    attribute_mins = {name: bounds.pop(name) for name in attribute_cols}
    return assigned.select(*col_profiles.columns, "cone"), ConeBounds(
        **bounds | {"axis": axes[bounds["axis"]]}, described=attribute_mins
    )
