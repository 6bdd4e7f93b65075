"""Prune the longest posting lists of a sparse product without changing any score that is still computed.

A value removed from its list (a *cut* value) becomes an attribute of its column, and the matching left value becomes an
attribute of its row. Their term is added back to any cell that is found through another entry.
"""

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    max_by,
    struct,
)

from tastemate.kernels.scoring import ScoringSpec
from tastemate.operators.frames import union_frames
from tastemate.operators.products import Product
from tastemate.operators.ranking import top_per_group
from tastemate.operators.skew import salted_join
from tastemate.session import run_in_parallel
from tastemate.sources.scratch import materialize
from tastemate.sources.tables import create_literal_table

# Strengths that match to this many decimals differ only by floating-point summation order and count as one level.
_LEVEL_DECIMALS = 12


def drop_posting_lists(product: Product, keys: list[int]) -> Product:
    """Return the product without the posting lists of ``keys`` or the probes on them."""
    left = product.left
    right = product.right
    is_cut = col("key").isin(keys)
    cut_terms = product.terms.filter(is_cut)

    def build_left() -> DataFrame:
        return materialize(
            _attach_cut_values(
                _fill_probe_attributes(left.filter(~is_cut), cut_terms),
                cut_terms,
                "row",
                "left",
                keys,
            )
        )

    def build_right() -> DataFrame:
        retained = _attach_cut_values(
            right.filter(~is_cut), right.filter(is_cut), "col", "right", keys
        )
        return materialize(retained.withColumn("stand_in", lit(0)))

    return Product(
        *run_in_parallel(left.sparkSession, build_left, build_right),
        n_cut_lists=len(keys),
    )


def truncate_posting_lists(
    product: Product, keys: list[int], depth: int, scoring: ScoringSpec
) -> Product:
    """Return the product with the posting lists of ``keys`` truncated to their strongest entries.

    A few synthetic sentinel columns, with ``stand_in`` above 0, are added to the truncated lists. Every column that
    a row can no longer reach is equalled or outranked, on both strength and id, by a sentinel of the same kind.
    """
    spark = product.right.sparkSession
    right = product.right
    is_cut = col("key").isin(keys)
    ranking_cols = {"strength": expr(scoring.strength), "kind": expr(scoring.kind)}
    postings = materialize(right.filter(is_cut).withColumns(ranking_cols))
    level = F.round("strength", _LEVEL_DECIMALS)
    # Either the highest or the lowest strength can score best for a row, and ties are broken by lowest id.
    sort_orders = ([level.desc(), "col"], [level.asc(), "col"], ["col"])
    top_entries = (
        top_per_group(postings, ["key", "kind"], order, depth) for order in sort_orders
    )
    heads = materialize(
        union_frames(top_entries).dropDuplicates(["key", "col"]).select(*right.columns)
    )
    tails = materialize(postings.join(heads, ["key", "col"], "left_anti"))

    def build_right() -> DataFrame:
        retained = _attach_cut_values(
            right.filter(~is_cut).unionByName(heads), tails, "col", "right", keys
        )
        schema = right.withColumn("stand_in", lit(0)).schema
        sentinels = (
            [entry[name] for name in schema.names]
            for entry in _generate_sentinel_entries(tails, keys)
        )
        return materialize(
            union_frames(
                [
                    retained.withColumn("stand_in", lit(0)),
                    create_literal_table(spark, sentinels, schema),
                ]
            )
        )

    def build_left() -> DataFrame:
        return materialize(
            _attach_cut_values(
                product.left, product.left.filter(is_cut), "row", "left", keys
            )
        )

    return Product(
        *run_in_parallel(spark, build_left, build_right), n_cut_lists=len(keys)
    )


def build_cut_profiles(
    cut_entries: DataFrame, id_col: str, side: str, keys: list[int]
) -> DataFrame:
    """Pivot ``cut_entries`` to one row per ``id_col``, with its attribute columns and one value column per key."""
    attribute_aggs = [
        F.max(name).alias(name)
        for name in cut_entries.columns
        if name not in (id_col, "key", f"{side}_value")
    ]
    pivot_exprs = [
        f"max(if(key = {key}, {side}_value, NULL)) AS {side}_cut_{index}"
        for index, key in enumerate(keys)
    ]
    return cut_entries.groupBy(id_col).agg(*attribute_aggs, *map(expr, pivot_exprs))


def _attach_cut_values(
    entries: DataFrame, cut_entries: DataFrame, id_col: str, side: str, keys: list[int]
) -> DataFrame:
    """Left-join the cut values to ``entries`` on ``id_col``, as one column per key."""
    cut_values = build_cut_profiles(
        cut_entries.select(id_col, "key", f"{side}_value"), id_col, side, keys
    )
    return salted_join(entries, cut_values, id_col, "left")


def _fill_probe_attributes(entries: DataFrame, terms: DataFrame) -> DataFrame:
    """Fill in the row attribute columns, which are null for probes, from the row's ``terms``."""
    attribute_cols = [
        name for name in entries.columns if name not in ("row", "key", "left_value")
    ]
    if not attribute_cols:
        return entries
    row_attributes = terms.groupBy("row").agg(
        F.max(struct(*attribute_cols)).alias("own")
    )
    filled_cols = {name: coalesce(name, f"own.{name}") for name in attribute_cols}
    return materialize(
        salted_join(entries, row_attributes, "row", "left")
        .withColumns(filled_cols)
        .drop("own")
    )


def _compute_tail_bounds(tails: DataFrame) -> list[dict]:
    """Return two entries per key, kind and strength sort direction that together bound every entry in the tail.

    The first is the most extreme strength level with its lowest id. The second is the next level with the lowest id in
    the whole tail. Keeping them separate lets a row be resolved when its cutoff falls inside a large group of ties.
    """
    entry = struct(*tails.drop("strength", "kind").columns)
    both_directions = tails.withColumn("end", explode(lit([1, -1])))
    signed_strength = col("strength") * col("end")
    levels = both_directions.groupBy(
        "key", "kind", "end", F.round(signed_strength, _LEVEL_DECIMALS).alias("level")
    ).agg(
        max_by(entry, signed_strength).alias("entry"),
        F.min("col").alias("first_in_level"),
    )
    top_levels = top_per_group(levels, ["key", "kind", "end"], [desc("level")], 2)
    min_ids = tails.groupBy("key", "kind").agg(F.min("col").alias("first_in_tail"))
    return [
        level.entry.asDict()
        | {"col": level.first_in_level if level.place == 1 else level.first_in_tail}
        for level in top_levels.join(min_ids, ["key", "kind"]).collect()
    ]


def _generate_sentinel_entries(tails: DataFrame, keys: list[int]) -> Iterator[dict]:
    """Yield the entries of one sentinel column for each combination of tail bounds across one or more keys."""
    tail_bounds = _compute_tail_bounds(tails)
    options_per_key = [
        [None, *(entry for entry in tail_bounds if entry["key"] == key)] for key in keys
    ]
    for sentinel_id, combination in enumerate(itertools.product(*options_per_key)):
        members = [entry for entry in combination if entry]
        for entry in members:
            sentinel = members[0] | {
                "col": max(member["col"] for member in members),
                "stand_in": sentinel_id,
            }
            yield sentinel | {"key": entry["key"], "right_value": entry["right_value"]}
