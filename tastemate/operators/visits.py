"""Compute similarities by replicating user vectors to movie blocks, instead of posting lists to user blocks.

In :mod:`tastemate.operators.products`, a rating outside the user's cluster makes a block fetch a whole posting list for
one row. When users have fewer ratings than movies have raters, replicating the user vectors shuffles far less. Each
movie is assigned to one block, together with movies that share its audience, and a user's full vector is replicated to
the blocks of their movies (each replica is a *visit*). Two users with a common movie are therefore co-located at least
once, and any block that contains both computes their exact similarity.

A user's top-k neighbours are ranked in their *main* block, the one with most of their movies. Most of their cells pair
them with users of the same main block and are never shuffled. Only cells with users of other main blocks are shuffled.

The vectors of *large* users, such as shared accounts, are not replicated. Their entries are attached by key to the
other users' entries (as ``riders``), and are only sent to the blocks in which the two users are compared.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    mode,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from tastemate.functions.vectors import id_bytes, packed_ids
from tastemate.kernels.blocks import Batches, ProductRequest, padded
from tastemate.kernels.scoring import Score
from tastemate.kernels.visits import (
    PAYLOAD_FIELDS,
    INTEGER_COLUMNS,
    BlockVectors,
    all_votes,
    findings,
    first_places,
    partner_scores,
    with_bars,
    with_luggage,
)
from tastemate.operators.flocks import refine_key_clusters
from tastemate.operators.frames import alias_columns, union_frames, total
from tastemate.operators.skew import (
    HotKeys,
    find_hot_keys_from_counts,
    salted_join,
    with_key_totals,
)
from tastemate.operators.workload import Workload
from tastemate.session import core_count, choose_task_count
from tastemate.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

# Maximum number of large users, and the maximum fraction of all entries they may account for.
_MAX_LARGE, _LARGE_SHARE = 32, 0.25

# A vector's values are indexed with 16-bit integers.
_LONGEST_VECTOR = 2**15 - 1

# Target sizes of blocks and movie groups as fractions of ``Limits.block_entries``, leaving headroom for hash skew.
_BLOCK_FILL, _GROUP_FILL = 1 / 3, 1 / 8

# One posting list entry has about the same shuffle size as the packed cells of this many multiplications.
_WORK_PER_ENTRY = 8


@dataclass(frozen=True)
class Visits:
    """Execution plan that multiplies a matrix by its transpose using vector replication.

    Attributes:
        vectors: A materialized table with the packed entries and target ``blocks`` of each non-large user.
        large: The large users, as values of ``col``.
        left_columns: The columns of the product's left side.
        sets_bars: Whether a first pass within each main block can fill the top k, giving score thresholds that avoid
            shuffling lower-scoring cells.
    """

    vectors: DataFrame
    large: HotKeys
    left_columns: list[str]
    n_tasks: int
    sets_bars: bool

    @classmethod
    def plan(
        cls,
        left: DataFrame,
        right: DataFrame,
        workload: Workload,
        request: ProductRequest | None,
    ) -> "Visits | None":
        """Plan a product. Return None if it is small, shuffling posting lists is cheaper, or a block would overflow.

        ``right`` flags the left terms with ``is_left``. Without a request, the plan is for :meth:`between`.
        """
        spark = left.sparkSession
        block_capacity = workload.limits.block_entries
        if (
            workload.n_right <= workload.row_limit
            or workload.heaviest >= workload.work / core_count(spark)
        ):
            return None
        max_length = _get_max_vector_length(workload, request)
        if not max_length:
            return None
        probes = left.where("left_value IS NULL").drop(
            *(name for name in left.columns if name.startswith("left_"))
        )
        entries = union_frames([right, probes.withColumnRenamed("row", "col")])
        with scratch_scope(spark) as retain:
            is_large = col("size") > max_length
            sizes, metrics = materialize_with_metrics(
                entries.groupBy("col").agg(
                    *alias_columns(size=count("*"), n_keys=count("right_value"))
                ),
                is_large,
                large=count_if(is_large),
                riding=total(when(is_large, col("n_keys"))),
                copies=total(when(~is_large, expr("double(size) * n_keys"))),
            )
            if (
                metrics["large"] > _MAX_LARGE
                or metrics["riding"] > _LARGE_SHARE * workload.n_right
                or metrics["copies"] > workload.work
            ):
                return None
            large = find_hot_keys_from_counts(sizes, "col", "size", max_length)
            n_candidates = (
                min(request.k * workload.n_left, workload.work)
                if request and request.k
                else 0
            )
            n_blocks = max(
                workload.block_count(),
                math.ceil(
                    max(metrics["copies"] / _BLOCK_FILL, n_candidates) / block_capacity
                ),
            )
            user_keys = right.where(~_is_in_users(large, "col")).selectExpr(
                "col AS row", "key"
            )
            key_clusters = refine_key_clusters(user_keys, workload.homes(user_keys))
            key_blocks = _assign_key_blocks(
                key_clusters,
                metrics["copies"] / workload.n_right / (_GROUP_FILL * block_capacity),
                n_blocks,
            )
            entries, route_probes = (
                entries.where(~_is_in_users(large, "col")),
                request is not None and request.k is None,
            )
            routes = _route_entries(entries, right, key_blocks, large, workload)
            vectors = materialize(
                _packed(
                    entries,
                    routes,
                    choose_task_count(spark, workload.work / 10),
                    route_probes,
                )
            )
            block_sizes = (
                vectors.selectExpr("explode(blocks) AS block", "size")
                .groupBy("block")
                .agg(F.sum("size"))
            )
            if (
                not block_sizes.toDF("block", "size")
                .where(col("size") > block_capacity)
                .isEmpty()
            ):
                return None
            n_tasks = min(n_blocks, choose_task_count(spark, workload.work))
            return cls(
                retain(vectors).drop("size"),
                large,
                left.columns,
                n_tasks,
                n_candidates < workload.work,
            )

    def is_large(self, column: str) -> Column:
        return _is_in_users(self.large, column)

    def answer(self, request: ProductRequest) -> DataFrame:
        """Execute the planned request for all non-large rows."""
        options = {"request": request, "left_columns": self.left_columns}
        schema = (
            StructType.fromDDL(request.digest.schema)
            if request.digest
            else _schema(request.columns)
        )
        users = _pack_vectors(self.vectors)
        if request.k is None:
            replicas = _replicate_to_blocks(
                users, needs_riders=array_contains("probe_blocks", col("block"))
            )
            return self._meet(replicas, partial(all_votes, **options), schema)
        if self.sets_bars:
            threshold_schema = _extend_schema(users, "bars array<double>")
            users = self._meet(
                users.withColumn("block", col("main")),
                partial(with_bars, **options),
                threshold_schema,
            )
        else:
            users = users.withColumn(
                "bars", array_repeat(lit(0.0), request.scoring.n_variants)
            )
        replicas = _replicate_to_blocks(users, needs_riders=col("block") == col("main"))
        candidates = self._meet(
            replicas,
            partial(findings, **options),
            _extend_schema(replicas, "variant bigint, cells binary"),
        )
        return self._meet(candidates, partial(first_places, **options), schema)

    def large_matches(self) -> DataFrame:
        """Return the equivalent of joining the large rows' terms to the other users' entries, without the join key."""
        entries = self.vectors.selectExpr(
            "col", "kinds", "riders", "inline(arrays_zip(kind_no, rider_no))"
        )
        matches = entries.selectExpr(
            "col", "kinds[kind_no - 1] AS own", "explode(riders[rider_no - 1]) AS rider"
        )
        names = [
            name.removeprefix("left_")
            for name in self.left_columns
            if name.startswith("left_")
        ]
        value_exprs = (
            sql
            for name in names
            for sql in (f"rider.right_{name} AS left_{name}", f"own.right_{name}")
        )
        return matches.where("rider.is_left > 0").selectExpr(
            "rider.col AS row", "col", *value_exprs
        )

    def between(self, pairs: DataFrame, measure: Score) -> DataFrame:
        """Return ``row, col, score`` at least once for each ``row, col`` pair that shares a key.

        Pairs of two large users are excluded. Pairs with one large user are returned in both directions.
        """
        swapped = pairs.withColumns(
            {
                a: when(self.is_large("row"), col(b)).otherwise(col(a))
                for a, b in (("row", "col"), ("col", "row"))
            }
        )
        pairs_by_row = (
            swapped.where(~self.is_large("row"))
            .repartition(self.n_tasks, "row")
            .groupBy("row")
        )
        vectors = self.vectors.join(
            pairs_by_row.agg(collect_list("col")).toDF("col", "partners"), "col", "left"
        )
        vectors = vectors.withColumn("partners", coalesce("partners", array()))
        score_pairs = partial(partner_scores, measure=measure)
        scored = self._meet(
            _replicate_to_blocks(_pack_vectors(vectors), lit(True)),
            score_pairs,
            _schema(["row", "col", "score"]),
        )
        forward = struct("row", "col")
        reverse = struct(*alias_columns(row=col("col"), col=col("row")))
        directions = when(self.is_large("col"), array(forward, reverse)).otherwise(
            array(forward)
        )
        return scored.select(inline(directions), "score")

    def _meet(
        self,
        block_rows: DataFrame,
        kernel: Callable[[BlockVectors], Batches],
        schema: StructType,
    ) -> DataFrame:
        vector_schema = to_arrow_schema(self.vectors.schema)
        output_schema = to_arrow_schema(schema.toNullable())

        def process_block(batches: Batches) -> Batches:
            yield from (
                padded(batch, output_schema).cast(output_schema)
                for batch in kernel(BlockVectors(batches, vector_schema))
            )

        return (
            block_rows.repartitionById(self.n_tasks, "block")
            .groupBy("block")
            .applyInArrow(process_block, schema.toNullable())
        )


def _is_in_users(users: HotKeys, column: str) -> Column:
    return replace(users, key=column).matches if users else lit(False)


def _schema(columns: list[str]) -> StructType:
    return StructType.fromDDL(
        ", ".join(
            f"{c} {'bigint' if c in INTEGER_COLUMNS else 'double'}" for c in columns
        )
    )


def _extend_schema(rows: DataFrame, columns: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(columns)])


def _pack_vectors(vectors: DataFrame) -> DataFrame:
    """Serialize each vector's entries and attached large-user entries into binary columns."""
    metadata = vectors.drop(
        "id_bytes", *(name for fields in PAYLOAD_FIELDS.values() for name in fields)
    )
    schema = StructType(
        [
            *metadata.schema,
            *(StructField(name, BinaryType()) for name in PAYLOAD_FIELDS),
        ]
    )
    return vectors.mapInArrow(partial(with_luggage, columns=metadata.columns), schema)


def _replicate_to_blocks(packed_vectors: DataFrame, needs_riders: Column) -> DataFrame:
    replicas = packed_vectors.withColumn("block", explode("blocks"))
    return replicas.withColumn("riding", when(needs_riders, col("riding"))).drop(
        "blocks"
    )


def _get_max_vector_length(workload: Workload, request: ProductRequest | None) -> int:
    """Return the maximum entry count of a non-large user, or 0 if vector replication does not suit the request."""
    max_length = min(workload.limits.list_entries, _LONGEST_VECTOR)
    if request is None:
        return max_length
    if request.tally or request.scoring.population is None:
        return 0
    if request.k is None:
        return max_length if request.probing else 0
    # If k exceeds the posting list length, every cell may be shuffled back. Lists shared by many rows cost less.
    list_entries = workload.block_count() * workload.limits.block_entries
    if (
        request.k > workload.work / workload.n_left
        and workload.work > _WORK_PER_ENTRY * list_entries
    ):
        return 0
    # Negative scores reach the top k only in a row that matches nearly all users, which no single block could count.
    lengths = [
        key.n_right
        for key in workload.keys.orderBy(desc("n_right")).limit(max_length).collect()
    ]
    return sum(
        n_matches <= request.scoring.population - request.k
        for n_matches in accumulate(lengths)
    )


def _assign_key_blocks(
    key_clusters: DataFrame, groups_per_entry: float, n_blocks: int
) -> DataFrame:
    """Return ``key, block``, co-locating each cluster's keys unless their block would receive too many replicas."""
    sized_clusters = with_key_totals(
        key_clusters, "home", lambda keys, attach: attach(keys, size=F.sum("weight"))
    )
    n_groups = greatest(ceil(col("size") * groups_per_entry), lit(1))
    group_hash = xxhash64("home", pmod(xxhash64("key"), n_groups))
    return sized_clusters.select(
        "key", pmod(group_hash, lit(n_blocks)).cast("int").alias("block")
    )


def _route_entries(
    entries: DataFrame,
    right: DataFrame,
    keys: DataFrame,
    large: HotKeys,
    workload: Workload,
) -> DataFrame:
    """Look up each entry's ``block`` by key, and attach the large users' entries for that key as ``riders``.

    Values are omitted because they repeat and compress well when grouped by user, but not when ordered by key.
    """
    large_entries_agg = sort_array(
        collect_list(struct(*right.drop("key").columns))
    ).alias("riders")
    keys = keys.join(
        right.where(_is_in_users(large, "col")).groupBy("key").agg(large_entries_agg),
        "key",
        "left",
    )
    hot_keys = find_hot_keys_from_counts(
        workload.keys.selectExpr("key", "n_left + n_right AS size"), "key", "size"
    )
    routes = salted_join(
        entries.selectExpr("key", "col", "right_value != 0 AS counts"),
        keys,
        "key",
        "left",
        hot_keys,
    )
    return routes.withColumn("riders", coalesce("riders", array()))


def _packed(
    entries: DataFrame, addresses: DataFrame, n_tasks: int, route_probes: bool
) -> DataFrame:
    """Build one vector row per user. Values repeat, so they are dictionary-encoded to reduce shuffle size.

    Neighbours are matched on keys where both values are non-zero. When all raters vote, a probe must match all of them,
    so ``route_probes`` targets the block of every entry and probe. Entries whose key has no block are dropped.
    """
    value_struct = struct(*entries.drop("col", "key").columns).alias("kind")
    combined = union_frames([entries, addresses]).repartition(n_tasks, "col")
    is_route = isnotnull("riders")
    has_block = isnotnull("block")
    target_block = col("block") if route_probes else expr("if(counts, block, NULL)")
    agg_exprs = alias_columns(
        entries=sort_array(collect_list(when(~is_route, struct("key", value_struct)))),
        addresses=sort_array(
            collect_list(when(is_route, struct("key", "block", "riders")))
        ),
        id_bytes=id_bytes("key"),
        blocks=collect_set(target_block),
        size=F.sum(when(has_block, 1 + size("riders"))),
        main=mode(target_block, deterministic=True),
    )
    users = combined.groupBy("col").agg(*agg_exprs).where("main IS NOT NULL")
    routed_entries = expr(
        "zip_with(entries, addresses, (own, at) -> struct(own.key, at.block, own.kind, at.riders))"
    )
    users = users.withColumn(
        "entries", F.filter(routed_entries, lambda entry: entry.block.isNotNull())
    )
    dictionary_cols = {
        "kinds": array_distinct("entries.kind"),
        "riders": sort_array(array_distinct("entries.riders")),
    }
    encoded_cols = {
        "keys": packed_ids("entries.key"),
        "kind_no": expr(
            "transform(entries.kind, kind -> smallint(array_position(kinds, kind)))"
        ),
        "rider_no": expr(
            "transform(entries.riders, own -> smallint(array_position(riders, own)))"
        ),
    }
    if route_probes:
        encoded_cols["probe_blocks"] = expr(
            "filter(entries, entry -> entry.kind.right_value IS NULL).block"
        )
    return (
        users.withColumns(dictionary_cols)
        .withColumns(encoded_cols)
        .drop("entries", "addresses")
    )
