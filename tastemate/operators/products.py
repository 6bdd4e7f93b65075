"""Sparse matrix multiplication, the core operation behind both similarities and recommendations.

The left table holds entries ``(row, key, left_value)`` and the right table ``(key, col, right_value)``. For
similarities, rows and columns are users and the key is the movie. Entries with the same key contribute to the cell
``(row, col)``, which has the aggregates ``dot``, ``left_mass`` and ``right_mass`` (sums of absolute values) and
``n_terms``. Any other columns, all doubles, describe an entry's row or column and are passed through. A left entry
with a null value is a *probe*: it looks up which of its row's selected columns contain its key. A right entry with a
null value is a *pointer*: it only pairs its column with the rows that share its key. Neither affects the aggregates.

A join on the key would shuffle one record per multiplication. Instead, rows are hash-partitioned into blocks and each
key's posting list (its right entries) is shuffled as arrays, once per block that needs it. A task then holds all terms
of its rows, so it ranks them locally and emits only the requested output. The block count is derived from the measured
workload to keep every block within ``Limits.block_entries``. Rows too large for a block, such as a shared account,
fall back to the join, which distributes them across the cluster. Large neighbour searches shuffle the rows to
the posting lists instead, where that is cheaper (:mod:`tastemate.operators.visits`).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemate.functions.vectors import id_bytes, packed_ids
from tastemate.kernels.blocks import (
    STATS_COLUMNS,
    ProductRequest,
    make_block_multiplier,
    make_cell_scorer,
)
from tastemate.kernels.scoring import ScoringSpec
from tastemate.operators.frames import union_frames
from tastemate.operators.ranking import top_per_group
from tastemate.operators.skew import salted_join
from tastemate.operators.visits import Visits
from tastemate.operators.workload import MAX_BROADCAST_KEYS, Workload
from tastemate.session import run_in_parallel, choose_task_count
from tastemate.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# A value of k large enough to keep every rank.
UNLIMITED_RANK = 2**62

# Bit flags for how a block uses a posting list.
_FOR_TERMS, _FOR_PROBES = 1, 2

_TOTAL_EXPRS = {
    "dot": "sum(zeroifnull(left_value * right_value))",
    "left_mass": "sum(nvl2(right_value, abs(zeroifnull(left_value)), 0))",
    "right_mass": "sum(nvl2(left_value, abs(zeroifnull(right_value)), 0))",
    "n_terms": "count(left_value * right_value)",
}
_PAIR_STATS_EXPRS = (
    "count(*)",
    "count_if(score > 0)",
    "count_if(score < 0)",
    "sum(score)",
    "sum(abs(score))",
)
_INTEGER_COLUMNS = ("n_terms", "variant", "place", *STATS_COLUMNS[:4])


@dataclass(frozen=True)
class Product:
    """Two sparse matrices to be multiplied. Both tables are read several times and should be materialized.

    ``n_cut_lists`` is set by :mod:`tastemate.operators.heads` when it has truncated the longest posting lists.
    ``known_load`` avoids re-measuring the workload of a product that was split from a larger one.
    ``mirrored`` is set if the left terms are transposed right entries, to the SQL predicate that selects those entries.
    """

    left: DataFrame
    right: DataFrame
    n_cut_lists: int = 0
    known_load: Workload | None = None
    mirrored: str | None = None

    @property
    def terms(self) -> DataFrame:
        return self.left.where("left_value IS NOT NULL")

    @property
    def probes(self) -> DataFrame:
        return self.left.where("left_value IS NULL")

    @cached_property
    def load(self) -> Workload:
        width = 1 + self.n_cut_lists // 4
        if self.mirrored and not self.known_load:
            return Workload.measure_mirrored(
                self.right, self.mirrored, self.probes, width
            )
        return self.known_load or Workload.measure(self.left, self.right, width)

    def compute(self, request: ProductRequest) -> DataFrame:
        """Evaluate the request using all terms of the product."""
        if visits := self.visits(request):
            return self._by_visits(request, visits)
        regular, large = self._split()
        strategies = [regular and regular._by_blocks, large and large._by_join]
        return union_frames(
            run_in_parallel(
                self.left.sparkSession,
                *(partial(run, request) for run in strategies if run),
            )
        )

    def visits(self, request: ProductRequest | None = None) -> Visits | None:
        """Return a plan that shuffles rows to the posting lists, or None if that is unsupported or not cheaper."""
        dtypes = dict(self.right.dtypes)
        if not self.mirrored or {dtypes["key"], dtypes["col"]} != {"bigint"}:
            return None
        right = self.right.selectExpr("*", f"double({self.mirrored}) AS is_left")
        return Visits.plan(self.left, right, self.load, request)

    def unused_keys(self, n_keys: int) -> int:
        """Return the start of a range of ``n_keys`` consecutive unused keys."""
        starts = range(2**62, 2**63 - n_keys, n_keys)
        return next(
            s
            for s in starts
            if self.load.keys.where(col("key").between(s, s + n_keys - 1)).isEmpty()
        )

    def _split(self) -> tuple["Product | None", "Product | None"]:
        """Split into one product for regular rows and one for large rows. Either is None if it has no rows."""
        if self.load.n_right <= self.load.row_limit:
            return self, None
        rows, counts = materialize_with_metrics(
            self.load.flocks(self.left), all=count("*"), ordinary=count("flock")
        )
        if not counts["ordinary"]:
            return None, self
        left = materialize(salted_join(self.left, rows, "row"))
        if counts["ordinary"] == counts["all"]:
            return replace(self, left=left, known_load=self.load), None
        regular = left.where("flock IS NOT NULL")
        large = left.where("flock IS NULL").drop("flock")
        large_load, regular_load = self.load.divide(large)
        return replace(self, left=regular, known_load=regular_load), replace(
            self, left=large, known_load=large_load
        )

    def _by_blocks(self, request: ProductRequest) -> DataFrame:
        n_blocks = self.load.block_count()
        partition_key = "flock" if "flock" in self.left.columns else "row"
        left = self.left.selectExpr(
            "*", f"int(pmod(xxhash64({partition_key}), {n_blocks})) AS block"
        ).drop("flock")
        block_postings = self._deliveries(left, n_blocks, request)
        array_columns = [
            name for name, dtype in block_postings.dtypes if dtype.startswith("array")
        ]
        # Left entries get empty arrays, since writing a run of null arrays to Arrow takes quadratic time.
        blocks = union_frames(
            [left.withColumns(dict.fromkeys(array_columns, array())), block_postings]
        )
        blocks = blocks.repartitionById(
            min(n_blocks, choose_task_count(left.sparkSession, self.load.work)), "block"
        )
        columns = [*request.columns, *(STATS_COLUMNS if request.tally else ())]
        schema = StructType.fromDDL(
            request.digest.schema if request.digest else self._schema(columns)
        )
        multiply = make_block_multiplier(
            request, self.n_cut_lists, to_arrow_schema(schema)
        )
        return blocks.groupBy("block").applyInArrow(multiply, schema)

    def _deliveries(
        self, left: DataFrame, n_blocks: int, request: ProductRequest
    ) -> DataFrame:
        """Replicate each posting list to the blocks that need it, with the right columns as arrays (empty if unused).

        These rows dominate a large product's shuffle, so 64-bit ids are packed into only the ``id_bytes`` they need.
        """
        block_keys = left.selectExpr(
            "key",
            "block",
            f"if(left_value IS NULL, {_FOR_PROBES}, {_FOR_TERMS}) AS uses",
        )
        usage_mask = bit_or("uses").alias("uses")
        if self.load.longest > self.load.limits.hot_key_rows:
            block_keys = block_keys.groupBy("key", "block").agg(usage_mask)
        block_keys, right, join_keys = self.load.co_partition(
            block_keys, self.right, "block", n_blocks
        )
        arrays = {
            name: col(f"entries.{name}") for name in self.right.columns if name != "key"
        }
        agg_exprs = [collect_list(struct(*arrays)).alias("entries")]
        if dict(right.dtypes)["col"] == "bigint":
            agg_exprs.append(id_bytes("col").alias("id_bytes"))
            arrays["col"] = packed_ids("entries.col")
        postings = (
            right.groupBy(*join_keys)
            .agg(*agg_exprs)
            .withColumns(arrays)
            .drop("entries")
        )
        block_postings = postings.join(
            block_keys.groupBy(*join_keys, "block")
            .agg(usage_mask)
            .hint("shuffle_hash"),
            join_keys,
        )
        required_flags = {
            name: _FOR_PROBES for name in request.probed if name in arrays
        }
        if "right_value" not in (*request.columns, request.combine):
            required_flags["right_value"] = _FOR_TERMS
        pruned_arrays = {
            name: expr(f"if(uses & {flag} > 0, {name}, array())")
            for name, flag in required_flags.items()
        }
        return block_postings.withColumns(pruned_arrays).drop("uses", *join_keys[1:])

    def _by_visits(self, request: ProductRequest, visits: Visits) -> DataFrame:
        if not visits.large:
            return visits.answer(request)
        left = materialize(self.left.where(visits.is_large("row")))
        large = Product(left, self.right, known_load=self.load.divide(left)[0])
        large_to_large = Product(
            large.terms, self.right.where(visits.is_large("col"))
        )._matches(large.terms)
        return union_frames(
            [
                visits.answer(request),
                large._by_join(
                    request, union_frames([visits.large_matches(), large_to_large])
                ),
            ]
        )

    def _by_join(
        self, request: ProductRequest, matches: DataFrame | None = None
    ) -> DataFrame:
        cell_keys = ["row", "col", "stand_in"] if self.n_cut_lists else ["row", "col"]
        entry_columns = {*self.left.columns, *self.right.columns}
        passthrough_columns = sorted(
            entry_columns
            - {*cell_keys, "key", "left_value", "right_value", *request.probed}
        )
        agg_exprs = _TOTAL_EXPRS | {
            name: f"max({name})" for name in passthrough_columns
        }
        if request.scoring.measure:
            unused_columns = {"left_mass", "right_mass"}.difference(request.columns)
            agg_exprs = {
                name: sql
                for name, sql in agg_exprs.items()
                if name not in unused_columns
            }
        if matches is None:
            # A cell matched only by a probe has no terms here, but may get some from a truncated posting list.
            matches = self._matches(self.left if self.n_cut_lists else self.terms)
        cell_totals = matches.groupBy(*cell_keys).agg(
            *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
        )
        scored_columns = [
            *cell_totals.columns,
            "variant",
            "score",
            *{"cut_score"}.intersection(request.columns),
        ]

        def score_cells(scoring: ScoringSpec) -> DataFrame:
            return cell_totals.mapInArrow(
                make_cell_scorer(scoring, scored_columns, self.n_cut_lists),
                self._schema(scored_columns),
            )

        results = []
        if request.tally:
            upper_triangle = score_cells(ScoringSpec(request.scoring.measure)).where(
                "row < col AND n_terms > 0"
            )
            results.append(
                upper_triangle.groupBy("n_terms")
                .agg(*map(expr, _PAIR_STATS_EXPRS))
                .toDF(*STATS_COLUMNS)
            )
        if request.columns:
            cells = score_cells(request.scoring)
            if request.k is not None:
                cells = _select_top_k_cells(
                    materialize(cells),
                    cell_keys[1:],
                    request.k,
                    request.scoring.population,
                )
            if request.probing:
                cells, n_cells = materialize_with_count(
                    cells.drop(*passthrough_columns)
                )
                broadcast_col_ids = (
                    cells.select("col") if n_cells <= MAX_BROADCAST_KEYS else None
                )
                cells = self._matches(self.probes, broadcast_col_ids).join(
                    cells, cell_keys
                )
            results.insert(0, cells.select(*request.columns))
        return union_frames(results)

    def _matches(
        self, left: DataFrame, broadcast_col_ids: DataFrame | None = None
    ) -> DataFrame:
        right = (
            self.right
            if broadcast_col_ids is None
            else self.right.join(broadcast(broadcast_col_ids), "col", "left_semi")
        )
        left, right, join_keys = self.load.co_partition(
            left, right, "row", self.load.n_left
        )
        return left.join(right, join_keys)

    def _schema(self, columns: Sequence[str]) -> str:
        dtypes = dict.fromkeys(_INTEGER_COLUMNS, "bigint") | dict(
            self.left.dtypes + self.right.dtypes
        )
        return ", ".join(f"{name} {dtypes.get(name, 'double')}" for name in columns)


def _select_top_k_cells(
    cells: DataFrame, tie_breakers: list[str], k: int, population: int | None
) -> DataFrame:
    group_keys = ["row", "variant"]
    top_k = top_per_group(cells, group_keys, [desc("score"), *tie_breakers], k)
    if population is None:
        return top_k
    unscored_counts = cells.groupBy(*group_keys).agg(
        (population - count("*")).alias("n_unscored")
    )
    reranked = top_k.join(unscored_counts, group_keys).withColumn(
        "place", expr("place + if(score < 0, n_unscored, 0)")
    )
    return reranked.where(col("place") <= k)
