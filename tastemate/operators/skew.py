"""Joins and per-key aggregations that stay balanced under data skew.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and never splits a
window. These helpers detect hot keys with one cheap scan and spread only those keys across partitions.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tastemate.operators.frames import estimate_size_bytes, alias_columns
from tastemate.session import Limits, get_shuffle_partitions, choose_task_count
from tastemate.sources.scratch import materialize

# Only the most frequent keys are treated as hot. Every other key has less than one ten-thousandth of the rows.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the hot-key threshold. Determines the sampling fraction.
_SAMPLES_PER_HOT_KEY = 200

# Approximate size of a row of ids and ratings in a materialized table.
_BYTES_PER_ROW = 8

AttachTotals = Callable[..., DataFrame]


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt values: several per shuffle partition, so that they hash evenly across partitions."""
    return 4 * get_shuffle_partitions(spark)


def _estimate_task_count(df: DataFrame) -> int:
    return choose_task_count(df.sparkSession, estimate_size_bytes(df) / _BYTES_PER_ROW)


@dataclass(frozen=True)
class HotKeys:
    """The values of an integer or binary column that have too many rows for one task. Falsy when empty."""

    key: str
    values: tuple[int | bytes, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.values)

    @property
    def matches(self) -> Column:
        literals = (
            str(value) if isinstance(value, int) else f"X'{value.hex()}'"
            for value in self.values
        )
        return expr(f"({self.key} IN ({', '.join(literals)})) IS TRUE")

    def salt(self, facts: DataFrame, salt_by: Sequence[str] = ()) -> DataFrame:
        """Salt hot-key rows by hashing ``salt_by`` (default: all columns), so that task retries are deterministic."""
        salt = pmod(
            xxhash64(*(salt_by or facts.columns)),
            lit(get_salt_count(facts.sparkSession)),
        )
        return facts.withColumn(
            "salt", when(self.matches, salt).otherwise(0).cast("int")
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate hot-key rows once per salt value."""
        max_salt = when(
            self.matches, get_salt_count(lookup.sparkSession) - 1
        ).otherwise(0)
        return lookup.withColumn("salt", explode(sequence(lit(0), max_salt)))


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Detect hot keys by sampling. ``df`` should be cheap to rescan, such as a filtered table.

    The result only affects partitioning; all rows are processed whether or not their key is detected.
    """
    limits = Limits.of(df.sparkSession)
    if estimate_size_bytes(df) <= limits.small_table_bytes:
        return HotKeys(key)
    fraction = min(_SAMPLES_PER_HOT_KEY / limits.hot_key_rows, 1.0)
    key_counts = df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    return find_hot_keys_from_counts(
        key_counts, key, "count", fraction * limits.hot_key_rows
    )


def find_hot_keys_from_counts(
    key_counts: DataFrame, key: str, count_col: str, threshold: float | None = None
) -> HotKeys:
    """Detect hot keys from the precomputed per-key row counts in ``count_col``."""
    threshold = (
        Limits.of(key_counts.sparkSession).hot_key_rows
        if threshold is None
        else threshold
    )
    hot = key_counts.select(key, count_col).dropna().filter(col(count_col) > threshold)
    return HotKeys(
        key,
        tuple(
            row[key]
            for row in hot.orderBy(desc(count_col)).limit(MAX_HOT_KEYS).collect()
        ),
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts``, which may be skewed on the first join key, to ``lookup``, which has few rows per key.

    ``how`` must be an inner, left, semi or anti join. Pass ``hot`` if it is known or ``facts`` is expensive to scan,
    and ``salt_by`` if a few columns distinguish the rows of a key and the others are expensive to hash.
    """
    join_keys = [on] if isinstance(on, str) else on
    hot = find_hot_keys(facts, join_keys[0]) if hot is None else hot
    if not hot:
        return facts.join(lookup, join_keys, how)
    return (
        hot.salt(facts, salt_by)
        .join(hot.replicate(lookup), [*join_keys, "salt"], how)
        .drop("salt")
    )


@contextmanager
def repeated_join(facts: DataFrame, key: str) -> Iterator[Callable[..., DataFrame]]:
    """Yield a reusable :func:`salted_join`. ``facts`` is partitioned and cached once, so only lookups are shuffled."""
    hot = find_hot_keys(facts, key)
    n_tasks = _estimate_task_count(facts)
    join_keys = [key, "salt"] if hot else [key]
    cached_facts = (
        (hot.salt(facts) if hot else facts).repartition(n_tasks, *join_keys).persist()
    )

    def join(lookup: DataFrame, how: str = "inner") -> DataFrame:
        lookup = hot.replicate(lookup) if hot else lookup
        if n_tasks != get_shuffle_partitions(facts.sparkSession):
            lookup = lookup.repartition(n_tasks, *join_keys)
        return cached_facts.join(lookup.hint("shuffle_hash"), join_keys, how).drop(
            "salt"
        )

    try:
        cached_facts.count()
        yield join
    finally:
        cached_facts.unpersist()


def with_key_totals(
    df: DataFrame, key: str, transform: Callable[[DataFrame, AttachTotals], DataFrame]
) -> DataFrame:
    """Run ``transform(df, attach)``, where ``attach(frame, name=aggregate)`` adds a per-key aggregate to each row.

    Regular keys use windows that share one shuffle. Hot keys stay distributed across the cluster and are joined
    to a broadcast of at most ``MAX_HOT_KEYS`` aggregated rows. Hot-key rows are materialized on the first
    ``attach`` call, so ``df`` is scanned only once for them regardless of how many calls follow.
    """
    materialized: list[DataFrame] = []

    def attach_by_window(frame: DataFrame, **totals: Column) -> DataFrame:
        key_window = Window.partitionBy(key)
        return frame.withColumns(
            {name: total.over(key_window) for name, total in totals.items()}
        )

    def attach_by_broadcast(frame: DataFrame, **totals: Column) -> DataFrame:
        if not materialized:
            materialized.append(frame := materialize(frame))
        return frame.join(
            broadcast(frame.groupBy(key).agg(*alias_columns(**totals))), key
        )

    hot = find_hot_keys(df, key)
    n_tasks = _estimate_task_count(df)
    if not hot:
        return transform(df.repartition(n_tasks, key), attach_by_window)
    regular_rows = transform(
        df.filter(~hot.matches).repartition(n_tasks, key), attach_by_window
    )
    return regular_rows.unionByName(
        transform(df.filter(hot.matches), attach_by_broadcast)
    )
