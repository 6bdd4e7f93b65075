"""A size-bounded Bloom filter for pruning rows before a shuffle when a later join or count would discard them."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitmap_construct_agg,
    col,
    explode,
    expr,
    lit,
    pmod,
)

# The filter is broadcast, so its size is capped. The false positive rate is 1 in 600 for up to 22 million keys and
# rises beyond that. There are never false negatives.
MAX_FILTER_BYTES = 64 * 1024 * 1024

# Each key sets one bit per partition, at the key modulo the partition size. The sizes are coprime.
_PARTS, _BITS_PER_KEY = 3, 8

# Number of bits in one ``bitmap_construct_agg`` value.
_PAGE_BITS = 32_768


class BloomFilter(NamedTuple):
    """A partitioned Bloom filter that reports hashed 64-bit keys as definitely absent or possibly present."""

    part_bits: int
    bitmap: Broadcast

    def matching(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be present. Call this inside a task."""
        indices = np.arange(len(keys))
        bitmap = self.bitmap.value
        for first_bit, n_bits in _partition_bit_ranges(self.part_bits):
            bits = first_bit + keys[indices] % n_bits
            indices = indices[
                (bitmap.take(bits >> 3) >> (bits & 7).astype(np.uint8) & 1).view(bool)
            ]
        return indices

    def may_hold(self, key: Column) -> Column:
        """Return a predicate for whether ``key`` may be present. Only the keys, which must not be null, go to Python."""

        def might_contain(keys: pa.Array) -> pa.Array:
            mask = np.zeros(len(keys), bool)
            mask[self.matching(keys.to_numpy())] = True
            return pa.array(mask)

        return arrow_udf(might_contain, "boolean")(key)


def build_broadcast_filter(keys: DataFrame, n_keys: int) -> BloomFilter:
    """Build a filter from a single-column DataFrame in Spark. It stays broadcast, so lazy results can use it."""
    part_bits = (
        min(
            max(n_keys * _BITS_PER_KEY, 64), 8 * MAX_FILTER_BYTES // _PARTS - _PAGE_BITS
        )
        | 1
    )
    bit = explode(
        array(
            *(
                first + pmod(keys[0], lit(n_bits))
                for first, n_bits in _partition_bit_ranges(part_bits)
            )
        )
    )
    pages = keys.select(bit.alias("bit")).groupBy(expr(f"bit div {_PAGE_BITS}"))
    bitmap = np.zeros(
        (sum(_partition_bit_ranges(part_bits)[-1]) // _PAGE_BITS + 1, _PAGE_BITS // 8),
        np.uint8,
    )
    for page_index, page in pages.agg(
        bitmap_construct_agg(col("bit") % _PAGE_BITS)
    ).collect():
        bitmap[page_index] = np.frombuffer(page, np.uint8)
    return BloomFilter(
        part_bits, keys.sparkSession.sparkContext.broadcast(bitmap.ravel())
    )


@contextmanager
def bloom_filter(keys: DataFrame, n_keys: int) -> Iterator[BloomFilter]:
    """Yield a filter whose broadcast is destroyed on exit. Materialize any dependent results inside the block."""
    bloom = build_broadcast_filter(keys, n_keys)
    try:
        yield bloom
    finally:
        bloom.bitmap.destroy()


def _partition_bit_ranges(part_bits: int) -> list[tuple[int, int]]:
    """Return the first bit and the size of each partition."""
    return [(part * (part_bits + _PARTS), part_bits + part) for part in range(_PARTS)]
