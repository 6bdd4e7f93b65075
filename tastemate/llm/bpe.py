"""Byte-level BPE encoding and decoding with a given table of merge ranks.

The parts of a pre-token form a linked list. Mergeable pairs are held in a bucket queue keyed by rank, and a
hierarchical bitmap finds the lowest non-empty bucket with two find-first-set operations. Entries invalidated by a merge
are skipped when popped. The cost per merge is therefore the same for a single word as for a megabyte without spaces.

Encoding runs map-side, with no shuffle. Each Python worker caches the words it has encoded.
"""

import base64
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tastemate.llm import arrays
from tastemate.llm.documents import (
    cache_per_worker,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from tastemate.sources.files import read_text

# GPT-2 pre-tokenization pattern: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is broadcast, so its size is capped. Published vocabularies are at most a quarter of this size.
MAX_RANKS = 2**20

# UTF-8 lead bytes of all whitespace characters.
_SPACE_LEADS = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
_ASCII_LETTERS = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_ASCII_OTHERS = ~_ASCII_LETTERS & (np.arange(256) < 128)

# Per-worker cache limits: total bytes of words and their ids, and the number of Arrow chunks before compaction.
_MEMORY_BYTES = 48 * 1024 * 1024
_MEMORY_CHUNKS = 100

_SLICE_BYTES = 2 * 1024 * 1024
_ID = np.dtype("<u4")

# Bit masks for a rank queue leaf. The lowest rank has the highest bit, so ``bit_length`` finds it in one step.
_LEAF_BITS = [1 << (255 - i) for i in range(256)]


class RankQueue:
    """A priority queue of positions, ordered by ascending merge rank and then from left to right.

    Each leaf has one bit for each of 256 ranks, set while that rank's bucket is non-empty. The root has one per leaf.
    """

    def __init__(self, n_ranks: int):
        self._root = 0
        self._leaves = [0] * (n_ranks // 256 + 1)
        self._root_bits = [1 << i for i in reversed(range(len(self._leaves)))]
        self._buckets: dict[int, list[int]] = {}
        self._unsorted: set[int] = set()

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(position)
            self._unsorted.add(rank)
            return
        self._buckets[rank], leaf_index = [position], rank >> 8
        if leaf := self._leaves[leaf_index]:
            self._leaves[leaf_index] = leaf | _LEAF_BITS[rank & 255]
        else:
            self._leaves[leaf_index] = _LEAF_BITS[rank & 255]
            self._root |= self._root_bits[leaf_index]

    def drain(self) -> Iterator[tuple[int, int]]:
        """Yield ``rank, position`` until the queue is empty, including entries pushed during iteration."""
        leaves = self._leaves
        buckets = self._buckets
        unsorted = self._unsorted
        n_leaves = len(self._leaves)
        while root := self._root:
            leaf_index = n_leaves - root.bit_length()
            leaf = leaves[leaf_index]
            bit_index = 256 - leaf.bit_length()
            rank = 256 * leaf_index + bit_index
            if len(buckets[rank]) > 1:
                if rank in unsorted:
                    buckets[rank].sort(reverse=True)
                    unsorted.remove(rank)
                yield rank, buckets[rank].pop()
                continue
            if leaf == _LEAF_BITS[bit_index]:
                leaves[leaf_index], self._root = 0, root ^ self._root_bits[leaf_index]
            else:
                leaves[leaf_index] = leaf ^ _LEAF_BITS[bit_index]
            yield rank, buckets.pop(rank)[0]


class ByteBpe:
    """A byte-level BPE codec that runs inside tasks. A token's id is its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._ranks = ranks
        self._tokens = pa.array(tokens, pa.binary())
        self._lengths = [len(token or b"") for token in tokens]
        self._packed = {
            token: rank.to_bytes(_ID.itemsize, "little")
            for token, rank in ranks.items()
        }
        self._queue = RankQueue(len(tokens))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._memory = pa.schema(
            {"stretch": pa.large_binary(), "ids": pa.binary()}
        ).empty_table()

    def merge(self, pre_token: str) -> bytes:
        """Apply BPE merges to one pre-token and return its ids, packed as little-endian 32-bit integers."""
        data = pre_token.encode()
        if data in self._packed:
            return self._packed[data]
        n = len(data)
        get_rank = self._ranks.get
        push = self._queue.push
        lengths = self._lengths
        # Parts are indexed by start offset. A part merged into its predecessor links to n + 1, so its entries are stale.
        next_start = [*range(1, n + 2), n + 1]
        prev_start = list(range(-1, n))
        for start in range(n - 1):
            if (rank := get_rank(data[start : start + 2])) is not None:
                push(rank, start)
        for rank, start in self._queue.drain():
            middle = next_start[start]
            end = next_start[middle]
            if end - start != lengths[rank]:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, n + 1, start
            if start and (rank := get_rank(data[prev_start[start] : end])) is not None:
                push(rank, prev_start[start])
            if (
                end < n
                and (rank := get_rank(data[start : next_start[end]])) is not None
            ):
                push(rank, start)
        return b"".join(
            [
                self._packed[data[start:end]]
                for start, end in enumerate(next_start)
                if end <= n
            ]
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed ids of each text. Only segments missing from the cache are pre-tokenized and merged."""
        counts, segments = _split_at_pretoken_boundaries(arrays.texts_to_bytes(texts))
        distinct = segments.dictionary_encode()
        cache_hits = self._memory.filter(
            pc.is_in(self._memory["stretch"], distinct.dictionary)
        )
        misses = distinct.dictionary.filter(
            pc.invert(pc.is_in(distinct.dictionary, cache_hits["stretch"]))
        )
        new_entries = pa.table(
            [misses, list(map(self._encode_stretch, misses.to_pylist()))],
            schema=self._memory.schema,
        )
        self._remember(new_entries)
        lookup = pa.concat_tables([cache_hits, new_entries])
        ids = (
            lookup["ids"]
            .combine_chunks()
            .take(pc.index_in(distinct.dictionary, lookup["stretch"]))
        )
        return pc.binary_join(
            arrays.list_array(counts, ids.take(distinct.indices)), b""
        )

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        ids = token_ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))),
            ids,
            None,
        )
        tokens = arrays.list_array(
            token_ids.value_lengths().fill_null(0).to_numpy(),
            self._tokens.take(valid_ids),
        )
        return pc.if_else(token_ids.is_valid(), pc.binary_join(tokens, b""), None)

    def _remember(self, new_entries: pa.Table) -> None:
        """Add entries to the cache. Frequent words tend to appear early, so a full cache evicts its newer half."""
        cache = pa.concat_tables([self._memory, new_entries])
        while cache.nbytes > _MEMORY_BYTES:
            cache = cache[: len(cache) // 2]
        self._memory = (
            cache.combine_chunks()
            if cache["ids"].num_chunks > _MEMORY_CHUNKS
            else cache
        )

    def _encode_stretch(self, stretch: bytes) -> bytes:
        return b"".join(map(self.merge, self._split(stretch.decode(errors="replace"))))


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one Base64 token and its rank per line. A path starting with ``/`` is local."""
    lines = read_text(
        spark, f"file://{path}" if path.startswith("/") else path
    ).splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``token_ids``, without special tokens. Null or empty text produces an empty array.

    Texts are never truncated, duplicate rows are preserved, and empty input returns no rows. Other columns pass
    through, including their nulls, but an existing ``token_ids`` column is overwritten.
    """
    get_codec = _broadcast_codec(docs.sparkSession, ranks)
    encode_udf = make_text_udf(
        lambda texts: _unpack_token_ids(get_codec().encode(texts)),
        "array<int>",
        _SLICE_BYTES,
    )
    return docs.withColumn("token_ids", encode_udf(text_or_empty()))


def decode_tokens(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``. It is null if the array is null or contains a null or unknown id."""
    get_codec = _broadcast_codec(rows.sparkSession, ranks)

    def decode(token_ids: pa.Array) -> pa.Array:
        return get_codec().decode(token_ids)

    return rows.withColumn("decoded", arrow_udf(decode, "binary")("token_ids"))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode in a single Python UDF call, for jobs that verify their tokens.

    Adds ``token_ids``, ``decoded`` and ``packed_ids``. The last holds the ids as little-endian unsigned 32-bit
    integers, the format that training code memory-maps. All three are empty for null or empty text.
    """
    get_codec = _broadcast_codec(docs.sparkSession, ranks)

    def round_trip(texts: pa.Array) -> pa.Array:
        packed_ids = get_codec().encode(texts)
        token_ids = _unpack_token_ids(packed_ids)
        return arrays.struct_array(
            token_ids=token_ids,
            packed_ids=packed_ids,
            decoded=get_codec().decode(token_ids),
        )

    schema = "token_ids array<int>, packed_ids binary, decoded binary"
    return with_struct_fields(
        docs, make_text_udf(round_trip, schema, _SLICE_BYTES)(text_or_empty())
    )


def _broadcast_codec(
    spark: SparkSession, ranks: dict[bytes, int]
) -> Callable[[], ByteBpe]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a rank for every single byte.")
    if len(set(ranks.values())) < len(ranks) or not all(
        0 <= rank < MAX_RANKS for rank in ranks.values()
    ):
        raise ValueError(f"Ranks must be distinct and lie in 0..{MAX_RANKS - 1}.")
    return cache_per_worker(spark, ByteBpe, ranks)


def _split_at_pretoken_boundaries(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Split texts at guaranteed pre-token boundaries, and return each text's segment count and the segments.

    Boundaries fall before a word's leading space, and between an ASCII letter and a following ASCII non-letter.
    Most segments are a single pre-token.
    """
    joined = b"".join(texts)
    text_offsets = arrays.counts_to_offsets([len(text) for text in texts])
    data = np.frombuffer(joined, np.uint8)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _ASCII_LETTERS.take(data[:-1]) & _ASCII_OTHERS.take(data[1:])
    is_boundary[spaces[~_SPACE_LEADS[data[spaces + 1]]]] = is_boundary[text_offsets] = (
        True
    )
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    return np.diff(offsets.searchsorted(text_offsets)), pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    )


def _unpack_token_ids(packed_ids: pa.BinaryArray) -> pa.ListArray:
    ids = np.frombuffer(b"".join(packed_ids.to_pylist()), _ID).astype(np.int32)
    return arrays.list_array(
        pc.binary_length(packed_ids).to_numpy() // _ID.itemsize, ids
    )
