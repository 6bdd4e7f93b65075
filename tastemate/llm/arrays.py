"""NumPy helpers for ragged arrays and for hashing words inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa

Part = TypeVar("Part", bound=Sized)

# Byte lookup table for word hashing: ASCII whitespace maps to 0, and A-Z map to the same symbols as a-z.
_BYTE_TO_SYMBOL = np.array(
    [0 if bytes([b]).isspace() else bytes([b]).lower()[0] + 1 for b in range(256)],
    np.uint16,
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijection on unsigned 64-bit integers with pseudorandom output."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    positions = np.repeat(starts - offsets[:-1], counts)
    positions += np.arange(offsets[-1])
    return positions


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Return ``start, stop`` for chunks of consecutive items. A chunk without its last item totals under ``limit``."""
    return pairwise(
        [*find_run_starts(counts_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    )


def coalesce_parts(
    parts: Iterable[Part], min_size: int, concat: Callable[[list[Part]], Part]
) -> Iterator[Part]:
    """Concatenate consecutive parts into batches of at least ``min_size`` entries. The last batch may be smaller."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part)
        if size >= min_size:
            batch, buffer, size = concat(buffer), [], 0
            yield batch
    if size:
        yield concat(buffer)


def list_array(
    counts: np.ndarray | Sequence[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert each row of a matrix to a binary value holding its raw bytes."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def to_bit_matrix(values: pa.ChunkedArray) -> np.ndarray:
    """Convert binary values to rows of 64-bit words. All must have the same length, a multiple of eight bytes."""
    return np.frombuffer(b"".join(values.to_numpy()), np.uint64).reshape(
        len(values), -1
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def texts_to_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8. Spark does not validate strings, so invalid bytes become replacement characters."""
    return [raw.decode(errors="replace") for raw in texts_to_bytes(texts)]


def hash_runs(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the symbols from each start index to the next. Trailing zeros are ignored."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(symbols))
    terms = splitmix64(np.arange(lengths.max(), dtype=np.uint64)).take(
        concat_ranges(0, lengths)
    )
    terms *= symbols[starts[0] :]
    return splitmix64(np.add.reduceat(terms, starts - starts[0]))


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all whitespace-separated words, ignoring ASCII case, and each text's word count."""
    data = np.frombuffer(b" ".join([b"", *texts]), np.uint8)
    symbols = _BYTE_TO_SYMBOL.take(data)
    in_word = symbols != 0
    starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
    return hash_runs(symbols, starts), np.diff(
        starts.searchsorted(counts_to_offsets([len(text) + 1 for text in texts]))
    )
