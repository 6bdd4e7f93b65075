"""Records of nested numbers as short byte strings, for the trip through a shuffle. Nothing is rounded.

A row spends eight bytes on every number and more on every list. Here a number takes the bytes that it fills.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# A byte holds seven bits of a number. Its eighth says that another byte follows.
_VARINT_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def pack_records(records: pa.Array) -> pa.Array:
    """One byte string per record of integers, doubles, lists and structs. Only doubles may be null, and become NaN."""
    sections = list(_encode_fields(records, np.ones(len(records), np.int64)))
    offsets = _counts_to_offsets(sum(counts for _, counts in sections))
    codes = np.empty(offsets[-1], np.uint64)
    cursor = offsets[:-1].copy()
    for section, counts in sections:
        codes[_advance_cursors(cursor, counts)] = section
    starts = _counts_to_offsets(_VARINT_THRESHOLDS.searchsorted(codes, "right") + 1)
    data = np.empty(starts[-1], np.uint8)
    at = starts[:-1]
    while len(at):
        goes_on = codes > 127
        data[at] = codes.astype(np.uint8) | goes_on.view(np.uint8) << 7
        at, codes = at[goes_on] + 1, codes[goes_on] >> 7
    buffers = [None, pa.py_buffer(starts[offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(records), buffers).cast(
        pa.binary()
    )


def unpack_records(packed: pa.Array, kind: pa.DataType) -> pa.Array:
    """The reverse of :func:`packed_records`."""
    pieces = packed.to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    starts = np.append(0, np.flatnonzero(data < 128) + 1)
    codes = (data[starts[:-1]] & 127).astype(np.uint64)
    shift = 1
    unfinished = np.flatnonzero(np.diff(starts) > 1)
    while len(unfinished):
        more = data[starts[unfinished] + shift]
        codes[unfinished] |= (more & 127).astype(np.uint64) << 7 * shift
        unfinished = unfinished[more > 127]
        shift = shift + 1
    cursor = starts.searchsorted(
        _counts_to_offsets(np.fromiter(map(len, pieces), np.int64))[:-1]
    )
    return _read(kind, codes, cursor, np.ones(len(packed), np.int64))


def build_list_array(
    lengths: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(_counts_to_offsets(lengths), pa.int32()), values
    )


def _encode_fields(
    values: pa.Array, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each field as numbers that tend to be small, with how many of them belong to each record."""
    if pa.types.is_struct(values.type):
        for field in values.flatten():
            yield from _encode_fields(field, counts)
    elif pa.types.is_list(values.type):
        lengths = values.value_lengths().to_numpy()
        yield lengths, counts
        yield from _encode_fields(values.flatten(), _totals(lengths, counts))
    elif values.type == pa.float64():
        # Round values end in zero bytes, which cost nothing at the front.
        yield values.to_numpy(zero_copy_only=False).view(np.uint64).byteswap(), counts
    elif values.type == pa.int64():
        # Ids go as the gaps between them, with the sign in the lowest bit.
        ids = values.to_numpy()
        firsts = _counts_to_offsets(counts)[:-1][counts > 0]
        gaps = np.diff(ids, prepend=0)
        gaps[firsts] = ids[firsts]
        yield (gaps << 1 ^ gaps >> 63).view(np.uint64), counts
    else:
        yield values.to_numpy().astype(np.int64).view(np.uint64), counts


def _read(
    kind: pa.DataType, codes: np.ndarray, cursor: np.ndarray, counts: np.ndarray
) -> pa.Array:
    if pa.types.is_struct(kind):
        fields = [_read(field.type, codes, cursor, counts) for field in kind]
        return pa.StructArray.from_arrays(fields, [field.name for field in kind])
    own = codes[_advance_cursors(cursor, counts)]
    if pa.types.is_list(kind):
        lengths = own.view(np.int64)
        return build_list_array(
            lengths, _read(kind.value_type, codes, cursor, _totals(lengths, counts))
        )
    if kind == pa.float64():
        return pa.array(own.byteswap().view(np.float64))
    if kind == pa.int64():
        running = _counts_to_offsets(
            (own >> 1).view(np.int64) ^ -(own & 1).view(np.int64)
        )
        return pa.array(
            running[1:] - running[_counts_to_offsets(counts)[:-1]].repeat(counts)
        )
    return pa.array(own.view(np.int64), kind)


def _counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.append(0, counts.cumsum(dtype=np.int64))


def _totals(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.diff(_counts_to_offsets(lengths)[_counts_to_offsets(counts)])


def _advance_cursors(cursor: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The next ``counts`` positions of each record. Its cursor moves past them."""
    offsets = _counts_to_offsets(counts)
    at = (cursor - offsets[:-1]).repeat(counts) + np.arange(offsets[-1])
    cursor += counts
    return at
