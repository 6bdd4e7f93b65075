"""Packed records round-trip losslessly."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemate.kernels.packing import pack_records, unpack_records

ENTRY_TYPE = pa.struct({"id": pa.int64(), "value": pa.float64(), "number": pa.int16()})
ID_STRATEGY = st.integers(-(2**63), 2**63 - 1) | st.sampled_from(
    [-(2**63), -1, 0, 127, 128, 2**63 - 1]
)
ENTRY_STRATEGY = st.tuples(ID_STRATEGY, st.floats(), st.integers(-(2**15), 2**15 - 1))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.lists(ENTRY_STRATEGY, max_size=4), max_size=3), max_size=5))
def test_nested_records_round_trip(rows):
    records = pa.array(rows, pa.list_(pa.list_(ENTRY_TYPE)))
    unpacked = unpack_records(pack_records(records)[1:], records.type)
    assert repr(unpacked.to_pylist()) == repr(records[1:].to_pylist())


def test_consecutive_ids_pack_to_one_byte_each():
    assert len(pack_records(pa.array([2**40 + np.arange(100)]))[0].as_py()) < 110
