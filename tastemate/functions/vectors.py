"""Vector operations on array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, sqrt, zip_with


def dot(left_col: str, right_col: str) -> Column:
    return aggregate(
        zip_with(left_col, right_col, lambda a, b: a * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def length(vector_col: str) -> Column:
    return sqrt(dot(vector_col, vector_col))


def aggregate_elementwise(agg_func: str, vector_col: str, size: int) -> Column:
    """Apply an aggregate function such as ``sum`` or ``avg`` element-wise to vectors of a known size."""
    return expr(
        f"array({', '.join(f'{agg_func}({vector_col}[{i}])' for i in range(size))})"
    )


def id_bytes(id_col: str) -> Column:
    """Return an aggregate expression for the maximum byte width of a column of 64-bit ids."""
    return expr(f"int((length(hex(bit_or({id_col}))) + 1) DIV 2)")


def packed_ids(ids_col: str) -> Column:
    """Pack an array of ids into big-endian bytes, using the per-id width in the ``id_bytes`` column."""
    return expr(
        f"unhex(array_join(transform({ids_col}, id -> lpad(hex(id), 2 * id_bytes, '0')), ''))"
    )
