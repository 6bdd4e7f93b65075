"""Final step of :mod:`tastemate.operators.components`, run on the few edges remaining after graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node in its connected component. Edges ``node, partner`` must appear in both directions."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, src_idx = np.unique(
        edges["node"].to_numpy().astype(np.int64), return_inverse=True
    )
    dst_idx = nodes.searchsorted(edges["partner"].to_numpy())
    parent = np.arange(len(nodes))
    while (parent[src_idx] != parent[dst_idx]).any():
        np.minimum.at(parent, parent[src_idx], parent[dst_idx])
        while (parent != parent[parent]).any():
            parent = parent[parent]
    yield pa.record_batch({"leader": nodes, "root": nodes[parent]})
