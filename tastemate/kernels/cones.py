"""Geometry kernels for :mod:`tastemate.operators.cones`, on batches of low-dimensional dense vectors."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemate.kernels.linear import as_matrix
from tastemate.kernels.scoring import Score

# Number of vector-cone pairs per chunk.
_CELLS_PER_CHUNK = 250_000

# Tolerances that exceed the rounding error of an angle and of a dot product of unit vectors.
_ANGLE_ERROR, _SUM_ERROR = 1e-6, 1e-12


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def find_nearest_axes(vectors: pa.ListArray, axes: np.ndarray) -> pa.Array:
    """Return each vector's nearest ``axis`` by angle and their ``cosine`` similarity."""
    unit_vectors = normalize_vectors(as_matrix(vectors))
    chunks = np.array_split(
        unit_vectors, 1 + len(unit_vectors) * len(axes) // _CELLS_PER_CHUNK
    )
    nearest = np.concatenate([(chunk @ axes.T).argmax(axis=1) for chunk in chunks])
    return pa.record_batch(
        {"axis": nearest, "cosine": (unit_vectors * axes[nearest]).sum(axis=1)}
    ).to_struct_array()


class ConeBounds(NamedTuple):
    """Bounds on the members of each cone, stored as arrays with one row per cone.

    Attributes:
        cone: The cone id.
        size: The number of members.
        axis: The cone's axis as a unit vector.
        cosine: The cosine of the largest angle between the axis and a member.
        length: The largest norm of any member.
        low: The minimum of each coordinate.
        high: The maximum of each coordinate.
        mean: The centroid of the members.
        described: The minimum of each additional member attribute, keyed by column name.
    """

    cone: np.ndarray
    size: np.ndarray
    axis: np.ndarray
    cosine: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    described: Mapping[str, np.ndarray]

    def most_promising(
        self, measure: Score, min_members: int, rows: pa.StructArray
    ) -> pa.ListArray:
        """For each row, select cones by descending centroid score until they hold at least ``min_members`` in total."""

        def select_cones(vectors: np.ndarray, attributes: dict) -> np.ndarray:
            scores = measure(attributes | {"dot": vectors @ self.mean.T})
            selected = np.zeros(scores.shape, bool)
            pending_rows = np.arange(len(scores))
            member_counts = np.zeros(len(scores))
            while len(pending_rows):
                best = scores[pending_rows].argmax(axis=1)
                selected[pending_rows, best], scores[pending_rows, best] = True, -np.inf
                member_counts[pending_rows] += self.size[best]
                pending_rows = pending_rows[member_counts[pending_rows] < min_members]
            return selected

        return self._listed(rows, select_cones)

    def within_reach(self, measure: Score, rows: pa.StructArray) -> pa.ListArray:
        """For each row, select cones whose score upper bound meets its ``bar``, or none if they hold over half of all members."""
        half_angle = np.arccos(self.cosine.clip(-1, 1)) + _ANGLE_ERROR

        def select_cones(vectors: np.ndarray, attributes: dict) -> np.ndarray:
            cosine = (normalize_vectors(vectors) @ self.axis.T).clip(-1, 1)
            boundary_cosine = cosine * np.cos(half_angle) + np.sqrt(
                1 - cosine**2
            ) * np.sin(half_angle)
            max_cosine = np.where(
                (cosine >= np.cos(half_angle)) | (half_angle >= np.pi),
                1,
                boundary_cosine.clip(0),
            )
            angle_bound = (
                np.linalg.norm(vectors, axis=1, keepdims=True)
                * self.length
                * max_cosine
            )
            box_bound = (
                vectors.clip(0) @ self.high.T + vectors.clip(None, 0) @ self.low.T
            )
            selected = (
                measure(
                    attributes
                    | {"dot": np.minimum(angle_bound, box_bound) + _SUM_ERROR}
                )
                >= attributes["bar"]
            )
            return selected & (selected @ self.size <= self.size.sum() / 2)[:, None]

        return self._listed(rows, select_cones)

    def _listed(
        self,
        rows: pa.StructArray,
        select_cones: Callable[[np.ndarray, dict], np.ndarray],
    ) -> pa.ListArray:
        cone_lists = []
        for batch in pa.Table.from_struct_array(rows).to_batches(
            1 + _CELLS_PER_CHUNK // len(self.cone)
        ):
            row_attributes = {
                name: np.asarray(batch[name])[:, None]
                for name in batch.column_names
                if name != "vector"
            }
            selected = select_cones(
                as_matrix(batch["vector"]), row_attributes | self.described
            )
            offsets = np.append(0, selected.sum(axis=1).cumsum()).astype(np.int32)
            cone_lists.append(
                pa.ListArray.from_arrays(offsets, self.cone[np.nonzero(selected)[1]])
            )
        return pa.concat_arrays(cone_lists)
