"""Aggregates between user classes, computed as dense matrix products; see :mod:`tastemate.operators.classes`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tastemate.kernels.blocks import STATS_COLUMNS
from tastemate.kernels.scoring import Score, cosine

VOTES_SCHEMA = "content binary, key bigint, weight double, weighted double"
STATS_SCHEMA = ", ".join(
    f"{name} {'bigint' if name.startswith('n_') else 'double'}"
    for name in STATS_COLUMNS
)

# Maximum class pairs and columns per step, small enough to fit in the CPU cache.
_STEP_PAIRS, _STEP_COLUMNS = 32_768, 1_024


class ClassArrays:
    """The columns of a class table as NumPy arrays. ``rated`` is 1 where ``vector`` has a value."""

    def __init__(self, table: pa.Table):
        self.table = table
        self.size = table["size"].to_numpy()
        self.n_members = table["n_members"].to_numpy() * 1.0
        vector = self.matrix("vector")
        self.vector = np.nan_to_num(vector)
        self.rated = 1.0 - np.isnan(vector)

    def matrix(self, name: str) -> np.ndarray:
        return (
            self.table[name]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(self.table), -1)
        )


def _iter_score_blocks(
    score: Score, rows: ClassArrays, columns: ClassArrays
) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
    """Yield each block's row slice, column slice, ``n_terms`` and scores. A mixed class's score is an unrounded mean."""
    is_mixed = columns.table["is_mixed"].to_numpy()
    n_columns = min(len(columns.size), _STEP_COLUMNS)
    for col_slice in (
        slice(start, start + n_columns)
        for start in range(0, len(columns.size), n_columns)
    ):
        vector = columns.vector[col_slice].T.copy()
        rated = columns.rated[col_slice].T.copy()
        mixed_idx, n_rows = (
            np.flatnonzero(is_mixed[col_slice]),
            _STEP_PAIRS // n_columns,
        )
        for row_slice in (
            slice(start, start + n_rows) for start in range(0, len(rows.size), n_rows)
        ):
            cells = {
                "dot": rows.vector[row_slice] @ vector,
                "n_terms": rows.rated[row_slice] @ rated,
                "row": 0,
                "col": 1,
            }
            scores = score(
                cells
                | {
                    "left_size": rows.size[row_slice, None],
                    "right_size": columns.size[col_slice],
                }
            )
            is_missing = np.isnan(scores)
            scores[:, mixed_idx] = cells["dot"][:, mixed_idx]
            scores[is_missing] = 0
            yield row_slice, col_slice, cells["n_terms"], scores


def class_votes(
    score: Score, keys: list[int], row_table: pa.Table, column_table: pa.Table
) -> Iterator[pa.RecordBatch]:
    """For each row class and key, sum the absolute scores of the key's raters and their score-weighted ``opinions``."""
    rows = ClassArrays(row_table)
    columns = ClassArrays(column_table)
    rater_counts = columns.rated * columns.n_members[:, None]
    opinions = columns.matrix("opinions")
    weight, weighted_sum = np.zeros((2, *rows.vector.shape))
    for row_slice, col_slice, _, scores in _iter_score_blocks(score, rows, columns):
        weight[row_slice] += np.abs(scores) @ rater_counts[col_slice]
        weighted_sum[row_slice] += scores @ opinions[col_slice]
    content = row_table["content"].combine_chunks()
    for key, *totals in zip(keys, weight.T, weighted_sum.T):
        yield pa.record_batch(
            [content, np.full(len(content), key), *totals],
            ["content", "key", "weight", "weighted"],
        )


def class_tally(
    row_table: pa.Table, column_table: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Compute cosine similarity statistics over ordered pairs. Self-pairs are subtracted in each row's first tile."""
    rows = ClassArrays(row_table)
    columns = ClassArrays(column_table)
    totals = np.zeros((rows.vector.shape[1] + 1, len(STATS_COLUMNS) - 1))

    def iter_stats(scores: np.ndarray, mask: np.ndarray) -> Iterator[np.ndarray]:
        scores = scores * mask
        return (
            stat.astype(float, copy=False)
            for stat in (mask, scores > 0, scores < 0, scores, np.abs(scores))
        )

    for row_slice, col_slice, n_terms, scores in _iter_score_blocks(
        cosine, rows, columns
    ):
        row_counts, col_counts = rows.n_members[row_slice], columns.n_members[col_slice]
        for n_common in range(max(int(n_terms.min()), 1), int(n_terms.max()) + 1):
            totals[n_common] += [
                row_counts @ stat @ col_counts
                for stat in iter_stats(scores, n_terms == n_common)
            ]

    self_scores = cosine({"dot": (rows.vector**2).sum(axis=1)})
    n_self_pairs = rows.n_members * row_table["is_first_tile"].to_numpy()
    for n_common in range(1, len(totals)):
        totals[n_common] -= [
            stat @ n_self_pairs
            for stat in iter_stats(self_scores, rows.rated.sum(axis=1) == n_common)
        ]
    yield pa.record_batch(
        [np.arange(len(totals)), *totals.T[:3].astype(np.int64), *totals.T[3:]],
        list(STATS_COLUMNS),
    )
