"""Task-local aggregation of neighbour votes. All votes for a (user, movie) pair must be in the same batch."""

from collections.abc import Callable, Mapping
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa

# A predicate over the vote columns, which are DataFrame columns or, inside a task, arrays.
VoteFilter = Callable[[Any], Any]


def vote_weights(votes: pa.RecordBatch) -> pa.RecordBatch:
    """Drop ``place`` and add ``weight``: each vote's similarity divided by its pair's total absolute similarity."""
    pair_no = _assign_pair_ids(votes)
    similarity = votes["similarity"].to_numpy()
    weights = similarity / np.bincount(pair_no, np.abs(similarity))[pair_no]
    return votes.drop_columns("place").append_column("weight", pa.array(weights))


def vote_means(
    votes: pa.RecordBatch, filters: Mapping[str, VoteFilter], min_weight: float
) -> pa.RecordBatch:
    """Aggregate the votes of each pair into ``x_deviation`` and ``x_support`` for each filter ``x``.

    The deviation is a weighted mean, and is null if the total weight is at most ``min_weight``.
    """
    pair_no = _assign_pair_ids(votes)
    columns = {name: votes[name].to_numpy() for name in votes.column_names}
    row_per_pair = np.empty(pair_no.max() + 1, np.int64)
    row_per_pair[pair_no] = np.arange(len(pair_no))
    means = {name: columns[name][row_per_pair] for name in ("user_id", "movie_id")}
    for name, predicate in filters.items():
        indices = np.flatnonzero(predicate(columns))
        similarity = columns["similarity"][indices]
        terms = similarity * columns["deviation"][indices], np.abs(similarity), None
        dot, weight, support = (
            np.bincount(pair_no[indices], term, len(row_per_pair)) for term in terms
        )
        has_low_weight = weight <= min_weight
        means[f"{name}_deviation"] = pa.array(
            dot / np.where(has_low_weight, 1.0, weight), mask=has_low_weight
        )
        means[f"{name}_support"] = support
    return pa.record_batch(means)


def _assign_pair_ids(votes: pa.RecordBatch) -> np.ndarray:
    """Return a contiguous, 0-based id for each vote's (user, movie) pair."""
    (user_codes, _), (movie_codes, movie_ids) = (
        pd.factorize(votes[name].to_numpy()) for name in ("user_id", "movie_id")
    )
    return pd.factorize(user_codes * len(movie_ids) + movie_codes)[0]
