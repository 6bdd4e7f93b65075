"""Prediction error as a function of neighbourhood size."""

import numpy as np
import pandas as pd
import pyarrow as pa

from tastemate.kernels.scoring import denormalize_rating


def error_changes(votes: pa.RecordBatch) -> pa.RecordBatch:
    """Return ``k, change``: the change in total absolute error over the user-movie pairs from adding the k-th neighbour."""
    votes = votes.sort_by(
        [(name, "ascending") for name in ("user_id", "movie_id", "place")]
    )
    columns = (
        "user_id",
        "movie_id",
        "place",
        "similarity",
        "deviation",
        "actual",
        "baseline",
    )
    user, movie, rank, similarity, deviation, actual, baseline = (
        votes[name].to_numpy() for name in columns
    )
    is_first = np.append(True, (user[1:] != user[:-1]) | (movie[1:] != movie[:-1]))
    terms = pd.DataFrame({"dot": similarity * deviation, "weight": np.abs(similarity)})
    dot, weight = terms.groupby(is_first.cumsum(), sort=False).cumsum().to_numpy().T
    error = np.abs(actual - denormalize_rating(baseline, dot, weight))
    previous_error = np.where(is_first, np.abs(actual - baseline), np.roll(error, 1))
    rank_idx, k_values = pd.factorize(rank)
    return pa.record_batch(
        {
            "k": k_values.astype(np.int32),
            "change": np.bincount(rank_idx, error - previous_error),
        }
    )
