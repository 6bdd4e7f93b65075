"""Linear algebra kernels on small dense matrices for the learned models."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Ratings whose products are summed per batch, few enough to fit in the CPU cache.
_RATINGS_PER_BATCH = 10_000

_FACTOR_MESSAGE_SCHEMA = pa.schema(
    {
        "block": "int32",
        "size": "int32",
        "planes": pa.list_(pa.binary()),
        "penalty": "double",
    }
)
_RECOMMENDATION_SCHEMA = pa.schema(
    {"user_id": pa.int64(), "movie_id": pa.int64(), "score": pa.float64()}
)


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _is_group_start(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``keys``."""
    columns = [batch[key].to_numpy() for key in keys]
    return np.append(
        True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )


def _rebatch_by_keys(batches: Batches, *keys: str) -> Batches:
    """Rebatch sorted input so that rows with equal ``keys`` are in the same batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_start = np.flatnonzero(_is_group_start(batch, *keys))[-1]
        if last_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_start)])
            pending = []
        pending.append(batch.slice(last_start))
    if pending:
        yield pa.concat_batches(pending)


def _solve_ridge(equations: np.ndarray, penalty: float | np.ndarray) -> np.ndarray:
    """Solve stacked normal equations whose last column is the right-hand side."""
    gram = equations[..., :-1] + penalty * np.eye(equations.shape[-2])
    return np.linalg.solve(gram, equations[..., -1:])[..., 0]


def fit_parts(batches: Batches, *, k: int, penalty: float) -> Batches:
    """Fit weights from votes sorted by user, part and movie, yielding one row per user, part and neighbour.

    Users with a single part get the final ``weight``. Users split across parts get the neighbour's partial normal
    ``equation`` over this part's movies, to be summed downstream.
    """
    for votes in _rebatch_by_keys(batches, "user_id", "part"):
        is_part_start = _is_group_start(votes, "user_id", "part")
        movie_idx, neighbour_idx = (
            _is_group_start(votes, "user_id", "movie_id").cumsum() - 1,
            votes["place"].to_numpy() - 1,
        )
        design = np.zeros((movie_idx[-1] + 1, k + 1))
        design[movie_idx, neighbour_idx] = votes["deviation"].to_numpy()
        design[movie_idx, k] = votes["own_deviation"].to_numpy()
        equations = np.stack(
            [
                part[:, :k].T @ part
                for part in np.split(design, movie_idx[is_part_start][1:])
            ]
        )

        edge_idx, first_vote_idx = np.unique(
            (is_part_start.cumsum() - 1) * k + neighbour_idx, return_index=True
        )
        edges = votes.select(
            ["user_id", "neighbour_id", "similarity", "place", "is_split"]
        ).take(first_vote_idx)
        is_split = edges["is_split"].to_numpy(zero_copy_only=False)
        offsets = np.append(0, is_split.cumsum() * (k + 1)).astype(np.int32)
        partial_equations = pa.ListArray.from_arrays(
            offsets, equations.reshape(-1, k + 1)[edge_idx[is_split]].ravel()
        )
        weights = pa.array(_solve_ridge(equations, penalty).ravel()[edge_idx])
        yield edges.append_column("weight", weights).append_column(
            "equation", partial_equations
        )


def fit_whole(votes: pa.RecordBatch, *, k: int, penalty: float) -> pa.RecordBatch:
    """Fit each neighbour's ``weight`` from a batch that holds all votes of its users, in any order."""
    votes = votes.sort_by([("user_id", "ascending"), ("movie_id", "ascending")])
    votes = votes.append_column("part", pa.repeat(0, len(votes)))
    fitted = fit_parts(
        [votes.append_column("is_split", pa.repeat(False, len(votes)))],
        k=k,
        penalty=penalty,
    )
    return pa.concat_batches(
        [
            edges.select(["user_id", "neighbour_id", "similarity", "weight"])
            for edges in fitted
        ]
    )


def fit_weights_from_partials(edges: pa.Table, *, penalty: float) -> pa.Table:
    """Fit the ``weight`` of each neighbour of one user from the normal equations summed over all parts."""
    equations = as_matrix(edges["equation"].combine_chunks())[
        :, np.append(edges["place"].to_numpy() - 1, -1)
    ]
    weights = pa.array(_solve_ridge(equations, penalty))
    return edges.select(["user_id", "neighbour_id", "similarity"]).append_column(
        "weight", weights
    )


def solve_moments(
    moments: pa.ListArray,
    offset_penalty: float,
    factor_penalty: float,
    per_rating_penalty: float,
) -> pa.Array:
    """Solve ridge regressions from the upper triangles of the Gram matrices of ``1, factors..., target``.

    Returns each regression's ``vector``, its penalty per rating, and its ``loss`` (squared error plus penalty).
    """
    packed = as_matrix(moments)
    size = math.isqrt(2 * packed.shape[1])
    rows, columns = np.triu_indices(size)
    gram = np.empty((len(packed), size, size))
    gram[:, rows, columns] = gram[:, columns, rows] = packed
    n_ratings = gram[:, 0, :1]
    targets = gram[:, :-1, -1]
    penalties = np.where(
        np.arange(size - 1) == 0,
        offset_penalty,
        factor_penalty + per_rating_penalty * n_ratings,
    )
    vectors = _solve_ridge(gram[:, :-1], penalties[..., None])
    result_columns = {
        "vector": pa.FixedSizeListArray.from_arrays(vectors.ravel(), size - 1).cast(
            pa.list_(pa.float64())
        ),
        "penalty_share": (penalties * vectors**2 / n_ratings).sum(axis=1),
        "loss": gram[:, -1, -1] - (vectors * targets).sum(axis=1),
    }
    return pa.record_batch(result_columns).to_struct_array()


def parcels(batches: Batches, *, key: str) -> Batches:
    """Pack each batch's ids and vectors into one ``block, size, planes, penalty`` message per block in ``targets``.

    Each byte plane holds the bytes of one significance, so ids and exponents compress well losslessly. The penalties
    of the ``n_sent`` ratings are only ever summed, so they are pre-aggregated before the shuffle.
    """
    for batch in filter(len, batches):
        n_targets = batch["targets"].value_lengths().to_numpy()
        blocks = batch["targets"].flatten().to_numpy()
        records = np.column_stack(
            [batch[key].to_numpy(), as_matrix(batch["vector"]).view(np.int64)]
        )
        penalty = (
            batch["penalty_share"].to_numpy()
            * batch["n_sent"].to_numpy()
            / np.maximum(n_targets, 1)
        )
        order = blocks.argsort(kind="stable")
        blocks, block_starts = np.unique(blocks[order], return_index=True)
        groups = np.split(np.arange(len(batch)).repeat(n_targets)[order], block_starts)[
            1:
        ]
        planes = (
            records[group].view(np.uint8).reshape(len(group), -1, 8).T
            for group in groups
        )
        compressed = [
            [
                pa.compress(plane.tobytes(), "zstd", asbytes=True)
                for plane in block_planes
            ]
            for block_planes in planes
        ]
        sizes = [len(group) for group in groups]
        penalties = [penalty[group].sum() for group in groups]
        yield pa.record_batch(
            [blocks, sizes, compressed, penalties], _FACTOR_MESSAGE_SCHEMA
        )


def _unpack_factor_messages(messages: pa.Table, width: int) -> np.ndarray:
    """Decode the ids and vectors of :func:`parcels` messages into rows of ``width`` 64-bit words."""
    planes = [
        np.frombuffer(
            b"".join(
                pa.decompress(plane, width * size, "zstd") for plane in compressed
            ),
            np.uint8,
        )
        for size, compressed in zip(
            messages["size"].to_pylist(), messages["planes"].to_pylist(), strict=True
        )
    ]
    records = np.concatenate(
        [message_planes.reshape(8, width, -1) for message_planes in planes], axis=2
    ).T
    return np.ascontiguousarray(records).view(np.int64)[..., 0]


def solve_block(
    ratings: pa.Table, messages: pa.Table, rank: int, penalties: tuple[float, ...]
) -> pa.Table:
    """Run :func:`solve_moments` for each row, using its ``partners`` and ``centred`` lists and the :func:`parcels` messages.

    Other columns pass through. The first row holds the block's total ``loss``, including the messages' penalties.
    """
    records = _unpack_factor_messages(messages, rank + 2)
    fixed_vectors = records[:, 1:].view(float)
    centred = pc.list_flatten(ratings["centred"]).to_numpy()
    partner_idx = pc.index_in(
        pc.list_flatten(ratings["partners"]).cast(pa.int64()), pa.array(records[:, 0])
    ).to_numpy()
    row_idx = np.arange(len(ratings)).repeat(
        pc.list_value_length(ratings["centred"]).to_numpy()
    )
    rows, columns = np.triu_indices(rank + 2)
    moments = np.zeros((len(ratings), len(rows)))
    for chunk in (
        slice(start, start + _RATINGS_PER_BATCH)
        for start in range(0, len(row_idx), _RATINGS_PER_BATCH)
    ):
        partner_vectors = fixed_vectors[partner_idx[chunk]].T
        starts = np.flatnonzero(np.diff(row_idx[chunk], prepend=-1))
        terms = np.stack(
            [
                np.ones(partner_vectors.shape[1]),
                *partner_vectors[1:],
                centred[chunk] - partner_vectors[0],
            ]
        )
        moments[row_idx[chunk][starts]] += np.add.reduceat(
            terms[rows] * terms[columns], starts, axis=1
        ).T
    solved = solve_moments(
        pa.FixedSizeListArray.from_arrays(moments.ravel(), len(rows)), *penalties
    )
    vector, penalty_share, row_loss = solved.flatten()
    loss = np.zeros(len(ratings))
    loss[0] = row_loss.to_numpy().sum() + messages["penalty"].to_numpy().sum()
    passthrough = {
        name: ratings[name]
        for name in ratings.column_names
        if name not in ("block", "partners", "centred")
    }
    return pa.table(
        passthrough | {"vector": vector, "penalty_share": penalty_share, "loss": loss}
    )


def top_n_in_block(users: pa.Table, movies: pa.Table, n: int) -> pa.Table:
    """Return ``user_id, movie_id, score`` for each user's top ``n`` movies in a block that score at least the user's ``bar``.

    ``movies`` has columns ``movie_id, movie_offset, movie_factors``. Movies in a user's ``rated`` list are excluded.
    """
    movies = movies.sort_by("movie_id")
    movie_ids = movies["movie_id"].to_numpy()
    recommendations = []
    movie_matrix = np.vstack(
        [as_matrix(movies["movie_factors"].combine_chunks()).T, movies["movie_offset"]]
    )
    for batch in filter(len, users.to_batches(max(1, 250_000 // len(movie_ids)))):
        scores = (
            np.column_stack([as_matrix(batch["user_factors"]), np.ones(len(batch))])
            @ movie_matrix
        )
        rated = batch["rated"]
        user_idx = np.arange(len(batch))
        rater_idx = np.repeat(user_idx, rated.value_lengths().to_numpy())
        scores[rater_idx, movie_ids.searchsorted(rated.flatten().to_numpy())] = -np.inf
        for _ in range(n):
            best = scores.argmax(axis=1)
            score = scores[user_idx, best]
            is_eligible = np.isfinite(score) & (score >= batch["bar"].to_numpy())
            if not is_eligible.any():
                break
            scores[user_idx, best] = -np.inf
            recommendations.append(
                pa.record_batch(
                    [batch["user_id"], movie_ids[best], score], _RECOMMENDATION_SCHEMA
                ).filter(is_eligible)
            )
    return pa.Table.from_batches(
        recommendations, _RECOMMENDATION_SCHEMA
    ).combine_chunks()
