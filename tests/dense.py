"""Brute-force reference implementation of the rating model, comparing all user pairs with dense arrays."""

from collections.abc import Iterable, Iterator

import numpy as np

Rating = tuple[int, int, float]


class DenseModel:
    def __init__(self, ratings: Iterable[Rating]):
        ratings = list(ratings)
        self.users = sorted({r[0] for r in ratings})
        self.movies = sorted({r[1] for r in ratings})
        self.user_no = {user: index for index, user in enumerate(self.users)}
        self.movie_no = {movie: index for index, movie in enumerate(self.movies)}
        self.stars = np.full((len(self.users), len(self.movies)), np.nan)
        for user, movie, rating in ratings:
            self.stars[self.user_no[user], self.movie_no[movie]] = rating
        self.rated = ~np.isnan(self.stars)
        self.means, self.global_mean = np.nanmean(self.stars, axis=1), np.nanmean(
            self.stars
        )
        means = self.means[:, None]
        centered = np.nan_to_num(self.stars - means)
        centered[np.abs(centered) < 1e-12] = 0
        self.deviations = centered / np.where(
            centered > 0, 5 - means, np.where(centered < 0, means - 1, 1)
        )

    def cosine(self) -> np.ndarray:
        norms = np.linalg.norm(self.deviations, axis=1, keepdims=True)
        unit_vectors = self.deviations / np.where(norms > 0, norms, 1)
        return (unit_vectors @ unit_vectors.T).round(9)

    def likes(self) -> np.ndarray:
        sorted_values = np.sort(self.deviations[self.rated].round(9))
        return (
            self.rated
            & (self.deviations.round(9) > sorted_values[int(0.6 * len(sorted_values))])
        ).astype(float)

    def jaccard(self) -> np.ndarray:
        likes = self.likes()
        intersection = likes @ likes.T
        sizes = likes.sum(axis=1)
        return intersection / np.maximum(sizes[:, None] + sizes - intersection, 1)

    def overlap(self) -> np.ndarray:
        return self.rated.astype(float) @ self.rated.T

    def places(
        self, similarity: np.ndarray, include_self: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the similarities (diagonal zeroed unless ``include_self``) and their descending ranks per user."""
        similarity = (
            similarity if include_self else similarity - np.diag(np.diag(similarity))
        )
        return similarity, np.argsort(np.argsort(-similarity, kind="stable")) + 1

    def nearest(
        self, similarity: np.ndarray, k: int, include_self: bool = False
    ) -> np.ndarray:
        similarity, ranks = self.places(similarity, include_self)
        return np.where(ranks <= k, similarity, 0)

    def edges(
        self, similarity: np.ndarray, k: int, include_self: bool = False
    ) -> Iterator[tuple]:
        """Yield ``(user_id, neighbour_id, similarity, place)`` for each top-k neighbour with nonzero similarity."""
        similarity, ranks = self.places(similarity, include_self)
        for u, v in zip(*np.nonzero((ranks <= k) & (similarity != 0)), strict=True):
            yield self.users[u], self.users[v], similarity[u, v], ranks[u, v]

    def predict(self, weights: np.ndarray, user: int, movie: int) -> float:
        if user not in self.user_no:
            return self.global_mean
        mean = self.means[self.user_no[user]]
        if movie not in self.movie_no:
            return mean
        rater_weights = (
            weights[self.user_no[user]] * self.rated[:, self.movie_no[movie]]
        )
        weight_sum = np.abs(rater_weights).sum()
        deviation = (
            rater_weights @ self.deviations[:, self.movie_no[movie]] / weight_sum
            if weight_sum > 0.0001
            else 0
        )
        return mean + deviation * (5 - mean if deviation > 0 else mean - 1)

    def candidates(self, weights: np.ndarray) -> Iterator[tuple[int, int, float, int]]:
        """Yield ``(user_id, movie_id, prediction, n_support)`` for movies rated by a neighbour but not by the user."""
        support = (weights != 0).astype(int) @ self.rated
        for u, i in zip(*np.nonzero(support * ~self.rated), strict=True):
            user, movie = self.users[u], self.movies[i]
            yield user, movie, self.predict(weights, user, movie), support[u, i]


def top_n_per_group(rows: Iterable[tuple], sort_key, n: int) -> Iterator[tuple]:
    """Group rows by their first field and yield the top ``n`` of each, with the rank inserted after the group key."""
    counts: dict[int, int] = {}
    for group_key, *rest in sorted(rows, key=sort_key):
        counts[group_key] = counts.get(group_key, 0) + 1
        if counts[group_key] <= n:
            yield group_key, counts[group_key], *rest
