"""Compare queries with dense-array reference implementations that use neither Spark nor the library's SQL."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from tastemate.plans.catalog import QUERIES
from tests.compare import assert_rows_equal, run_subtests
from tests.dense import DenseModel, top_n_per_group
from tests.samples import (
    generate_edge_case_tables,
    generate_random_ratings,
    write_tables,
)


def is_valid(row: tuple) -> bool:
    return None not in row[:3] and 1 <= row[2] <= 5


def newest(rating_log) -> list[tuple]:
    sorted_rows = sorted(
        filter(is_valid, rating_log), key=lambda row: (row[3] or datetime.min, row[2])
    )
    return list({row[:2]: row[:3] for row in sorted_rows}.values())


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def band(count: int) -> int:
    return 10 ** (len(str(count)) - 1) if count else 0


def mae(dense: DenseModel, weights: np.ndarray, test: list[tuple]) -> float:
    return np.mean(
        [
            abs(rating - dense.predict(weights, user, movie))
            for user, movie, rating in test
        ]
    )


def build_model_with_new_user(
    ratings: list[tuple], profile: dict[int, float]
) -> tuple[DenseModel, int]:
    """Add the profile as a new user with the highest ID and return the resulting model and that ID."""
    new_user = max(user for user, _, _ in ratings) + 1
    return (
        DenseModel(
            ratings
            + [(new_user, movie, rating) for movie, rating in profile.items() if rating]
        ),
        new_user,
    )


def compute_profile_recommendations(ratings: list[tuple], profile: dict[int, float]):
    dense, new_user = build_model_with_new_user(ratings, profile)
    for k in (30, 300):
        weights = dense.nearest(dense.cosine(), k, include_self=True)
        unrated = [
            (k, movie, dense.predict(weights, new_user, movie))
            for movie, rating in profile.items()
            if not rating
        ]
        yield from top_n_per_group(unrated, lambda row: (-round(row[2], 9), row[1]), 5)


class ReferenceQueries:
    """Reference implementations. Each public method returns the expected rows for the query of the same name."""

    def __init__(self):
        self.delivered = generate_random_ratings(2, 60, 20, 9)
        self.sheet = {n: float(n % 2 * (1 + n % 5)) for n in range(1, 24)}
        self.tables = generate_edge_case_tables() | {
            "rating_lines": [
                (n, "a", "train", "\t".join(map(str, row)))
                for n, row in enumerate(self.delivered)
            ],
            "profile_lines": [
                (movie, "b", f"{movie},Film {movie},{rating}")
                for movie, rating in self.sheet.items()
            ],
        }
        self.train, self.test = newest(self.tables["ratings"]), newest(
            self.tables["holdout_ratings"]
        )
        self.dense, self.titles = DenseModel(self.train), dict(self.tables["movies"])
        self.cosine = self.dense.cosine()
        self.knn = self.dense.nearest(self.cosine, 30)
        self.n_rated, self.n_raters = (
            Counter(row[col_idx] for row in self.train) for col_idx in (0, 1)
        )

    def _sheets(self) -> dict[int, dict[int, float]]:
        profiles = defaultdict(dict)
        for profile_id, movie, rating in self.tables["newcomer_sheets"]:
            if is_valid((profile_id, movie, 1 if rating == 0 else rating)):
                profiles[profile_id][movie] = max(
                    rating, profiles[profile_id].get(movie, 0)
                )
        return profiles

    def _votes(self, weights: np.ndarray, user: int, movie: int) -> np.ndarray:
        if user not in self.n_rated or movie not in self.n_raters:
            return np.zeros(1)
        return (
            weights[self.dense.user_no[user]]
            * self.dense.rated[:, self.dense.movie_no[movie]]
        )

    def _lists(self, min_support: int = 1) -> list[tuple]:
        candidates = (
            c
            for c in self.dense.candidates(self.knn)
            if c[1] in self.titles and c[3] >= min_support
        )
        return list(top_n_per_group(candidates, lambda c: (-round(c[2], 9), c[1]), 5))

    def _with_sizes(self, labels: list[int]) -> list[tuple]:
        return [
            (user, label, labels.count(label))
            for user, label in zip(self.dense.users, labels, strict=True)
        ]

    def neighbour_components(self):
        adjacency = self.dense.nearest(self.cosine, 10) > 0
        reachable = adjacency & adjacency.T | np.eye(len(adjacency), dtype=bool)
        for _ in range(8):
            reachable = reachable @ reachable
        return self._with_sizes(
            [self.dense.users[root_idx] for root_idx in reachable.argmax(axis=1)]
        )

    def neighbour_influence(self):
        weights = self.knn.clip(0)
        transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
        scores = np.full(len(weights), 1 / len(weights))
        for _ in range(20):
            scores = 0.15 / len(weights) + 0.85 * scores @ (
                transitions / transitions.sum(axis=1, keepdims=True)
            )
        return zip(self.dense.users, scores, (weights > 0).sum(axis=0), strict=True)

    def taste_communities(self):
        labels, adjacency = self.dense.users, (self.knn > 0) | np.eye(
            len(self.knn), dtype=bool
        )
        for _ in range(10):
            neighbour_labels = [
                sorted(labels[neighbour] for neighbour in np.flatnonzero(mask))
                for mask in adjacency
            ]
            labels = [
                max(candidates, key=candidates.count) for candidates in neighbour_labels
            ]
        return self._with_sizes(labels)

    def knn_cross_validation(self):
        for fold, test in group_rows(
            self.train, lambda row: (row[0] + 2 * row[1]) % 5
        ).items():
            dense = DenseModel(row for row in self.train if row not in test)
            yield from (
                (fold, k, len(test), mae(dense, dense.nearest(dense.cosine(), k), test))
                for k in (10, 30, 100)
            )

    def temporal_backtest(self):
        timestamped = [
            row for row in self.tables["ratings"] if is_valid(row) and row[3]
        ]
        quarters = group_rows(
            timestamped,
            lambda row: date(row[3].year, (row[3].month - 1) // 3 * 3 + 1, 1),
        )
        for start in sorted(quarters)[-4:]:
            train = newest(row for row in timestamped if row[3].date() < start)
            test = newest(quarters[start])
            dense = DenseModel(train)
            yield start, len(train), len(test), mae(
                dense, dense.nearest(dense.cosine(), 30), test
            )

    def lowest_k_search(self):
        errors = {
            k: mae(self.dense, self.dense.nearest(self.cosine, k), self.test)
            for k in range(1, 201)
        }
        lowest_k = next((k for k, error in errors.items() if error < 0.7669), None)
        return [(k, error, k == lowest_k) for k, error in errors.items()]

    def knn_variant_comparison(self):
        for skip_zero_deviations in (True, False):
            dense = DenseModel(self.train)
            dense.rated &= (abs(dense.deviations) > 0.00001) | (
                not skip_zero_deviations
            )
            for include_self in (True, False):
                yield include_self, skip_zero_deviations, mae(
                    dense, dense.nearest(self.cosine, 200, include_self), self.test
                )

    def min_overlap_sweep(self):
        for n_common in (1, 2, 3, 5):
            weights = self.dense.nearest(
                self.cosine * (self.dense.overlap() >= n_common), 30
            )
            covered = [
                abs(self._votes(weights, *row[:2])).sum() > 0.0001 for row in self.test
            ]
            yield n_common, mae(self.dense, weights, self.test), sum(covered)

    def error_by_activity(self):
        buckets = group_rows(
            self.test,
            lambda row: (band(self.n_rated[row[0]]), band(self.n_raters[row[1]])),
        )
        return [
            (*key, len(rows), mae(self.dense, self.knn, rows))
            for key, rows in buckets.items()
        ]

    def error_by_support(self):
        for n, rows in group_rows(
            self.test, lambda row: np.count_nonzero(self._votes(self.knn, *row[:2]))
        ).items():
            yield n, len(rows), mae(self.dense, self.knn, rows), mae(
                self.dense, 0 * self.knn, rows
            )

    def recommend_newcomers(self):
        return [
            (profile_id, *row)
            for profile_id, profile in self._sheets().items()
            for row in compute_profile_recommendations(self.train, profile)
        ]

    def personal_recommendation_job(self):
        return [
            (*row[:3], f"Film {row[2]}", row[3])
            for row in compute_profile_recommendations(self.delivered, self.sheet)
        ]

    def newcomer_neighbours(self):
        for profile_id, profile in self._sheets().items():
            dense, new_user = build_model_with_new_user(self.train, profile)
            others = zip(
                self.dense.users,
                dense.cosine()[-1],
                dense.overlap()[-1].astype(int),
                strict=False,
            )
            similar = [
                (profile_id, *other)
                for other in others
                if other[1] > 0 and new_user in dense.users
            ]
            yield from top_n_per_group(similar, lambda row: (-row[2], row[1]), 30)

    def recommend_well_supported(self):
        return self._lists(min_support=3)

    def recommendation_exposure(self):
        exposure = Counter(row[2] for row in self._lists())
        for key, movies in group_rows(
            self.titles, lambda movie: band(self.n_raters[movie])
        ).items():
            counts = np.array([exposure[movie] for movie in movies])
            yield key, len(counts), np.count_nonzero(
                counts
            ), counts.sum(), counts.max(), np.mean(counts > 0)

    def recommendation_hit_rate(self):
        relevant = {row[:2] for row in self.test if row[2] >= 4} - {
            row[:2] for row in self.train
        }
        relevant_counts = Counter(user for user, _ in relevant)
        ranked = self._lists()
        for k in range(1, 6):
            hit_counts = Counter(
                user
                for user, rank, movie, *_ in ranked
                if rank <= k and (user, movie) in relevant
            )
            hits = np.array([hit_counts[user] for user in relevant_counts])
            recall = np.mean(hits / list(relevant_counts.values()))
            yield k, len(hits), hits.sum(), np.mean(hits > 0), hits.mean() / k, recall

    def rank_requests(self):
        requests = {row[:3] for row in self.tables["score_requests"] if None not in row}
        scored = [
            (row[:2], row[2], self.dense.predict(self.knn, *row[1:]))
            for row in requests
        ]
        ranked = top_n_per_group(
            scored, lambda row: (-round(row[2], 9), row[1]), len(scored)
        )
        return [
            (*request_key, movie, prediction, rank)
            for request_key, rank, movie, prediction in ranked
        ]

    def holdout_audit(self):
        def classify_pair(pair: tuple) -> str:
            statuses = [["unknown_both", "unknown_user"], ["unknown_movie", "known"]]
            in_training = any(row[:2] == pair for row in self.train)
            return (
                "also_in_training"
                if in_training
                else statuses[pair[0] in self.n_rated][pair[1] in self.n_raters]
            )

        for status, pairs in group_rows(
            (row[:2] for row in self.test), classify_pair
        ).items():
            users, movies = zip(*pairs, strict=True)
            rater_counts = [
                sum(self.n_raters[movie] for movie in movie_ids)
                for movie_ids in (set(movies), movies)
            ]
            yield status, len(pairs), len(set(users)), len(set(movies)), *rater_counts

    def knn_storage(self):
        for k in (10, 30, 50, 100, 200, 400, 800, 943):
            weights = self.dense.nearest(self.cosine, k, include_self=True)
            n_edges = (weights != 0).sum(axis=1)
            reserved_bytes = 16 * len(weights) * min(k, len(weights))
            yield k, reserved_bytes, n_edges.sum(), (
                weights < 0
            ).sum(), 16 * n_edges.sum(), (n_edges == k).sum()

    def similarity_checksum(self):
        upper = np.triu(self.cosine)
        return [
            (
                self.dense.deviations.sum(),
                upper.sum(),
                abs(upper).sum(),
                (upper > 0).sum(),
                (upper < 0).sum(),
            )
        ]

    def similarity_by_overlap(self):
        pairs = np.triu_indices(len(self.cosine), 1)
        overlap = self.dense.overlap()[pairs].astype(int)
        for n_common in np.unique(overlap):
            scores = self.cosine[pairs][overlap == n_common]
            yield n_common, len(scores), (scores > 0).sum(), (scores < 0).sum(), abs(
                scores
            ).mean()

    def similar_movies(self):
        movies = self.dense.movies
        rated = self.dense.rated.astype(int)
        unit_vectors = self.dense.deviations / np.linalg.norm(
            self.dense.deviations, axis=0
        ).clip(1e-100)
        cosine = (unit_vectors.T @ unit_vectors).round(9)
        overlap = rated.T @ rated
        pairs = [
            (a, b)
            for a, b in np.argwhere(cosine > 0)
            if a != b and {movies[a], movies[b]} <= set(self.titles)
        ]
        rows = [
            (movies[a], movies[b], self.titles[movies[b]], cosine[a, b], overlap[a, b])
            for a, b in pairs
        ]
        return top_n_per_group(rows, lambda row: (-row[3], row[1]), 10)


def test_queries_match_dense_reference(spark, tmp_path, subtests: pytest.Subtests):
    reference = ReferenceQueries()
    data_dir = write_tables(tmp_path, **reference.tables)

    def check_query(name: str) -> None:
        expected = list(getattr(reference, name)())
        assert expected
        assert_rows_equal(QUERIES[name](spark, data_dir), expected)

    run_subtests(
        subtests,
        check_query,
        [name for name in vars(ReferenceQueries) if not name.startswith("_")],
    )
