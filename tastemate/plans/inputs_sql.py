"""Shared DuckDB SQL fragments for this package. They favour readability over performance."""

SWEEP_SIZES = "(SELECT unnest([10, 30, 50, 100, 200, 400, 800, 943]) AS k)"
HAS_IDS = "user_id IS NOT NULL AND movie_id IS NOT NULL"


def valid_ratings_sql(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE {HAS_IDS} AND rating BETWEEN 1 AND 5)"


def latest(table: str, order_by: str = "rated_at DESC NULLS LAST, rating DESC") -> str:
    return f"""(SELECT * FROM {valid_ratings_sql(table)}
                QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY {order_by}) = 1)"""


def band(count_col: str) -> str:
    return f"CASE WHEN {count_col} > 0 THEN (10 ** floor(log10({count_col} + 0.5)))::BIGINT ELSE 0 END"


TRAINING = latest("ratings")
HOLDOUT = f"(SELECT user_id, movie_id, rating FROM {latest('holdout_ratings')})"
EVENTS = f"(SELECT DISTINCT * FROM rating_events WHERE {HAS_IDS} AND (rating = 0 OR rating BETWEEN 1 AND 5))"
MERGED_RATINGS = f"""(
    SELECT * FROM (
        SELECT * FROM (FROM {valid_ratings_sql("ratings")} UNION ALL BY NAME FROM {EVENTS})
        QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id
            ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1)
    WHERE rating > 0)"""
SHEETS = """(SELECT sheet_id, movie_id, max(rating) AS rating FROM newcomer_sheets
             WHERE movie_id IS NOT NULL AND (rating = 0 OR rating BETWEEN 1 AND 5) GROUP BY ALL)"""


def deviations(ratings: str) -> str:
    """Return SQL for ratings with the user mean ``m``, normalized deviation ``d`` and L2-normalized weight ``w``."""
    return f"""(
        SELECT *, coalesce(d / nullif(sqrt(sum(d * d) OVER (PARTITION BY user_id)), 0), 0) AS w
        FROM (
            SELECT *, CASE WHEN is_constant THEN 0
                           WHEN rating > m THEN (rating - m) / (5 - m)
                           WHEN rating < m THEN (rating - m) / (m - 1) ELSE 0 END AS d
            FROM (
                SELECT user_id, movie_id, rating, avg(rating) OVER own AS m,
                       min(rating) OVER own = max(rating) OVER own AS is_constant
                FROM {ratings} WINDOW own AS (PARTITION BY user_id))))"""


def model(training_set: str = TRAINING) -> str:
    """Return the shared CTEs: ``dev``, ``users``, ``likes``, and ``cosine`` and ``jaccard`` keyed by ``(u, v)``."""
    return f"""
    WITH dev AS {deviations(training_set)},
    users AS (
        SELECT user_id, count(*) AS n_ratings, min(m) AS m, sqrt(sum(d * d)) AS norm FROM dev GROUP BY ALL),
    cosine AS (
        SELECT a.user_id AS u, b.user_id AS v, round(sum(a.w * b.w), 9) + 0.0 AS s, count(*) AS n_common
        FROM dev a JOIN dev b USING (movie_id) GROUP BY ALL),
    threshold AS (
        SELECT round(d, 9) AS t FROM dev
        QUALIFY row_number() OVER (ORDER BY d) = floor(0.6 * count(*) OVER ()) + 1),
    likes AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS n_liked
        FROM dev WHERE round(d, 9) > (SELECT t FROM threshold)),
    jaccard AS (
        SELECT a.user_id AS u, b.user_id AS v, count(*) AS n_both,
               min(a.n_liked + b.n_liked) - n_both AS n_either, n_both / n_either AS s
        FROM likes a JOIN likes b USING (movie_id) WHERE a.user_id != b.user_id GROUP BY u, v)"""


def ranked_similarities_sql(
    similarities: str, n_users: str = "(SELECT count(*) FROM users)"
) -> str:
    """Return SQL ranking each user's non-zero similarities as ``place``. Negative ones count back from ``n_users``."""
    return f"""(
        SELECT *, CASE WHEN s > 0 THEN row_number() OVER (PARTITION BY u ORDER BY s DESC, v)
                       ELSE {n_users} + 1 - row_number() OVER (PARTITION BY u ORDER BY s, v DESC) END AS place
        FROM {similarities} WHERE s != 0)"""


def nearest(
    k: int = 30, condition: str = "u != v", similarities: str = "cosine"
) -> str:
    return f"(FROM {ranked_similarities_sql(f'(FROM {similarities} WHERE {condition})')} WHERE place <= {k})"


def denormalize_rating_sql(mean: str, deviation: str) -> str:
    return f"{mean} + {deviation} * CASE WHEN {deviation} > 0 THEN 5 - {mean} ELSE {mean} - 1 END"


def predictions_sql(
    edges: str, targets: str = HOLDOUT, counts: str = "true", min_weight: float = 0.0001
) -> str:
    """Return SQL that adds ``baseline, weight, n_support, expected, prediction`` to distinct ``targets``.

    ``counts`` is the SQL predicate that selects which neighbour ratings contribute.
    """
    return f"""(
        WITH wanted AS MATERIALIZED {targets},
        votes AS (
            SELECT t.user_id, t.movie_id, e.*, r.d
            FROM (SELECT DISTINCT user_id, movie_id FROM wanted) t
            JOIN dev r USING (movie_id) JOIN {edges} e ON e.u = t.user_id AND e.v = r.user_id),
        tallied AS (
            SELECT wanted.*, sum(s * d) FILTER ({counts}) AS pull, count(s) FILTER ({counts}) AS n_support,
                   coalesce(sum(abs(s)) FILTER ({counts}), 0) AS weight
            FROM wanted LEFT JOIN votes USING (user_id, movie_id) GROUP BY ALL)
        SELECT *, {denormalize_rating_sql("baseline", "expected")} AS prediction
        FROM (
            SELECT tallied.*, coalesce(m, (SELECT avg(rating) FROM dev)) AS baseline,
                   CASE WHEN weight > {min_weight} THEN pull / weight ELSE 0 END AS expected
            FROM tallied LEFT JOIN users USING (user_id)))"""


def cross_join_values_sql(col_name: str, values: str, targets: str = HOLDOUT) -> str:
    """Return SQL that cross joins ``targets`` with a list of values."""
    return f"(SELECT *, unnest({values}) AS {col_name} FROM {targets})"


def best(candidates: str, partition_by: str, order_by: str, n: int = 5) -> str:
    return f"""(SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT AS place
                FROM {candidates} QUALIFY place <= {n})"""


MAE = "avg(abs(rating - prediction))"
PREDICTION_ORDER = "round(prediction, 9) DESC, movie_id"

BASELINES = f"""(
    SELECT user_id, movie_id, rating, coalesce(m, g) AS user_baseline,
           coalesce({denormalize_rating_sql("m", "coalesce(mean_d, 0)")}, g) AS deviation_baseline
    FROM (SELECT *, (SELECT avg(rating) FROM dev) AS g FROM {HOLDOUT})
    LEFT JOIN users USING (user_id)
    LEFT JOIN (SELECT movie_id, avg(d) AS mean_d FROM dev GROUP BY ALL) USING (movie_id))"""

UNRATED_CANDIDATES = f"""(
    SELECT user_id, movie_id, {denormalize_rating_sql("m", "expected")} AS prediction, n_support
    FROM (
        SELECT u AS user_id, movie_id, count(*)::INT AS n_support,
               CASE WHEN sum(abs(s)) > 0.0001 THEN sum(s * d) / sum(abs(s)) ELSE 0 END AS expected
        FROM {nearest()} JOIN dev ON v = dev.user_id GROUP BY ALL)
    ANTI JOIN dev USING (user_id, movie_id) JOIN users USING (user_id))"""

RECOMMENDED = best(
    f"(FROM {UNRATED_CANDIDATES} JOIN movies USING (movie_id))",
    "user_id",
    PREDICTION_ORDER,
)

OVERLAPS = """
    SELECT count(*) AS n_computations,
           CASE WHEN count(*) < min(n_pairs) THEN 0 ELSE min(n_common) END AS overlap_min,
           max(n_common) AS overlap_max,
           sum(n_common) / min(n_pairs) AS overlap_mean,
           sqrt((sum(n_common ** 2) - sum(n_common) ** 2 / min(n_pairs)) / nullif(min(n_pairs) - 1, 0))
               AS overlap_stddev,
           16 * count(*) FILTER (s > 0) AS similarity_bytes
    FROM (SELECT *, (SELECT count(*) * (count(*) + 1) / 2 FROM users) AS n_pairs FROM cosine WHERE u <= v)"""


def sheet_recommendations_sql(sheets: str, ks: str) -> str:
    """Return SQL for the top five unrated movies per sheet and ``k``. A sheet's own id sorts after all user ids."""
    similarities = """(
        SELECT a.user_id AS u, b.user_id::HUGEINT AS v, round(sum(a.w * b.w), 9) AS s
        FROM own a JOIN dev b USING (movie_id) GROUP BY ALL
        UNION ALL SELECT user_id, 1::HUGEINT << 64, round(sum(w * w), 9) FROM own GROUP BY user_id)"""
    scored_candidates = f"""(
        WITH own AS {deviations(f"(SELECT sheet_id AS user_id, * FROM {sheets} WHERE rating > 0)")},
        votes AS (
            SELECT u AS sheet_id, movie_id, s, d, place
            FROM {ranked_similarities_sql(similarities, "(SELECT count(*) + 1 FROM users)")} JOIN dev ON v = user_id),
        tallied AS (
            SELECT sheet_id, movie_id, k,
                   CASE WHEN sum(abs(s)) FILTER (place <= k) > 0.0001
                        THEN sum(s * d) FILTER (place <= k) / sum(abs(s)) FILTER (place <= k)
                        ELSE 0 END AS expected
            FROM {cross_join_values_sql("k", ks, sheets)} LEFT JOIN votes USING (sheet_id, movie_id)
            WHERE rating = 0 GROUP BY sheet_id, movie_id, k)
        SELECT sheet_id, movie_id, k,
               coalesce({denormalize_rating_sql("m", "expected")}, (SELECT avg(rating) FROM dev)) AS prediction
        FROM tallied LEFT JOIN (SELECT DISTINCT user_id AS sheet_id, m FROM own) USING (sheet_id))"""
    return best(scored_candidates, "sheet_id, k", PREDICTION_ORDER)
