"""DuckDB SQL equivalents of the queries in :mod:`tastemate.plans.neighbours`."""

from tastemate.plans.inputs_sql import (
    OVERLAPS,
    SHEETS,
    SWEEP_SIZES,
    best,
    deviations,
    model,
    nearest,
    ranked_similarities_sql,
)

_EDGE_COLUMNS = "u AS user_id, v AS neighbour_id, s AS similarity"
_POSITIVE_NON_SELF_FILTER = "u != v AND s > 0"

COSINE_PAIRS = f"{model()} SELECT u AS user_a, v AS user_b, s AS similarity, n_common FROM cosine WHERE u < v"

JACCARD_PAIRS = f"""{model()}
    SELECT u AS user_a, v AS user_b, n_both, n_either, s AS similarity FROM jaccard WHERE u < v"""

SIMILARITY_BY_OVERLAP = f"""{model()}
    SELECT n_common, count(*) AS n_pairs, count(*) FILTER (s > 0) AS n_positive,
           count(*) FILTER (s < 0) AS n_negative, avg(abs(s)) AS mean_abs_similarity
    FROM cosine WHERE u < v GROUP BY n_common
    UNION ALL
    SELECT 0, n, 0, 0, 0
    FROM (SELECT count(*) * (count(*) - 1) // 2 - (SELECT count(*) FROM cosine WHERE u < v) AS n FROM users)
    WHERE n > 0"""

SIMILARITY_CHECKSUM = f"""{model()}
    SELECT (SELECT coalesce(sum(d), 0) FROM dev) AS deviation_sum, coalesce(sum(s), 0) AS similarity_sum,
           coalesce(sum(abs(s)), 0) AS abs_similarity_sum,
           count(*) FILTER (s > 0) AS n_positive, count(*) FILTER (s < 0) AS n_negative
    FROM cosine WHERE u <= v"""

OVERLAP_STATS = f"{model()} {OVERLAPS}"

NEIGHBOURS_RANKED = (
    f"{model()} SELECT {_EDGE_COLUMNS}, place FROM {ranked_similarities_sql('cosine')}"
)

KNN_TOPK = f"{model()} SELECT {_EDGE_COLUMNS}, place::INT AS place FROM {nearest(200)}"

KNN_TOPK_SELF = (
    f"{model()} SELECT {_EDGE_COLUMNS}, place::INT AS place FROM {nearest(30, 'true')}"
)

KNN_STORAGE = f"""{model()},
    lists AS (
        SELECT k, u, count(*) AS n, count(*) FILTER (s < 0) AS negative
        FROM {SWEEP_SIZES} JOIN {ranked_similarities_sql("cosine")} ON place <= k GROUP BY ALL)
    SELECT k, (SELECT 16 * count(*) * least(k, count(*)) FROM users) AS reserved_bytes,
           coalesce(sum(n), 0)::BIGINT AS n_edges, coalesce(sum(negative), 0)::BIGINT AS n_negative,
           16 * n_edges AS stored_bytes, count(*) FILTER (n = k) AS n_full_users
    FROM {SWEEP_SIZES} LEFT JOIN lists USING (k) GROUP BY k"""

NEWCOMER_NEIGHBOURS = f"""{model()},
    own AS {deviations(f"(SELECT sheet_id AS user_id, * FROM {SHEETS} WHERE rating > 0)")},
    compared AS (
        SELECT own.user_id AS sheet_id, dev.user_id, round(sum(own.w * dev.w), 9) AS similarity,
               count(*) AS n_common
        FROM own JOIN dev USING (movie_id) GROUP BY ALL HAVING similarity > 0)
    SELECT sheet_id, place, user_id, similarity, n_common
    FROM {best("compared", "sheet_id", "similarity DESC, user_id", 30)}"""

BUILD_MODEL_STORE = f"""{model()},
    lists AS (
        SELECT u AS user_id, list(v ORDER BY place) AS ids, list(s ORDER BY place) AS scores
        FROM {nearest()} GROUP BY u)
    SELECT user_id, n_ratings, m AS mean_rating, coalesce(ids, []) AS neighbour_ids,
           coalesce(scores, []) AS similarities
    FROM users LEFT JOIN lists USING (user_id)"""

NEIGHBOUR_COMPONENTS = f"""{model()},
    near AS {nearest(10, _POSITIVE_NON_SELF_FILTER)},
    links AS MATERIALIZED (SELECT u, v FROM near INTERSECT SELECT v, u FROM near)
    SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
    FROM (
        WITH RECURSIVE reached(user_id, origin) AS (
            SELECT user_id, user_id FROM users
            UNION SELECT v, origin FROM reached JOIN links ON u = user_id WHERE origin < v)
        SELECT user_id, min(origin) AS component_id FROM reached GROUP BY user_id)"""

NEIGHBOUR_INFLUENCE = f"""{model()},
    links AS MATERIALIZED (
        SELECT u, v, s / sum(s) OVER (PARTITION BY u) AS share FROM {nearest(30, _POSITIVE_NON_SELF_FILTER)})
    SELECT user_id, score AS influence, (SELECT count(*) FROM links WHERE v = user_id) AS n_followers
    FROM (
        WITH RECURSIVE scores(step, user_id, is_isolated, score) AS (
            SELECT 0, user_id, user_id NOT IN (SELECT u FROM links), 1 / count(*) OVER () FROM users
            UNION ALL
            SELECT step + 1, user_id, is_isolated,
                   (0.15 + 0.85 * sum(score * is_isolated::INT) OVER ()) / count(*) OVER ()
                       + 0.85 * coalesce(received, 0)
            FROM scores LEFT JOIN (
                SELECT v AS user_id, sum(score * share) AS received
                FROM scores JOIN links ON u = user_id GROUP BY v) USING (user_id)
            WHERE step < 20)
        FROM scores WHERE step = 20)"""

TASTE_COMMUNITIES = f"""{model()},
    links AS MATERIALIZED (
        SELECT u, v FROM {nearest(30, _POSITIVE_NON_SELF_FILTER)} UNION ALL SELECT user_id, user_id FROM users)
    SELECT user_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size
    FROM (
        WITH RECURSIVE labels(step, user_id, community_id) AS (
            SELECT 0, user_id, user_id FROM users
            UNION ALL
            SELECT step + 1, u, community_id FROM labels JOIN links ON v = user_id WHERE step < 10
            GROUP BY step, u, community_id
            QUALIFY row_number() OVER (PARTITION BY u ORDER BY count(*) DESC, community_id) = 1)
        FROM labels WHERE step = 10)"""
