"""DuckDB SQL equivalents of the queries in :mod:`tastemate.plans.updates`, computed as full rebuilds."""

from tastemate.plans.deliveries_sql import judged_lines
from tastemate.plans.inputs_sql import (
    EVENTS,
    HOLDOUT,
    MAE,
    MERGED_RATINGS,
    RECOMMENDED,
    SHEETS,
    TRAINING,
    model,
    nearest,
    predictions_sql,
    sheet_recommendations_sql,
)
from tastemate.plans.predictions_sql import SCORED_REQUESTS

MERGE_RATING_EVENTS = f"""
    SELECT user_id, movie_id, a.rating AS old_rating, b.rating AS new_rating,
           CASE WHEN a.rating IS NULL THEN 'inserted' WHEN b.rating IS NULL THEN 'deleted'
                WHEN a.rating = b.rating THEN 'unchanged' ELSE 'updated' END AS change_type
    FROM {TRAINING} a FULL JOIN {MERGED_RATINGS} b USING (user_id, movie_id)"""

SIMILARITY_DRIFT = f"""
    WITH a AS ({model()} FROM {nearest()}), b AS ({model(MERGED_RATINGS)} FROM cosine)
    SELECT place::INT AS place, count(*) AS n_edges, avg(a.s) AS mean_old_similarity,
           avg(coalesce(b.s, 0)) AS mean_new_similarity, avg(abs(coalesce(b.s, 0) - a.s)) AS mean_abs_change,
           count(*) FILTER (sign(coalesce(b.s, 0)) != sign(a.s)) AS n_lost
    FROM a LEFT JOIN b USING (u, v) GROUP BY ALL"""

_UNSEEN_HOLDOUT = f"""(FROM {HOLDOUT} ANTI JOIN {TRAINING} USING (user_id, movie_id)
                ANTI JOIN {MERGED_RATINGS} USING (user_id, movie_id))"""
_MODEL_METRICS = f"""
    SELECT (SELECT count(*) FROM dev) AS n_ratings, (SELECT count(*) FROM users) AS n_users, count(*) AS n_test,
           count(*) FILTER (n_support > 0) AS n_supported, {MAE} AS mae
    FROM {predictions_sql(nearest(), _UNSEEN_HOLDOUT)}"""

MODEL_PROMOTION_JOB = f"""
    WITH a AS ({model()} {_MODEL_METRICS}), b AS ({model(MERGED_RATINGS)} {_MODEL_METRICS}),
    outcome AS (SELECT coalesce(round(b.mae, 9) <= round(a.mae, 9), false) AS passed FROM a POSITIONAL JOIN b)
    SELECT 'current' AS model, *, NOT (FROM outcome) AS is_live FROM a
    UNION ALL SELECT 'candidate', *, (FROM outcome) FROM b"""

REFRESH_NEIGHBOURS = f"""
    WITH a AS ({model()} FROM {nearest()}), b AS ({model(MERGED_RATINGS)} FROM {nearest()})
    SELECT u AS user_id, v AS neighbour_id, a.place::INT AS old_place, b.place::INT AS new_place,
           b.s AS similarity
    FROM a FULL JOIN b USING (u, v)"""

REFRESH_RECOMMENDATIONS = f"""
    WITH a AS ({model()} FROM {RECOMMENDED}), b AS ({model(MERGED_RATINGS)} FROM {RECOMMENDED})
    SELECT user_id, place, a.movie_id AS old_movie_id, b.movie_id AS new_movie_id,
           CASE WHEN a.movie_id IS NULL THEN 'added' WHEN b.movie_id IS NULL THEN 'removed'
                ELSE 'replaced' END AS change_type
    FROM a FULL JOIN b USING (user_id, place)
    WHERE a.movie_id IS DISTINCT FROM b.movie_id"""

STREAM_INGEST_LINES = f"""
    SELECT file_name, count(*) - count(reason) AS n_good, count(reason) AS n_bad,
           coalesce(sum(try_cast(f3 AS DOUBLE)) FILTER (reason IS NULL), 0) AS rating_sum,
           max(line_id) AS last_line_id
    FROM {judged_lines()} GROUP BY file_name"""

STREAM_CURRENT_RATINGS = f"""
    SELECT user_id, movie_id, rating, rated_at, event_id FROM {EVENTS}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) = 1
        AND rating > 0"""

STREAM_USER_STATS = f"{model(MERGED_RATINGS)} SELECT user_id, n_ratings, m AS mean_rating, norm FROM users"

STREAM_MOVIE_ACTIVITY = f"""
    SELECT rated_at::DATE AS rated_on, movie_id, count(*) FILTER (rating > 0) AS n_ratings,
           avg(rating) FILTER (rating > 0) AS mean_rating, count(*) FILTER (rating = 0) AS n_withdrawn
    FROM {EVENTS} GROUP BY ALL"""

STREAM_SCORE_REQUESTS = (
    f"{model()} SELECT request_id, user_id, movie_id, prediction FROM {SCORED_REQUESTS}"
)

STREAM_ERROR_MONITOR = f"""{model()}
    SELECT arrived_at::DATE AS arrived_on, count(*) AS n_events, {MAE} AS mae,
           avg(abs(rating - baseline)) AS baseline_mae
    FROM {predictions_sql(nearest(), f"(FROM {EVENTS} WHERE rating > 0)")} GROUP BY ALL"""

STREAM_NEWCOMER_RECOMMENDATIONS = f"""{model()}
    SELECT sheet_id, place, movie_id, prediction FROM {sheet_recommendations_sql(SHEETS, "[30]")}"""
