"""DuckDB SQL equivalents of the queries in :mod:`tastemate.plans.recommendations`."""

from tastemate.plans.inputs_sql import (
    PREDICTION_ORDER,
    HOLDOUT,
    RECOMMENDED,
    SHEETS,
    TRAINING,
    UNRATED_CANDIDATES,
    band,
    best,
    deviations,
    cross_join_values_sql,
    model,
    nearest,
    sheet_recommendations_sql,
)

RECOMMEND_ALL_USERS = (
    f"{model()} SELECT user_id, place, movie_id, title, prediction FROM {RECOMMENDED}"
)

RECOMMEND_WELL_SUPPORTED = f"""{model()},
    supported AS (FROM {UNRATED_CANDIDATES} SEMI JOIN movies USING (movie_id) WHERE n_support >= 3)
    SELECT user_id, place, movie_id, prediction, n_support FROM {best("supported", "user_id", PREDICTION_ORDER)}"""

RECOMMEND_NEWCOMERS = f"""{model()}
    SELECT sheet_id, k, place, movie_id, prediction FROM {sheet_recommendations_sql(SHEETS, "[30, 300]")}"""

RECOMMEND_FROM_LIKES = f"""{model()},
    liked AS (
        SELECT u AS user_id, movie_id, sum(s) AS score
        FROM {nearest(similarities="jaccard")} JOIN likes ON v = likes.user_id GROUP BY ALL),
    unrated AS (FROM liked ANTI JOIN dev USING (user_id, movie_id))
    SELECT user_id, place, movie_id, score FROM {best("unrated", "user_id", "round(score, 9) DESC, movie_id")}"""

MOVIE_AUDIENCE = f"""{model()}
    SELECT movie_id, place, user_id, prediction, n_support
    FROM {best(UNRATED_CANDIDATES, "movie_id", "round(prediction, 9) DESC, n_support DESC, user_id", 10)}"""

RECOMMENDATION_EXPOSURE = f"""{model()}
    SELECT {band("n_raters")} AS rater_band, count(*) AS n_movies, count(slots) AS n_recommended,
           coalesce(sum(slots), 0)::BIGINT AS n_slots, coalesce(max(slots), 0) AS max_slots,
           count(slots) / count(*) AS coverage
    FROM movies
    LEFT JOIN (SELECT movie_id, count(*) AS n_raters FROM dev GROUP BY ALL) USING (movie_id)
    LEFT JOIN (SELECT movie_id, count(*) AS slots FROM {RECOMMENDED} GROUP BY ALL) USING (movie_id)
    GROUP BY ALL"""

RECOMMENDATION_HIT_RATE = f"""{model()},
    relevant AS (FROM {HOLDOUT} test ANTI JOIN dev USING (user_id, movie_id) WHERE test.rating >= 4),
    judged AS (
        SELECT list_length, user_id, count(*) AS n_relevant, count(*) FILTER (place <= list_length) AS hits
        FROM {cross_join_values_sql("list_length", "[1, 2, 3, 4, 5]", "relevant")}
        LEFT JOIN {RECOMMENDED} USING (user_id, movie_id) GROUP BY list_length, user_id)
    SELECT list_length, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
           avg((hits > 0)::INT) AS hit_rate, n_hits / nullif(n_users * list_length, 0) AS mean_precision,
           avg(hits / n_relevant) AS mean_recall
    FROM (SELECT unnest([1, 2, 3, 4, 5]) AS list_length) LEFT JOIN judged USING (list_length)
    GROUP BY list_length"""

SIMILAR_MOVIES = f"""{model()},
    listed AS (
        SELECT *, d / nullif(sqrt(sum(d * d) OVER (PARTITION BY movie_id)), 0) AS unit
        FROM dev JOIN movies USING (movie_id)),
    pairs AS (
        SELECT a.movie_id, b.movie_id AS similar_movie_id, b.title, round(sum(a.unit * b.unit), 9) AS similarity,
               count(*) AS n_common
        FROM listed a JOIN listed b USING (user_id) WHERE a.movie_id != b.movie_id GROUP BY ALL HAVING similarity > 0)
    SELECT movie_id, place, similar_movie_id, title, similarity, n_common
    FROM {best("pairs", "movie_id", "similarity DESC, similar_movie_id", 10)}"""

STARTER_SHEET = f"""
    WITH RECURSIVE dev AS MATERIALIZED {deviations(TRAINING)},
    reach AS MATERIALIZED (
        SELECT user_id, movie_id FROM dev SEMI JOIN movies USING (movie_id) WHERE abs(rating - m) > 0.00001),
    sheet(chosen, n_new_users) AS (
        SELECT []::BIGINT[], 0::BIGINT
        UNION ALL
        SELECT list_append(chosen, movie_id), gain
        FROM sheet, (
            SELECT movie_id, count(*) AS gain FROM reach
            WHERE user_id NOT IN (SELECT user_id FROM reach WHERE movie_id IN (SELECT unnest(chosen) FROM sheet))
            GROUP BY movie_id ORDER BY gain DESC, movie_id LIMIT 1)
        WHERE len(chosen) < 50)
    SELECT len(chosen)::INT AS place, movie_id, title, n_new_users,
           (sum(n_new_users) OVER (ORDER BY len(chosen)))::BIGINT AS n_reached,
           n_reached / (SELECT count(DISTINCT user_id) FROM dev) AS share_reached
    FROM sheet JOIN movies ON movie_id = chosen[-1]"""
