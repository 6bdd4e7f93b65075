"""DuckDB SQL equivalents of the queries in :mod:`tastemate.plans.ratings`."""

from tastemate.plans.inputs_sql import HOLDOUT, TRAINING, model, valid_ratings_sql

CURRENT_RATINGS = f"""
    SELECT user_id, movie_id, rating, rated_at, n_versions
    FROM {TRAINING} JOIN (SELECT user_id, movie_id, count(*) AS n_versions FROM {valid_ratings_sql("ratings")} GROUP BY ALL)
    USING (user_id, movie_id)"""

RATING_QUALITY_REPORT = """
    WITH judged AS (
        SELECT source_table,
               CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id'
                    WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating'
                    WHEN rating = 0 THEN 'unrated'
                    WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
                    WHEN row_number() OVER (
                        PARTITION BY source_table, user_id, movie_id, rating BETWEEN 1 AND 5) = 1 THEN 'kept'
                    ELSE 'superseded' END AS outcome
        FROM (SELECT 'ratings' AS source_table, * FROM ratings
              UNION ALL SELECT 'holdout_ratings', * FROM holdout_ratings))
    SELECT source_table, outcome, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS share
    FROM judged GROUP BY source_table, outcome"""

MATRIX_SUMMARY = f"""{model()}, raters AS (SELECT count(*) AS n FROM dev GROUP BY movie_id)
    SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
           n_ratings / nullif(n_users * n_movies, 0) AS density, avg(rating) AS global_mean,
           count(DISTINCT user_id) FILTER (is_constant) AS n_constant_users,
           (SELECT max(users.n_ratings) FROM users) AS max_user_ratings,
           (SELECT max(n) FROM raters) AS max_movie_ratings,
           (SELECT coalesce(sum(n * (n - 1) // 2), 0)::BIGINT FROM raters) AS pair_products
    FROM dev"""

USER_STATS = f"{model()} SELECT user_id, n_ratings, m AS mean_rating, norm FROM users"

MOVIE_STATS = f"""{model()}
    SELECT movie_id, title, movies.movie_id IS NOT NULL AS in_catalogue, count(rating) AS n_ratings,
           avg(rating) AS mean_rating, round(avg(d), 9) + 0.0 AS mean_deviation
    FROM movies FULL JOIN dev USING (movie_id) GROUP BY ALL"""

NORMALIZED_RATINGS = f"""{model()}
    SELECT user_id, movie_id, rating, m AS user_mean, d AS deviation, w AS unit_weight FROM dev"""

LIKE_THRESHOLD = f"""{model()}
    SELECT (SELECT count(*) FROM dev) AS n_ratings, (SELECT t + 0.0 FROM threshold) AS threshold,
           (SELECT count(*) FROM likes) AS n_liked"""

LIKED_MOVIES = f"{model()} SELECT user_id, movie_id, d AS deviation, n_liked FROM likes"

HOLDOUT_AUDIT = f"""{model()},
    judged AS (
        SELECT user_id, movie_id, coalesce(n, 0) AS n_raters,
               CASE WHEN dev.rating IS NOT NULL THEN 'also_in_training'
                    WHEN n_ratings IS NULL AND n IS NULL THEN 'unknown_both'
                    WHEN n_ratings IS NULL THEN 'unknown_user'
                    WHEN n IS NULL THEN 'unknown_movie' ELSE 'known' END AS status
        FROM {HOLDOUT} LEFT JOIN dev USING (user_id, movie_id) LEFT JOIN users USING (user_id)
        LEFT JOIN (SELECT movie_id, count(*) AS n FROM dev GROUP BY ALL) USING (movie_id))
    SELECT status, count(*) AS n_pairs, count(DISTINCT user_id) AS n_users,
           count(DISTINCT movie_id) AS n_movies, (sum(n_raters) FILTER (is_first))::BIGINT AS n_needed_ratings,
           sum(n_raters)::BIGINT AS n_rater_links
    FROM (SELECT *, row_number() OVER (PARTITION BY status, movie_id) = 1 AS is_first FROM judged)
    GROUP BY status"""
