"""DuckDB SQL equivalents of the queries in :mod:`tastemate.plans.deliveries`."""

from tastemate.plans.inputs_sql import (
    MAE,
    OVERLAPS,
    SWEEP_SIZES,
    cross_join_values_sql,
    latest,
    model,
    nearest,
    predictions_sql,
    ranked_similarities_sql,
    sheet_recommendations_sql,
)

_ID_PATTERN = "'[+-]?[0-9]{1,18}'"
_NUMBER_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def _trim_sql(field: str) -> str:
    return rf"regexp_replace({field}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def judged_lines(table: str = "rating_lines", separator: str = "chr(9)") -> str:
    """Return SQL that adds each rating line's first three fields and its rejection ``reason`` (NULL if valid)."""
    fields = ", ".join(
        f"{_trim_sql(f'string_split(raw_line, {separator})[{n}]')} AS f{n}"
        for n in (1, 2, 3)
    )
    return f"""(
        SELECT *, CASE WHEN f3 IS NULL THEN 'too_few_fields'
                       WHEN NOT regexp_full_match(f1, {_ID_PATTERN}) THEN 'bad_user'
                       WHEN NOT regexp_full_match(f2, {_ID_PATTERN}) THEN 'bad_movie'
                       WHEN NOT regexp_full_match(f3, {_NUMBER_PATTERN}) THEN 'bad_rating'
                       WHEN try_cast(f3 AS DOUBLE) NOT BETWEEN 1 AND 5 THEN 'out_of_range' END AS reason
        FROM (SELECT *, {fields} FROM {table}))"""


def _typed_ratings_sql(validated_lines: str) -> str:
    return f"""SELECT line_id, set_name, try_cast(f1 AS BIGINT) AS user_id, try_cast(f2 AS BIGINT) AS movie_id,
                      try_cast(f3 AS DOUBLE) AS rating
               FROM {validated_lines} WHERE reason IS NULL"""


def _last_lines(query: str, condition: str = "true") -> str:
    return f"(SELECT user_id, movie_id, rating FROM {latest(f'(FROM ({query}) WHERE {condition})', 'line_id DESC')})"


_EXPORT_LINES = judged_lines("export_lines", "'::'")

READ_TAB_RATINGS = _typed_ratings_sql(judged_lines())

READ_SEPARATED_RATINGS = _typed_ratings_sql(_EXPORT_LINES)

READ_PROFILE_SHEET = f"""
    SELECT line_id, try_cast(f1 AS BIGINT) AS movie_id,
           CASE WHEN f2 LIKE '"%"' THEN replace(f2[2:-2], '""', '"') ELSE f2 END AS title,
           try_cast(f3 AS DOUBLE) + 0.0 AS rating, rating > 0 AS is_rated
    FROM (
        SELECT line_id, {_trim_sql("parts[1]")} AS f1, {_trim_sql("array_to_string(parts[2:-2], ',')")} AS f2,
               {_trim_sql("parts[-1]")} AS f3
        FROM (SELECT line_id, string_split(raw_line, ',') AS parts FROM profile_lines) WHERE len(parts) > 2)
    WHERE regexp_full_match(f1, {_ID_PATTERN}) AND (f2 LIKE '"%"' OR f2 NOT LIKE '%,%')
      AND regexp_full_match(f3, {_NUMBER_PATTERN}) AND (rating = 0 OR rating BETWEEN 1 AND 5)"""

QUARANTINE_RATING_LINES = f"""
    SELECT 'rating_lines' AS source_table, line_id, file_name, reason, raw_line
    FROM {judged_lines()} WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'export_lines', line_id, file_name, reason, raw_line FROM {_EXPORT_LINES} WHERE reason IS NOT NULL"""

LINE_COUNT_CHECK = """
    WITH counted AS (
        SELECT file_name, count(*) AS n
        FROM (SELECT file_name FROM rating_lines UNION ALL SELECT file_name FROM export_lines
              UNION ALL SELECT file_name FROM profile_lines)
        GROUP BY ALL)
    SELECT file_name, expected_lines, coalesce(n, 0) AS actual_lines,
           CASE WHEN file_manifest.file_name IS NULL THEN 'unlisted'
                WHEN expected_lines IS NULL THEN 'unchecked'
                WHEN expected_lines = actual_lines THEN 'ok'
                WHEN actual_lines = 0 THEN 'missing' ELSE 'mismatch' END AS status
    FROM file_manifest FULL JOIN counted USING (file_name)"""

DATASET_COUNT_CHECK = f"""
    WITH lines AS (
        SELECT set_name AS data_set, reason IS NOT NULL AS is_bad FROM {judged_lines()}
        WHERE set_name IN ('train', 'test')
        UNION ALL SELECT 'all_ratings', reason IS NOT NULL FROM {judged_lines()}
        UNION ALL SELECT 'sheet', line_id NOT IN (SELECT line_id FROM ({READ_PROFILE_SHEET})) FROM profile_lines),
    expected(data_set, n) AS (VALUES ('train', 80000), ('test', 20000), ('all_ratings', 100000), ('sheet', 1682))
    SELECT data_set, n::BIGINT AS expected_lines, count(is_bad) AS actual_lines, count(*) FILTER (is_bad) AS n_bad,
           CASE WHEN actual_lines = 0 THEN 'missing' WHEN actual_lines < n THEN 'too_few'
                WHEN actual_lines > n THEN 'too_many' WHEN n_bad > 0 THEN 'bad_lines' ELSE 'ok' END AS status
    FROM expected LEFT JOIN lines USING (data_set) GROUP BY data_set, n"""

_ALL_RATINGS = _last_lines(READ_TAB_RATINGS)
_TAB_MODEL = model(_last_lines(READ_TAB_RATINGS, "set_name = 'train'"))
_TAB_TEST = _last_lines(READ_TAB_RATINGS, "set_name = 'test'")
_EXPORT_TEST = _last_lines(READ_SEPARATED_RATINGS, "set_name = 'test'")
_PROFILE = f"""(SELECT 0 AS sheet_id, * FROM ({READ_PROFILE_SHEET})
                QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))"""

TRAIN_WITH_PROFILE = f"""
    WITH loaded AS {_ALL_RATINGS}
    SELECT *, false AS from_profile FROM loaded
    UNION ALL
    SELECT (SELECT coalesce(max(user_id) + 1, 1) FROM loaded), movie_id, rating, true
    FROM {_PROFILE} WHERE is_rated"""

SIMILARITY_REPORT_JOB = f"""{_TAB_MODEL},
    errors AS (
        SELECT (SELECT {MAE} FROM {predictions_sql("cosine", _TAB_TEST)}) AS cosine_mae,
               (SELECT {MAE} FROM {predictions_sql("jaccard", _TAB_TEST)}) AS jaccard_mae)
    SELECT cosine_mae, cosine_mae - 0.7669 AS cosine_minus_baseline,
           jaccard_mae, jaccard_mae - cosine_mae AS jaccard_minus_cosine, cost.*
    FROM errors POSITIONAL JOIN ({OVERLAPS}) cost"""

KNN_SWEEP_JOB = f"""{_TAB_MODEL},
    errors AS (
        SELECT k, {MAE} AS mae, (SELECT count(*) FROM users) AS n_users
        FROM {SWEEP_SIZES} LEFT JOIN
             {predictions_sql(ranked_similarities_sql("cosine"), cross_join_values_sql("k", f"array{SWEEP_SIZES}", _TAB_TEST), "place <= k")}
             USING (k)
        GROUP BY k),
    lowest AS (SELECT k, mae - 0.7669 AS margin, 8589934592 // 16 // k AS max_users
               FROM errors WHERE mae < 0.7669 ORDER BY k LIMIT 1)
    SELECT k, mae, 16 * n_users * least(k, n_users) AS storage_bytes, margin, max_users
    FROM errors LEFT JOIN lowest USING (k)"""

PERSONAL_RECOMMENDATION_JOB = f"""{model(_ALL_RATINGS)}, profile AS {_PROFILE}
    SELECT k, place, movie_id, title, prediction
    FROM {sheet_recommendations_sql("profile", "[30, 300]")} JOIN profile USING (movie_id)"""

SCALED_KNN_JOB = f"""{model(_last_lines(READ_SEPARATED_RATINGS, "set_name = 'train'"))}
    SELECT 200 AS k, (SELECT count(*) FROM users) AS n_users,
           (SELECT count(DISTINCT movie_id) FROM dev) AS n_movies, count(*) AS n_test, {MAE} AS mae
    FROM {predictions_sql(nearest(200), _EXPORT_TEST, "abs(d) > 0.00001", min_weight=0)}"""

_DECLARED_FILTER_PREFIX = "user_id >= 1 AND movie_id >= 1 AND set_name ="
_DECLARED_RANKS = ranked_similarities_sql(
    "(FROM cosine WHERE u != v)",
    f"(SELECT max(user_id) FROM ({READ_SEPARATED_RATINGS}))",
)
_DECLARED_TEST = _last_lines(
    READ_SEPARATED_RATINGS, f"{_DECLARED_FILTER_PREFIX} 'test'"
)
_DECLARED_TRAINING = _last_lines(
    READ_SEPARATED_RATINGS, f"{_DECLARED_FILTER_PREFIX} 'train'"
)

DECLARED_MATRIX_JOB = f"""{model(_DECLARED_TRAINING)}
    SELECT user_id, movie_id, rating, prediction, n_support::INT AS n_voters
    FROM {predictions_sql(_DECLARED_RANKS, _DECLARED_TEST, "place <= 200 AND abs(d) > 0.00001", min_weight=0)}"""
