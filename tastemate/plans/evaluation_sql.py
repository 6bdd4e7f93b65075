"""DuckDB SQL equivalents of the queries in :mod:`tastemate.plans.evaluation`."""

from tastemate.plans.inputs_sql import (
    BASELINES,
    MAE,
    SWEEP_SIZES,
    TRAINING,
    band,
    cross_join_values_sql,
    latest,
    model,
    nearest,
    predictions_sql,
    valid_ratings_sql,
)

_PREDICTOR_QUERIES = {
    "user_mean": f"(SELECT rating, user_baseline AS prediction FROM {BASELINES})",
    "movie_deviation": f"(SELECT rating, deviation_baseline AS prediction FROM {BASELINES})",
    "cosine": predictions_sql("cosine"),
    "jaccard": predictions_sql("jaccard"),
    "knn": predictions_sql(nearest()),
    "jaccard_knn": predictions_sql(nearest(similarities="jaccard")),
}
_ERRORS = " UNION ALL ".join(
    f"""SELECT '{name}' AS model, count(*) AS n_test, {MAE} AS mae, sqrt(avg((rating - prediction) ** 2)) AS rmse
        FROM {query}"""
    for name, query in _PREDICTOR_QUERIES.items()
)

MODEL_COMPARISON = f"""{model()}, errors AS ({_ERRORS})
    SELECT *, mae - (SELECT mae FROM errors WHERE model = 'user_mean') AS mae_minus_baseline FROM errors"""

KNN_VARIANT_COMPARISON = model() + " UNION ALL ".join(
    f""" SELECT {include_self} AS include_self, {skip_zero} AS skip_zero_deviation, {MAE} AS mae
         FROM {predictions_sql(nearest(200, f"{include_self} OR u != v"), counts=f"NOT {skip_zero} OR abs(d) > 0.00001")}"""
    for include_self in ("true", "false")
    for skip_zero in ("true", "false")
)

K_SWEEP_MAE = f"""{model()},
    errors AS (
        SELECT k, {MAE} AS mae, avg(abs(rating - baseline)) AS baseline_mae,
               (SELECT count(*) FROM users) AS n_users
        FROM {SWEEP_SIZES}
        LEFT JOIN {predictions_sql(nearest(943), cross_join_values_sql("k", f"array{SWEEP_SIZES}"), "place <= k")} USING (k)
        GROUP BY k),
    lowest AS (SELECT k, mae - baseline_mae AS margin, 8589934592 // 16 // k AS max_users
               FROM errors WHERE mae < baseline_mae ORDER BY k LIMIT 1)
    SELECT k, mae, baseline_mae, 16 * n_users * least(k, n_users) AS storage_bytes, margin, max_users
    FROM errors LEFT JOIN lowest USING (k)"""

LOWEST_K_SEARCH = f"""{model()},
    errors AS (
        SELECT k::INT AS k, {MAE} AS mae
        FROM range(1, 201) sizes(k)
        LEFT JOIN {predictions_sql(nearest(200), cross_join_values_sql("k", "range(1, 201)"), "place <= k")} USING (k)
        GROUP BY ALL)
    SELECT *, k IS NOT DISTINCT FROM (SELECT min(k) FROM errors WHERE mae < 0.7669) AS is_lowest FROM errors"""

MIN_OVERLAP_SWEEP = model() + " UNION ALL ".join(
    f""" SELECT {min_common} AS min_common, {MAE} AS mae, count(*) FILTER (weight > 0.0001) AS n_covered
         FROM {predictions_sql(nearest(30, f"u != v AND n_common >= {min_common}"))}"""
    for min_common in (1, 2, 3, 5)
)


def _fold_errors_sql(fold: int) -> str:
    in_fold = f"((user_id::HUGEINT + 2 * movie_id::HUGEINT) % 5 + 5) % 5 = {fold}"
    test_set = cross_join_values_sql(
        "k", "[10, 30, 100]", f"(FROM {TRAINING} WHERE {in_fold})"
    )
    return f"""({model(f"(FROM {TRAINING} WHERE NOT {in_fold})")}
        SELECT {fold} AS fold, k, count(rating) AS n_test, {MAE} AS mae
        FROM (SELECT unnest([10, 30, 100]) AS k)
        LEFT JOIN {predictions_sql(nearest(100), test_set, "place <= k")} USING (k) GROUP BY k)"""


KNN_CROSS_VALIDATION = " UNION ALL ".join(_fold_errors_sql(fold) for fold in range(5))


def _quarter_errors_sql(quarter_rank: int) -> str:
    ranked_ratings = f"""(
        SELECT *, dense_rank() OVER (ORDER BY date_trunc('quarter', rated_at) DESC) AS age
        FROM {valid_ratings_sql("ratings")} WHERE rated_at IS NOT NULL)"""
    return f"""({model(latest(f"(FROM {ranked_ratings} WHERE age > {quarter_rank})"))}
        SELECT date_trunc('quarter', rated_at)::DATE AS quarter_start, (SELECT count(*) FROM dev) AS n_train,
               count(*) AS n_test, {MAE} AS mae
        FROM {predictions_sql(nearest(), latest(f"(FROM {ranked_ratings} WHERE age = {quarter_rank})"))} GROUP BY quarter_start)"""


TEMPORAL_BACKTEST = " UNION ALL ".join(
    _quarter_errors_sql(quarter_rank) for quarter_rank in range(1, 5)
)

ERROR_BY_ACTIVITY = f"""{model()}
    SELECT {band("n_ratings")} AS user_band, {band("n_raters")} AS movie_band, count(*) AS n_test, {MAE} AS mae
    FROM {predictions_sql(nearest())} LEFT JOIN users USING (user_id)
    LEFT JOIN (SELECT movie_id, count(*) AS n_raters FROM dev GROUP BY ALL) USING (movie_id)
    GROUP BY ALL"""

ERROR_BY_SUPPORT = f"""{model()}
    SELECT n_support::INT AS n_support, count(*) AS n_test, {MAE} AS mae,
           avg(abs(rating - baseline)) AS baseline_mae
    FROM {predictions_sql(nearest())} GROUP BY ALL"""
