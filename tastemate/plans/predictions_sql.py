"""DuckDB SQL equivalents of the queries in :mod:`tastemate.plans.predictions`."""

from tastemate.plans.inputs_sql import (
    BASELINES,
    PREDICTION_ORDER,
    HAS_IDS,
    HOLDOUT,
    model,
    nearest,
    predictions_sql,
)

_PREDICTION_COLUMNS = "user_id, movie_id, rating, prediction"

SCORED_REQUESTS = predictions_sql(
    nearest(),
    f"(SELECT DISTINCT request_id, user_id, movie_id FROM score_requests WHERE {HAS_IDS})",
)

PREDICT_BASELINES = f"{model()} FROM {BASELINES}"

PREDICT_COSINE = (
    f"{model()} SELECT {_PREDICTION_COLUMNS} FROM {predictions_sql('cosine')}"
)

PREDICT_JACCARD = (
    f"{model()} SELECT {_PREDICTION_COLUMNS} FROM {predictions_sql('jaccard')}"
)

PREDICT_KNN = f"{model()} SELECT {_PREDICTION_COLUMNS}, n_support::INT AS n_support FROM {predictions_sql(nearest())}"

PREDICT_JACCARD_KNN = f"{model()} SELECT {_PREDICTION_COLUMNS} FROM {predictions_sql(nearest(similarities='jaccard'))}"

WEIGHTED_DEVIATIONS = f"""{model()}
    SELECT user_id, movie_id, c.baseline, c.expected AS cosine_deviation, c.weight AS cosine_weight,
           j.expected AS jaccard_deviation, j.weight AS jaccard_weight
    FROM {predictions_sql("cosine")} c JOIN {predictions_sql("jaccard")} j USING (user_id, movie_id)"""

EXPLAIN_PREDICTIONS = f"""{model()}
    SELECT u AS user_id, movie_id, v AS neighbour_id, s AS similarity, dev.rating AS neighbour_rating,
           d AS deviation, s / sum(abs(s)) OVER (PARTITION BY u, movie_id) AS weight
    FROM {HOLDOUT} test JOIN dev USING (movie_id) JOIN {nearest()} ON u = test.user_id AND v = dev.user_id"""

RANK_REQUESTS = f"""{model()}
    SELECT request_id, user_id, movie_id, prediction,
           (row_number() OVER (PARTITION BY request_id, user_id ORDER BY {PREDICTION_ORDER}))::INT AS place
    FROM {SCORED_REQUESTS}"""
