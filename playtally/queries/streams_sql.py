"""DuckDB SQL for the expected final output of the streaming jobs in :mod:`playtally.queries.streams`."""

from playtally.queries.catalog_sql import (
    ACCURACY,
    DELIVERIES,
    IS_CLEAN,
    IS_USABLE,
    LABEL,
    REQUESTS,
    REVIEW_VALUES,
    USABLE,
    bias_counts,
    select_normalized,
    recommendation_ctes,
    build_query,
    tokens,
)
from playtally.queries.estimation_sql import text_model

_FETCH_DAY = "make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day"

_MONITORED = f"""{DELIVERIES},
monitored AS (
    SELECT *, {_FETCH_DAY}, 'delivery ' || delivery_id AS id
    FROM deliveries WHERE fetched_at IS NOT NULL AND {IS_USABLE})"""

STREAM_CLEAN_FEED = build_query(
    DELIVERIES,
    f"SELECT delivery_id, fetched_at, {REVIEW_VALUES} FROM deliveries WHERE {IS_CLEAN}",
)

STREAM_LATEST_HOURS = build_query(
    DELIVERIES,
    f"""SELECT username, product_id, delivery_id, fetched_at, hours, log2(hours + 1) AS log_hours
        FROM deliveries WHERE {IS_USABLE} AND username IS NOT NULL AND product_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY username, product_id ORDER BY fetched_at DESC NULLS LAST, delivery_id DESC) = 1""",
)

STREAM_SCORE_REQUESTS = build_query(
    REQUESTS,
    recommendation_ctes("requests"),
    """SELECT line_id,
              CASE WHEN NOT good THEN 'bad_line' WHEN username IS NULL OR product_id IS NULL THEN 'missing_id'
                   WHEN user_vector IS NULL THEN 'cold_user' WHEN product_vector IS NULL THEN 'cold_product'
                   ELSE 'scored' END AS status,
              prediction
       FROM recommended""",
)

STREAM_DAILY_QUALITY = build_query(
    f"received AS ({select_normalized('review_feed')})",
    f"""SELECT {_FETCH_DAY}, count(*) AS n_received, count(DISTINCT delivery_id) AS n_deliveries,
               count(DISTINCT delivery_id) FILTER (hours IS NULL) AS n_missing_hours,
               count(DISTINCT delivery_id) FILTER (early_access IS NULL) AS n_missing_early_access,
               count(DISTINCT delivery_id) FILTER (text IS NULL) AS n_missing_text,
               count(DISTINCT delivery_id) FILTER (NOT ({IS_CLEAN})) AS n_dropped,
               min(hours) FILTER ({IS_CLEAN}) AS min_hours, max(hours) FILTER ({IS_CLEAN}) AS max_hours
        FROM received WHERE fetched_at IS NOT NULL GROUP BY fetch_day""",
)

STREAM_REPEAT_USERS = build_query(
    DELIVERIES,
    """SELECT username, count(*) AS n_deliveries, count(DISTINCT product_id) AS n_products,
              min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
       FROM deliveries WHERE username IS NOT NULL GROUP BY username HAVING n_deliveries >= 2""",
)

STREAM_CLASSIFIER_ACCURACY = build_query(
    _MONITORED,
    text_model(
        f"UNION ALL SELECT 0, id, false, {LABEL}, text, early_access FROM monitored, bins"
    ),
    f"""SELECT fetch_day, count(*) AS n_rows, {ACCURACY} AS accuracy, {bias_counts("prediction", "label")}
        FROM monitored JOIN predictions USING (id) GROUP BY fetch_day""",
)

STREAM_RECOMMENDER_ERROR = build_query(
    _MONITORED,
    recommendation_ctes("monitored"),
    f"""SELECT fetch_day - days_back::INTEGER AS window_start, count(*) AS n_rows, count(prediction) AS n_scored,
               sqrt(avg(pow(prediction - hours, 2))) AS rmse, {bias_counts("prediction", "hours")}
        FROM recommended, range(7) r(days_back) GROUP BY window_start""",
)

STREAM_TERM_STATISTICS = build_query(
    USABLE,
    DELIVERIES,
    f"corpus AS (SELECT text, false AS added FROM train UNION ALL SELECT text, true FROM deliveries WHERE {IS_CLEAN})",
    tokens("corpus"),
    """SELECT term, count(*) AS doc_freq, ln((1 + (SELECT count(*) FROM corpus)) / (1 + doc_freq)) + 1 AS idf,
              bool_and(added) AS is_new
       FROM corpus JOIN term_counts USING (text) GROUP BY term""",
)
