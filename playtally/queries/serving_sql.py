"""DuckDB SQL equivalents of :mod:`playtally.queries.serving`, excluding solver-based and approximate queries."""

from playtally.queries.catalog_sql import (
    CLEAN,
    DELIVERIES,
    IS_CLEAN,
    REQUESTS,
    SAVED_VECTORS,
    bias_counts,
    score_to_hours,
    percentile,
    recommendation_ctes,
    build_query,
    strip_to_null,
)
from playtally.queries.estimation_sql import NEW_REVIEW_ESTIMATE, regression, text_model

_SAVED_IDS = """saved_ids AS (
    SELECT 'user' AS kind, username AS id, user_index AS id_index FROM saved_users
    UNION ALL SELECT 'product', product_id, product_index FROM saved_products)"""

SCORE_BATCH = build_query(
    REQUESTS,
    recommendation_ctes("requests"),
    "SELECT username, product_id, prediction FROM recommended WHERE prediction IS NOT NULL",
)

PUBLISH_RECOMMENDER = build_query(
    _SAVED_IDS,
    SAVED_VECTORS,
    """vectors AS (
        SELECT 'user' AS kind, username AS id, user_vector AS vector FROM user_vectors
        UNION ALL SELECT 'product', product_id, product_vector FROM product_vectors)""",
    """SELECT kind, id, id_index, vector IS NOT NULL AS has_vector,
              sqrt(list_dot_product(vector, vector)) AS vector_norm
       FROM saved_ids LEFT JOIN vectors USING (kind, id)""",
)

SAVED_MODEL_ERROR = build_query(
    CLEAN,
    recommendation_ctes(
        "(SELECT username, product_id, if(isfinite(hours), hours, NULL) AS truth FROM normalized)"
    ),
    f"""SELECT count(*) AS n_rows, count(prediction) AS n_scored, count(prediction - truth) AS n_valid,
               avg(pow(prediction - truth, 2)) AS mse, sqrt(mse) AS rmse, {bias_counts("prediction", "truth")},
               100 * n_under / nullif(n_valid, 0) AS under_pct, 100 * n_over / nullif(n_valid, 0) AS over_pct
        FROM recommended""",
)

TOP_PRODUCTS_PER_USER = build_query(
    CLEAN,
    SAVED_VECTORS,
    """candidates AS (
        SELECT username, product_id, product_index, list_dot_product(user_vector, product_vector) AS score
        FROM user_vectors, product_vectors)""",
    f"""SELECT username,
               (row_number() OVER (PARTITION BY username ORDER BY score DESC, product_index))::INTEGER AS place,
               product_id, {score_to_hours("score")} AS prediction
        FROM candidates ANTI JOIN clean USING (username, product_id) QUALIFY place <= 10""",
)

SIMILAR_PRODUCTS = build_query(
    SAVED_VECTORS,
    "pointing AS (FROM product_vectors WHERE list_dot_product(product_vector, product_vector) > 0)",
    """pairs AS (
        SELECT a.product_id, b.product_id AS similar_id, b.product_index,
               list_cosine_similarity(a.product_vector, b.product_vector) AS similarity
        FROM pointing a JOIN pointing b ON a.product_id != b.product_id)""",
    """SELECT product_id,
              (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, product_index))::INTEGER AS place,
              similar_id, similarity
       FROM pairs QUALIFY place <= 10""",
)

EVALUATE_RECOMMENDATIONS = build_query(
    CLEAN,
    DELIVERIES,
    SAVED_VECTORS,
    f"later AS (SELECT DISTINCT username, product_id, 1 AS hit FROM deliveries WHERE {IS_CLEAN})",
    "popularity AS (SELECT product_id, count(*) AS n_reviews FROM clean GROUP BY product_id)",
    """candidates AS (
        SELECT username, product_index, coalesce(hit, 0) AS hit, count(hit) OVER (PARTITION BY username) AS n_relevant,
               list_dot_product(user_vector, product_vector) AS recommender, coalesce(n_reviews, 0)::DOUBLE AS popular
        FROM (FROM user_vectors, product_vectors) ANTI JOIN clean USING (username, product_id)
             LEFT JOIN later USING (username, product_id) LEFT JOIN popularity USING (product_id))""",
    """lists AS (
        SELECT *, row_number() OVER (PARTITION BY method, username ORDER BY score DESC, product_index) AS place
        FROM candidates UNPIVOT (score FOR method IN (recommender, popular)) WHERE n_relevant > 0 QUALIFY place <= 10)""",
    """users AS (
        SELECT method, username, n_relevant, sum(hit) AS n_hits, sum(hit / log2(place + 1)) AS gain
        FROM lists GROUP BY ALL)""",
    """SELECT method, count(*) AS n_users, sum(n_relevant)::BIGINT AS n_relevant, sum(n_hits)::BIGINT AS n_hits,
              (SELECT count(DISTINCT product_index) FROM lists WHERE lists.method = users.method) AS n_products,
              avg(n_hits / 10) AS precision_at_10, avg(n_hits / n_relevant) AS recall_at_10,
              avg(gain / list_sum(list_transform(range(least(n_relevant, 10)), lambda i: 1 / log2(i + 2))))
              AS ndcg_at_10
       FROM users GROUP BY method""",
)

EXTEND_ID_DICTIONARIES = build_query(
    DELIVERIES,
    _SAVED_IDS,
    f"""seen AS (
        SELECT kind, id, count(*) AS n
        FROM (SELECT unnest(['user', 'product']) AS kind, unnest([username, product_id]) AS id
              FROM deliveries WHERE {IS_CLEAN})
        WHERE id IS NOT NULL GROUP BY ALL)""",
    """SELECT kind, id, id_index, false AS is_new, coalesce(n, 0) AS n_deliveries
       FROM saved_ids LEFT JOIN seen USING (kind, id)
       UNION ALL
       SELECT kind, id,
              coalesce((SELECT max(id_index) FROM saved_ids s WHERE s.kind = seen.kind), -1)
              + row_number() OVER (PARTITION BY kind ORDER BY n DESC, id), true, n
       FROM seen ANTI JOIN saved_ids USING (kind, id)""",
)

PREDICT_WITH_FALLBACK = build_query(
    REQUESTS,
    recommendation_ctes("requests"),
    f"""arrivals AS (
        FROM (SELECT line_id, 'line ' || line_id AS id, {strip_to_null("text")} AS text, early_access FROM requests)
        WHERE text IS NOT NULL AND early_access IS NOT NULL)""",
    text_model("UNION ALL SELECT 0, id, false, NULL, text, early_access FROM arrivals"),
    regression(),
    f"from_text AS (SELECT line_id, {NEW_REVIEW_ESTIMATE} AS estimate FROM arrivals JOIN verdicts USING (id), fits)",
    f"""SELECT line_id,
               CASE WHEN prediction IS NOT NULL THEN 'recommender'
                    WHEN estimate IS NOT NULL THEN 'text' ELSE 'median' END AS method,
               coalesce(prediction, estimate, (SELECT {percentile(50)} FROM train)) AS prediction
        FROM recommended LEFT JOIN from_text USING (line_id) WHERE good AND EXISTS (FROM train)""",
)
