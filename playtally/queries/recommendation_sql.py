"""DuckDB SQL equivalent of the only query in :mod:`playtally.queries.recommendation` that needs no linear algebra."""

from playtally.queries.catalog_sql import USABLE, score_to_hours, build_query


def _iteration_ctes(number: int) -> str:
    return f"""users_{number} AS (
    SELECT username, sum(centred - product_offset) / (1.1 * count(*)) AS user_offset
    FROM ratings JOIN products_{number - 1} USING (product_id) GROUP BY username),
products_{number} AS (
    SELECT product_id, sum(centred - user_offset) / (1.1 * count(*)) AS product_offset
    FROM ratings JOIN users_{number} USING (username) GROUP BY product_id)"""


BIAS_BASELINE = build_query(
    USABLE,
    "overall AS (SELECT avg(log_hours) AS mean FROM train WHERE interaction)",
    "ratings AS (SELECT username, product_id, log_hours - mean AS centred FROM train, overall WHERE interaction)",
    "products_0 AS (SELECT DISTINCT product_id, 0 AS product_offset FROM ratings)",
    *map(_iteration_ctes, range(1, 11)),
    """offsets AS (
        SELECT row_id, coalesce(user_offset, 0) AS user_offset, coalesce(product_offset, 0) AS product_offset
        FROM dev LEFT JOIN users_10 USING (username) LEFT JOIN products_10 USING (product_id))""",
    f"""SELECT offsets.*, {score_to_hours("mean + user_offset + product_offset")} AS prediction
        FROM offsets, overall WHERE mean IS NOT NULL""",
)
