"""DuckDB SQL equivalents of the queries in :mod:`playtally.queries.ingestion`.

Queries over the dumps are omitted because DuckDB cannot parse their Python literals.
"""

from playtally.queries.catalog_sql import (
    CLEAN,
    DELIVERIES,
    IS_CLEAN,
    JSON_LINES,
    REQUESTS,
    REVIEW_VALUES,
    build_query,
)

READ_JSON_REVIEWS = build_query(REQUESTS, "FROM requests")

EXPORT_CLEAN_REVIEWS = build_query(CLEAN, f"SELECT row_id, {REVIEW_VALUES} FROM clean")

COMPRESS_JSON_LINES = build_query(
    JSON_LINES,
    """SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT valid) AS n_invalid,
              min(line_no) FILTER (NOT valid) AS first_invalid_line, if(n_invalid = 0, n_lines, 0) AS n_written
       FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no FROM json_lines)
       GROUP BY file_name""",
)

SNAPSHOT_UPSERT_FEED = build_query(
    CLEAN,
    DELIVERIES,
    f"""winners AS (
        FROM deliveries WHERE {IS_CLEAN} AND username IS NOT NULL AND product_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY username, product_id ORDER BY fetched_at DESC NULLS LAST, delivery_id DESC) = 1)""",
    f"""SELECT 'kept' AS origin, row_id AS source_id, {REVIEW_VALUES}
        FROM clean ANTI JOIN winners USING (username, product_id)
        UNION ALL
        SELECT 'updated', delivery_id, {REVIEW_VALUES} FROM winners SEMI JOIN clean USING (username, product_id)
        UNION ALL
        SELECT 'inserted', delivery_id, {REVIEW_VALUES} FROM winners ANTI JOIN clean USING (username, product_id)""",
)

REFRESH_SNAPSHOT_ARCHIVE = f"""
SELECT run_no, origin, count(*) AS n_rows, count(DISTINCT username) AS n_users, sum(length(text))::BIGINT AS n_chars,
       sum(hours) FILTER (isfinite(hours)) AS total_hours
FROM (SELECT 1 AS run_no, 'kept' AS origin, * FROM ({EXPORT_CLEAN_REVIEWS})
      UNION ALL SELECT 2, * FROM ({SNAPSHOT_UPSERT_FEED}))
GROUP BY ALL"""
