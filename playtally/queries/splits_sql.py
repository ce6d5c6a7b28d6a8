"""DuckDB SQL equivalents of the exact, non-random queries in :mod:`playtally.queries.splits`."""

from playtally.queries.catalog_sql import LABEL, USABLE, bin_edges, build_query

_DICTIONARIES = """dictionaries AS (
    SELECT kind, id, count(*) AS n_rows, row_number() OVER (PARTITION BY kind ORDER BY n_rows DESC, id) - 1 AS id_index
    FROM (SELECT 'user' AS kind, username AS id FROM train UNION ALL SELECT 'product', product_id FROM train)
    WHERE id IS NOT NULL GROUP BY kind, id)"""


def _cold_start_status(column: str) -> str:
    return f"""CASE WHEN {column} IS NULL THEN 'missing'
                    WHEN {column} IN (SELECT {column} FROM train, cuts WHERE interaction AND hours <= cut_90)
                    THEN 'known'
                    WHEN {column} IN (SELECT {column} FROM train) THEN 'dropped'
                    ELSE 'unseen' END"""


ORDERED_SPLIT = build_query(
    USABLE, "SELECT row_id, row_no, subset, interaction FROM usable"
)

SELECT_MODEL_COLUMNS = build_query(
    USABLE, "SELECT row_id, subset, text, early_access, hours AS target FROM usable"
)

YEAR_SPLIT = build_query(USABLE, "SELECT row_id, review_year, period FROM usable")

TRIM_OUTLIERS = build_query(
    USABLE,
    "thresholds AS (SELECT 80 AS pct, cut_80 AS threshold FROM cuts UNION ALL SELECT 90, cut_90 FROM cuts)",
    "SELECT pct, row_id, hours, threshold, log_hours FROM train JOIN thresholds ON hours <= threshold",
)

HOURS_BINS = build_query(
    USABLE,
    f"halves AS (SELECT row_id, {LABEL} AS bin_2 FROM usable, (SELECT {bin_edges(2)} AS edges FROM train))",
    f"quarters AS (SELECT row_id, {LABEL} AS bin_4 FROM usable, (SELECT {bin_edges(4)} AS edges FROM train))",
    """SELECT row_id, subset, hours, bin_2, bin_4 FROM usable JOIN halves USING (row_id) JOIN quarters USING (row_id)
       WHERE EXISTS (FROM train)""",
)

INDEX_IDS = build_query(USABLE, _DICTIONARIES, "FROM dictionaries")

ENCODE_INTERACTIONS = build_query(
    USABLE,
    _DICTIONARIES,
    "users AS (FROM dictionaries WHERE kind = 'user')",
    "games AS (FROM dictionaries WHERE kind = 'product')",
    """SELECT row_id, subset,
              coalesce(users.id_index, (SELECT count(*) FROM users)) AS user_index,
              coalesce(games.id_index, (SELECT count(*) FROM games)) AS product_index,
              users.id IS NOT NULL AND games.id IS NOT NULL AS known, log_hours
       FROM usable LEFT JOIN users ON users.id = username LEFT JOIN games ON games.id = product_id""",
)

COLD_START_COVERAGE = build_query(
    USABLE,
    f"statuses AS (SELECT {_cold_start_status('username')} AS user_status, {_cold_start_status('product_id')} AS product_status FROM dev)",
    """SELECT user_status, product_status, count(*) AS n_rows, n_rows / (SELECT count(*) FROM dev) AS share
       FROM statuses GROUP BY user_status, product_status""",
)
