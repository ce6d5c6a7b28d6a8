"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`playtally.queries.quality`."""

from playtally.queries.catalog_sql import (
    CLEAN,
    HOURS_WITHOUT_NAN,
    REVIEW_VALUES,
    USABLE,
    interpolated_percentile,
    percentile,
    build_query,
)

_NUMERIC_COLUMNS = "hours, products, page, page_order, found_funny"

_NUMERIC_VALUES = f"""numbers AS (
    FROM (SELECT 'before' AS stage, {_NUMERIC_COLUMNS} FROM normalized UNION ALL SELECT 'after', {_NUMERIC_COLUMNS} FROM clean)
    UNPIVOT (value FOR column_name IN ({_NUMERIC_COLUMNS}))),
series AS (
    SELECT stage, unnest(string_split('{_NUMERIC_COLUMNS}', ', ')) AS column_name FROM unnest(['before', 'after']) s(stage))"""

_CELLS = f"""cells AS (
    FROM (FROM (SELECT COLUMNS(*)::VARCHAR FROM reviews)
          UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({REVIEW_VALUES})))
    JOIN (FROM (SELECT COLUMNS(*)::VARCHAR FROM normalized)
          UNPIVOT INCLUDE NULLS (tidy FOR column_name IN ({REVIEW_VALUES})))
    USING (row_id, column_name))"""

_DUPLICATES = f"""copies AS (
    SELECT row_id, min(row_id) OVER same AS first_row_id, count(*) OVER same AS n_copies
    FROM (SELECT * REPLACE ({HOURS_WITHOUT_NAN}) FROM reviews)
    WINDOW same AS (PARTITION BY {REVIEW_VALUES}) QUALIFY n_copies > 1)"""

_REPEAT_USERS = """repeats AS (
    SELECT row_id, username, row_number() OVER same AS occurrence, min(row_id) OVER same AS first_row_id
    FROM reviews WINDOW same AS (PARTITION BY username ORDER BY row_id) QUALIFY occurrence > 1)"""

CLEAN_REVIEWS = build_query(CLEAN, f"SELECT row_id, {REVIEW_VALUES} FROM clean")

CLEAN_HEAD_SLICE = build_query(
    CLEAN,
    "positions AS (SELECT row_id, row_number() OVER (ORDER BY row_id) AS slice_position FROM reviews)",
    f"""SELECT row_id, slice_position, {REVIEW_VALUES}
        FROM clean JOIN positions USING (row_id) WHERE slice_position <= 1000""",
)

INCOMPLETE_REVIEWS = build_query(
    CLEAN,
    _CELLS,
    f"places AS (SELECT *, list_position(string_split('{REVIEW_VALUES}', ', '), column_name) AS place FROM cells)",
    """SELECT row_id::BIGINT AS row_id, string_agg(column_name, ',' ORDER BY place) AS missing_columns,
              bool_or(column_name IN ('hours', 'early_access', 'text')) AS dropped
       FROM places WHERE tidy IS NULL GROUP BY ALL""",
)

DUPLICATE_REVIEWS = build_query(_DUPLICATES, "FROM copies")

REPEAT_USER_REVIEWS = build_query(_REPEAT_USERS, "FROM repeats")

QUALITY_REPORT = build_query(
    CLEAN,
    _NUMERIC_VALUES,
    _CELLS,
    _DUPLICATES,
    _REPEAT_USERS,
    """ranges AS (
        SELECT stage, column_name, count(value)::DOUBLE AS count, min(value) AS min, max(value) AS max
        FROM series LEFT JOIN numbers USING (stage, column_name) GROUP BY ALL)""",
    """SELECT stage, metric, column_name, value
       FROM ranges UNPIVOT INCLUDE NULLS (value FOR metric IN (count, min, max))
       UNION ALL SELECT 'before', 'rows', '*', count(*) FROM reviews
       UNION ALL SELECT 'before', 'duplicate_rows', '*', count(*) FROM copies
       UNION ALL SELECT 'before', 'repeated_user_rows', '*', count(*) FROM repeats
       UNION ALL SELECT 'before', 'rows_with_missing', '*', count(DISTINCT row_id) FROM cells WHERE tidy IS NULL
       UNION ALL SELECT 'before', 'columns_with_missing', '*', count(DISTINCT column_name) FROM cells WHERE tidy IS NULL
       UNION ALL SELECT 'before', 'rows_dropped', '*', count(*) FROM reviews ANTI JOIN clean USING (row_id)
       UNION ALL SELECT 'after', 'rows', '*', count(*) FROM clean""",
)

MISSING_VALUE_PROFILE = build_query(
    CLEAN,
    _CELLS,
    """marked AS (
        SELECT *, column_name IN ('hours', 'early_access', 'text') AS required,
               count(*) FILTER (required AND tidy IS NULL) OVER (PARTITION BY row_id) AS n_lacking
        FROM cells)""",
    f"""SELECT column_name, column_name IN ('hours', 'early_access', 'text') AS required,
               count(row_id) FILTER (raw IS NULL) AS n_null,
               count(raw) FILTER (tidy IS NULL AND column_name = 'hours') AS n_nan,
               count(raw) FILTER (tidy IS NULL AND column_name != 'hours') AS n_blank,
               n_null + n_nan + n_blank AS n_missing,
               count(*) FILTER (raw != tidy) AS n_padded,
               count(*) FILTER (marked.required AND tidy IS NULL AND n_lacking = 1) AS n_sole_cause,
               count(*) FILTER (tidy IS NULL AND n_lacking = 0) AS n_missing_after
        FROM unnest(string_split('{REVIEW_VALUES}', ', ')) c(column_name) LEFT JOIN marked USING (column_name)
        GROUP BY column_name""",
)

NUMERIC_SUMMARY = build_query(
    CLEAN,
    _NUMERIC_VALUES,
    f"""SELECT stage, column_name, if(column_name = 'hours', 'double', 'bigint') AS data_type,
               count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
               {percentile(25, "value")} AS q1, {percentile(50, "value")} AS median, {percentile(75, "value")} AS q3,
               max(value) AS max_value
        FROM series LEFT JOIN (FROM numbers WHERE isfinite(value)) USING (stage, column_name)
        GROUP BY stage, column_name""",
)

HOURS_PERCENTILES = build_query(
    USABLE,
    "sorted AS (SELECT list_sort(list(hours)) AS all_hours FROM usable)",
    f"""SELECT pct::INTEGER AS pct, {interpolated_percentile("all_hours", "pct")} AS hours,
               len(list_filter(all_hours, lambda value: value <= {interpolated_percentile("all_hours", "pct")})) AS n_kept
        FROM sorted, range(101) r(pct) WHERE all_hours IS NOT NULL""",
)

STAGE_ROW_COUNTS = build_query(
    USABLE,
    """stages AS (
        SELECT 'raw' AS stage, count(*) AS n_rows FROM reviews
        UNION ALL SELECT 'clean', count(*) FROM clean
        UNION ALL SELECT 'usable', count(*) FROM usable
        UNION ALL SELECT 'train', count(*) FROM train
        UNION ALL SELECT 'dev', count(*) FROM dev
        UNION ALL SELECT 'trimmed_80', count(*) FROM train, cuts WHERE hours <= cut_80
        UNION ALL SELECT 'trimmed_90', count(*) FROM train, cuts WHERE hours <= cut_90
        UNION ALL SELECT 'early', count(*) FROM usable WHERE period = 'early'
        UNION ALL SELECT 'late', count(*) FROM usable WHERE period = 'late'
        UNION ALL SELECT 'undated', count(*) FROM usable WHERE period = 'undated')""",
    "SELECT *, n_rows / nullif((SELECT count(*) FROM reviews), 0) AS share_of_raw FROM stages",
)

PRODUCT_HOURS_PROFILE = build_query(
    USABLE,
    f"""SELECT product_id, count(*) AS n_reviews, count(DISTINCT username) AS n_users, avg(hours) AS mean_hours,
               {percentile(50)} AS median_hours, {percentile(90)} AS p90_hours, max(hours) AS max_hours,
               count(*) FILTER (hours > (SELECT {percentile(90)} FROM usable)) AS n_above_cut
        FROM usable WHERE product_id IS NOT NULL GROUP BY product_id""",
)
