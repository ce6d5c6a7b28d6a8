"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`playtally.queries.text`."""

from playtally.queries.catalog_sql import CLEAN, FEATURES, USABLE, build_query, tokens

_TFIDF_WEIGHTS = f"""{USABLE},
examples AS (
    SELECT 0 AS model, row_id AS id, subset = 'train' AS learn, 0 AS label, text, early_access,
           false AS mixed, 1 AS smoothing
    FROM usable),
{FEATURES}"""

REVIEW_TOKENS = build_query(
    CLEAN,
    tokens("clean"),
    """SELECT row_id, length(text) AS text_length, count(term) AS n_tokens,
              coalesce(string_agg(term, ' ' ORDER BY place), '') AS tokens
       FROM clean LEFT JOIN tokens USING (text) GROUP BY row_id, text""",
)

TERM_STATISTICS = build_query(
    _TFIDF_WEIGHTS, "SELECT term, doc_freq, n_occurrences, idf FROM vocabulary"
)

TFIDF_VECTORS = build_query(
    _TFIDF_WEIGHTS,
    "SELECT row_id, term, subset, weight FROM weights JOIN usable ON id = row_id",
)

VOCABULARY_COVERAGE = build_query(
    _TFIDF_WEIGHTS,
    "held_out AS (FROM dev JOIN tokens USING (text) LEFT JOIN vocabulary USING (term))",
    """SELECT min_doc_freq,
              (SELECT count(*) FROM vocabulary WHERE doc_freq >= min_doc_freq) AS n_terms,
              (SELECT count(*) FROM held_out) AS n_tokens,
              (SELECT count(*) FROM held_out WHERE doc_freq >= min_doc_freq) AS n_covered,
              (SELECT count(*) FROM dev)
              - (SELECT count(DISTINCT row_id) FROM held_out WHERE doc_freq >= min_doc_freq) AS n_empty_reviews
       FROM unnest([1, 2, 5, 10, 100]) limits(min_doc_freq)""",
)

PERIOD_TERM_DRIFT = build_query(
    USABLE,
    tokens("usable"),
    """sizes AS (
        SELECT count(*) FILTER (period = 'early') AS n_early, count(*) FILTER (period = 'late') AS n_late
        FROM usable)""",
    """SELECT term, count(*) FILTER (period = 'early') AS early_docs, count(*) FILTER (period = 'late') AS late_docs,
              ((late_docs + 1) / (n_late + 1)) / ((early_docs + 1) / (n_early + 1)) AS drift
       FROM usable JOIN term_counts USING (text), sizes WHERE period != 'undated' GROUP BY term, n_early, n_late""",
)
