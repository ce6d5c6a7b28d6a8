"""DuckDB SQL equivalents of the naive Bayes queries in :mod:`playtally.queries.classification`."""

from playtally.queries.catalog_sql import (
    ACCURACY,
    LABEL,
    NAIVE_BAYES,
    REQUESTS,
    USABLE,
    bias_counts,
    bin_edges,
    percentile,
    build_query,
    strip_to_null,
)


def _classifier_ctes(
    settings: str = "VALUES (0, true, 1)", more_examples: str = "", n_bins: int = 2
) -> str:
    return f"""{USABLE},
bins AS (SELECT {bin_edges(n_bins)} AS edges FROM train, cuts WHERE hours <= cut_80),
labelled AS (
    SELECT *, {LABEL} AS label, 'review ' || row_id AS id FROM usable, bins, cuts
    WHERE cut_80 IS NOT NULL AND (subset = 'dev' OR hours <= cut_80)),
examples AS (
    FROM (SELECT id, subset = 'train' AS learn, label, text, early_access FROM labelled {more_examples}),
         ({settings}) settings(model, mixed, smoothing)),
{NAIVE_BAYES}"""


def _trial_ctes(bins_query: str, is_train: str, is_test: str) -> str:
    return f"""{USABLE},
bins AS ({bins_query}),
examples AS (
    SELECT model, row_id AS id, {is_train} AS learn, {LABEL} AS label, text, early_access, true AS mixed, 1 AS smoothing
    FROM usable, bins WHERE {is_train} OR {is_test}),
{NAIVE_BAYES},
trials AS (
    SELECT model, median AS edge, n_learned AS n_train, count(*) AS n_test, {ACCURACY} AS accuracy,
           {bias_counts("prediction", "label")}
    FROM predictions JOIN bins USING (model) JOIN models USING (model) WHERE NOT learn GROUP BY ALL)"""


CLASSIFIER_FEATURES = build_query(
    _classifier_ctes(),
    """SELECT row_id, feature, if(subset = 'dev', 'dev', 'fit') AS subset, label, value
       FROM features JOIN labelled USING (id)""",
)

MIXED_NAIVE_BAYES = build_query(
    _classifier_ctes(),
    "SELECT row_id, label, prediction FROM labelled JOIN verdicts USING (id) WHERE subset = 'dev'",
)

QUARTILE_NAIVE_BAYES = build_query(
    _classifier_ctes(n_bins=4),
    "SELECT label, prediction FROM predictions WHERE NOT learn",
)

SELECT_NAIVE_BAYES = build_query(
    _classifier_ctes(
        "VALUES (1, false, 0.1), (2, false, 1), (3, false, 10), (4, true, 0.1), (5, true, 1), (6, true, 10)"
    ),
    f"""SELECT model AS candidate, if(mixed, 'mixed', 'text') AS feature_set, smoothing::DOUBLE AS smoothing,
               {ACCURACY} AS accuracy, {bias_counts("prediction", "label")},
               row_number() OVER (ORDER BY accuracy DESC, model) = 1 AS selected
        FROM predictions WHERE NOT learn GROUP BY model, mixed, smoothing""",
)

CLASSIFY_NEW_REVIEWS = build_query(
    REQUESTS,
    f"""arrivals AS (
        FROM (SELECT line_id, 'line ' || line_id AS id, {strip_to_null("text")} AS text, early_access FROM requests)
        WHERE text IS NOT NULL AND early_access IS NOT NULL)""",
    _classifier_ctes(
        more_examples="UNION ALL SELECT id, false, NULL, text, early_access FROM arrivals"
    ),
    "SELECT line_id, prediction FROM arrivals JOIN verdicts USING (id)",
)

CROSS_PERIOD_EVALUATION = build_query(
    _trial_ctes(
        f"""FROM (SELECT {bin_edges(2)} AS edges, {percentile(50)} AS median FROM usable WHERE period = 'early'),
                 unnest(['early_to_late', 'late_to_early']) directions(model)""",
        is_train="starts_with(model, period)",
        is_test="ends_with(model, period)",
    ),
    """SELECT model AS direction, * EXCLUDE (model),
              100 * n_under / n_test AS under_pct, 100 * n_over / n_test AS over_pct
       FROM trials""",
)

ROLLING_YEAR_BACKTEST = build_query(
    _trial_ctes(
        f"""SELECT model, {bin_edges(2)} AS edges, {percentile(50)} AS median
            FROM usable JOIN (SELECT DISTINCT review_year AS model FROM usable WHERE period = 'late')
            ON review_year < model GROUP BY model""",
        is_train="review_year < model",
        is_test="review_year = model",
    ),
    "SELECT model AS test_year, * EXCLUDE (model) FROM trials",
)
