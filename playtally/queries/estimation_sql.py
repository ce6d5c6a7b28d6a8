"""DuckDB SQL equivalents of the queries in :mod:`playtally.queries.estimation`."""

from itertools import combinations_with_replacement

from playtally.queries.catalog_sql import (
    DELIVERIES,
    LABEL,
    NAIVE_BAYES,
    USABLE,
    bias_counts,
    bin_edges,
    score_to_hours,
    build_query,
)


def text_model(more_examples: str = "", n_bins: int = 2) -> str:
    """Build CTEs that fit model 0 on all training rows; ``stacked`` adds its ``nb_pred`` to the usable reviews."""
    return f"""{USABLE},
bins AS (SELECT {bin_edges(n_bins)} AS edges FROM train),
labelled AS (SELECT *, {LABEL} AS label, 'review ' || row_id AS id FROM usable, bins),
examples AS (
    SELECT *, false AS mixed, 1 AS smoothing
    FROM (SELECT 0 AS model, id, subset = 'train' AS learn, label, text, early_access FROM labelled {more_examples})),
{NAIVE_BAYES},
stacked AS (SELECT *, prediction AS nb_pred FROM labelled JOIN verdicts USING (id), cuts WHERE model = 0)"""


def regression(
    inputs: str = "SELECT *, 0 AS variant, hours <= cut_90 AS kept, log_hours AS y FROM stacked",
) -> str:
    """Build the least-squares ``fits`` and dev-set ``estimates`` CTEs for each variant.

    Solves the normal equations by eliminating text length (a), nb_pred (b) and early_access (c) in turn.
    """
    covariances = ", ".join(
        f"covar_pop({x}, {y}) AS s_{x}{y}"
        for x, y in combinations_with_replacement("abcy", 2)
    )
    return f"""inputs AS (SELECT *, length(text) AS a, nb_pred AS b, early_access::INTEGER AS c FROM ({inputs})),
moments AS (
    SELECT variant, count(*) AS n_fit, avg(a) AS m_a, avg(b) AS m_b, avg(c) AS m_c, avg(y) AS m_y, {covariances}
    FROM inputs WHERE subset = 'train' AND kept GROUP BY variant),
given_a AS (
    SELECT *, if(s_aa > 0, 1 / s_aa, 0) AS i_a,
           s_bb - s_ab * s_ab * i_a AS r_bb, s_bc - s_ab * s_ac * i_a AS r_bc, s_by - s_ab * s_ay * i_a AS r_by,
           s_cc - s_ac * s_ac * i_a AS r_cc, s_cy - s_ac * s_ay * i_a AS r_cy
    FROM moments),
given_b AS (
    SELECT *, if(r_bb > 1e-10 * s_bb, 1 / r_bb, 0) AS i_b,
           r_cc - r_bc * r_bc * i_b AS q_cc, r_cy - r_bc * r_by * i_b AS q_cy
    FROM given_a),
fits AS (
    SELECT variant, n_fit, m_a AS center, if(s_aa > 0, sqrt(s_aa), 1) AS scale,
           if(q_cc > 1e-10 * s_cc, q_cy / q_cc, 0) AS w_c, (r_by - r_bc * w_c) * i_b AS w_b,
           (s_ay - s_ab * w_b - s_ac * w_c) * i_a AS w_a, m_y - w_b * m_b - w_c * m_c AS intercept
    FROM given_b),
estimates AS (
    SELECT *, intercept + w_a * (a - center) + w_b * b + w_c * c AS z, {score_to_hours("z")} AS estimate
    FROM inputs JOIN fits USING (variant) WHERE subset = 'dev')"""


NEW_REVIEW_ESTIMATE = score_to_hours(
    "intercept + w_a * (length(text) - center) + w_b * prediction + w_c * early_access::INTEGER"
)

_RMSE_HOURS = "sqrt(avg(pow(estimate - hours, 2))) AS rmse_hours"
_RMSE_LOG = "sqrt(avg(pow(greatest(z, 0) - log_hours, 2))) AS rmse_log"

ESTIMATE_HOURS = build_query(
    text_model(),
    regression(),
    f"""SELECT (SELECT count(*) FROM train) AS n_train, n_fit, count(*) AS n_dev, cut_90 AS threshold,
               avg((nb_pred = label)::INTEGER) AS nb_accuracy, {_RMSE_HOURS}, {_RMSE_LOG}, {bias_counts("estimate", "hours")},
               100 * n_under / n_dev AS under_pct, 100 * n_over / n_dev AS over_pct
        FROM estimates GROUP BY n_fit, cut_90""",
)

TEXT_NAIVE_BAYES = build_query(
    text_model(), "SELECT row_id, subset, label, prediction, prob_high FROM stacked"
)

NAIVE_BAYES_TERM_WEIGHTS = build_query(
    text_model(),
    """smoothed AS (
        SELECT term, doc_freq, 1 + sum(if(class = 0, mass, 0)) AS low, 1 + sum(if(class = 1, mass, 0)) AS high
        FROM vocabulary JOIN masses ON feature = 'term:' || term GROUP BY term, doc_freq)""",
    """SELECT term, doc_freq, low / sum(low) OVER () AS prob_low, high / sum(high) OVER () AS prob_high,
              prob_high / prob_low AS ratio
       FROM smoothed""",
)

QUARTILE_CONFUSION_MATRIX = build_query(
    text_model(n_bins=4),
    """SELECT label, prediction, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY label) AS share_of_label
       FROM stacked WHERE subset = 'dev' GROUP BY label, prediction""",
)

REGRESSION_FEATURES = build_query(
    text_model(),
    regression(),
    """SELECT row_id, if(subset = 'dev', 'dev', if(kept, 'fit', 'trimmed')) AS subset, (a - center) / scale AS length_z,
              nb_pred, c AS early_access, log_hours
       FROM inputs JOIN fits USING (variant)""",
)

REGRESSION_COEFFICIENTS = build_query(
    text_model(),
    regression(),
    """SELECT 'length_z' AS feature, w_a * scale AS coefficient, center, scale, n_fit FROM fits
       UNION ALL SELECT 'intercept', intercept, NULL, NULL, n_fit FROM fits
       UNION ALL SELECT 'nb_pred', w_b, NULL, NULL, n_fit FROM fits
       UNION ALL SELECT 'early_access', w_c, NULL, NULL, n_fit FROM fits""",
)

ESTIMATION_SWITCH_GRID = build_query(
    text_model(),
    regression(
        """SELECT *, variant >= 2 AS remove_outliers, variant % 2 = 1 AS log_target,
                  hours <= cut_90 OR NOT remove_outliers AS kept, if(log_target, log_hours, hours) AS y
           FROM stacked, range(4) switches(variant)"""
    ),
    f"""SELECT remove_outliers, log_target, n_fit, avg(pow(guess - hours, 2)) AS mse, sqrt(mse) AS rmse,
               {bias_counts("guess", "hours")}
        FROM (SELECT *, if(log_target, estimate, z) AS guess FROM estimates)
        GROUP BY remove_outliers, log_target, n_fit""",
)

OUT_OF_FOLD_STACKING = build_query(
    text_model(
        """UNION ALL SELECT fold + 1, id, row_no % 3 != fold, label, text, early_access
           FROM labelled, range(3) folds_of(fold) WHERE subset = 'train'"""
    ),
    regression("""SELECT stacked.* REPLACE (
                      if(variant = 'in_sample' OR subset = 'dev', nb_pred, coalesce(v.prediction, 0)) AS nb_pred),
                  variant, hours <= cut_90 AS kept, log_hours AS y
           FROM stacked LEFT JOIN verdicts v ON v.id = stacked.id AND v.model = row_no % 3 + 1,
                unnest(['in_sample', 'out_of_fold']) variants(variant)"""),
    """accuracies AS (
        SELECT variant, avg((nb_pred = label)::INTEGER) AS nb_train_accuracy
        FROM inputs WHERE subset = 'train' GROUP BY ALL)""",
    f"""SELECT variant, nb_train_accuracy, w_b AS nb_weight, {_RMSE_LOG}, {_RMSE_HOURS}
        FROM estimates JOIN accuracies USING (variant) GROUP BY ALL""",
)

ESTIMATE_ERROR_BY_PRODUCT = build_query(
    text_model(),
    regression(),
    f"""SELECT product_id, count(*) AS n_rows, avg(hours) AS mean_hours, avg(estimate) AS mean_estimate, {_RMSE_HOURS},
               {bias_counts("estimate", "hours")}
        FROM estimates WHERE product_id IS NOT NULL GROUP BY product_id""",
)

ESTIMATE_FEED_HOURS = build_query(
    DELIVERIES,
    """arrivals AS (
        SELECT *, 'delivery ' || delivery_id AS id
        FROM deliveries WHERE text IS NOT NULL AND early_access IS NOT NULL)""",
    text_model("UNION ALL SELECT 0, id, false, NULL, text, early_access FROM arrivals"),
    regression(),
    f"""SELECT delivery_id, prediction AS nb_pred, {NEW_REVIEW_ESTIMATE} AS estimate
        FROM arrivals JOIN verdicts USING (id), fits""",
)
