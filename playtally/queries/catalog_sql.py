"""Shared DuckDB SQL fragments, written from the query definitions rather than the Spark plans."""

import unicodedata

# Unicode White_Space and the separators U+001C to U+001F.
_SPACE = r"[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

REVIEW_VALUES = "username, product_id, hours, early_access, text, date, products, page, page_order, found_funny"
# Parquet statistics exclude NaN, so DuckDB may wrongly infer that isnan is always false.
HOURS_WITHOUT_NAN = "if(hours::VARCHAR LIKE '%nan', NULL, hours) AS hours"
IS_CLEAN = "hours IS NOT NULL AND early_access IS NOT NULL AND text IS NOT NULL"
IS_USABLE = f"{IS_CLEAN} AND isfinite(hours) AND hours >= 0"


def build_query(*parts: str) -> str:
    """Build a statement from common table expressions (CTEs) followed by a final SELECT."""
    *ctes, select = parts
    return "WITH " + ",\n".join(ctes) + "\n" + select


def strip_to_null(value: str) -> str:
    return f"nullif(regexp_replace({value}, '^{_SPACE}+|{_SPACE}+$', '', 'g'), '')"


def select_normalized(table: str) -> str:
    string_exprs = ", ".join(
        f"{strip_to_null(name)} AS {name}"
        for name in ("username", "product_id", "text", "date")
    )
    return f"SELECT * REPLACE ({string_exprs}, {HOURS_WITHOUT_NAN}) FROM {table}"


def interpolated_percentile(values: str, pct: int | str) -> str:
    """Return SQL for an interpolated percentile of a sorted list, using integer arithmetic for its position."""
    position = f"((len({values}) - 1) * {pct})"
    low = f"{values}[{position} // 100 + 1]"
    high = f"{values}[({position} + 99) // 100 + 1]"
    return f"({low} + ({high} - {low}) * ({position} % 100 / 100))"


def percentile(pct: int, value: str = "hours") -> str:
    return interpolated_percentile(f"list_sort(list({value}))", pct)


def bin_edges(n_bins: int) -> str:
    """Return an aggregate expression for the inner edges of equal-frequency bins of hours."""
    quantiles = [percentile(pct) for pct in range(0, 101, 100 // n_bins)]
    edge_exprs = ", ".join(
        f"if({high} - {low} > 1e-8, {high}, NULL)"
        for low, high in zip(quantiles, quantiles[1:])
    )
    return f"array_pop_back(list_filter([{edge_exprs}], lambda edge: edge IS NOT NULL))"


LABEL = "len(list_filter(edges, lambda edge: edge <= hours))::INTEGER"


def score_to_hours(score: str) -> str:
    return f"(pow(2, if({score} < 0, 0, {score})) - 1)"


def bias_counts(prediction: str, actual: str) -> str:
    return f"count(*) FILTER ({prediction} < {actual}) AS n_under, count(*) FILTER ({prediction} > {actual}) AS n_over"


ACCURACY = "avg((prediction = label)::INTEGER)"

CLEAN = f"normalized AS ({select_normalized('reviews')}), clean AS (FROM normalized WHERE {IS_CLEAN})"

USABLE = f"""{CLEAN},
usable AS (
    SELECT *,
           row_number() OVER (ORDER BY row_id) AS row_no,
           if(row_no <= count(*) OVER () * 4 // 5, 'train', 'dev') AS subset,
           username IS NOT NULL AND product_id IS NOT NULL AS interaction,
           try_cast(regexp_extract(date, '^[0-9]{{4}}') AS INTEGER) AS review_year,
           CASE WHEN review_year <= 2014 THEN 'early' WHEN review_year > 2014 THEN 'late' ELSE 'undated' END AS period,
           log2(hours + 1) AS log_hours
    FROM clean WHERE {IS_USABLE}),
train AS (FROM usable WHERE subset = 'train'),
dev AS (FROM usable WHERE subset = 'dev'),
cuts AS (SELECT {percentile(80)} AS cut_80, {percentile(90)} AS cut_90 FROM train)"""

DELIVERIES = f"deliveries AS ({select_normalized('(SELECT DISTINCT ON (delivery_id) * FROM review_feed)')})"


def _build_ascii_folding_map() -> str:
    """Map code points to their ASCII-folded forms using Python's Unicode tables, since DuckDB lacks NFKD."""
    folds = (
        unicodedata.normalize("NFKD", chr(code).lower()).encode("ascii", "ignore")
        for code in range(0x20000)
    )
    return " ".join(f"{code}:{fold.hex()}" for code, fold in enumerate(folds) if fold)


_ASCII_FOLDING = f"""folds AS (
    SELECT chr(split_part(entry, ':', 1)::INTEGER) AS letter, decode(unhex(split_part(entry, ':', 2))) AS fold
    FROM unnest(string_split('{_build_ascii_folding_map()}', ' ')) AS entries(entry))"""


def tokens(texts: str) -> str:
    """Build the ``tokens`` (text, place, term) and ``term_counts`` (text, term, n) CTEs for a table's distinct texts."""
    return f"""{_ASCII_FOLDING},
letters AS (
    SELECT text, unnest(string_split(text, '')) AS letter, unnest(range(length(text))) AS place
    FROM (SELECT DISTINCT text FROM {texts})),
words AS (
    SELECT text, regexp_extract_all(string_agg(fold, '' ORDER BY place), '[A-Za-z0-9_]{{2,}}') AS words
    FROM letters JOIN folds USING (letter) GROUP BY text),
tokens AS (
    FROM (SELECT text, unnest(words) AS term, unnest(range(len(words))) AS place FROM words)
    WHERE term NOT IN (SELECT word FROM stop_words)),
term_counts AS (SELECT text, term, count(*) AS n FROM tokens GROUP BY ALL)"""


# FEATURES and NAIVE_BAYES require the CTE examples(model, id, learn, label, text, early_access, mixed, smoothing).
FEATURES = f"""{tokens("examples")},
class_sizes AS (SELECT model, label AS class, count(*) AS n_rows FROM examples WHERE learn GROUP BY ALL),
models AS (SELECT model, mixed, smoothing, count(*) AS n_learned FROM examples WHERE learn GROUP BY ALL),
vocabulary AS (
    SELECT model, term, count(*) AS doc_freq, sum(n)::BIGINT AS n_occurrences,
           ln((1 + n_learned) / (1 + doc_freq)) + 1 AS idf
    FROM examples JOIN term_counts USING (text) JOIN models USING (model) WHERE learn GROUP BY model, term, n_learned),
weights AS (
    SELECT model, id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY model, id)) AS weight
    FROM examples JOIN term_counts USING (text) JOIN vocabulary USING (model, term)),
features AS (
    SELECT model, id, 'term:' || term AS feature, weight AS value FROM weights
    UNION ALL SELECT model, id, 'text_length', length(text) FROM examples WHERE mixed
    UNION ALL SELECT model, id, 'early_access', 1 FROM examples WHERE mixed AND early_access)"""

NAIVE_BAYES = f"""{FEATURES},
masses AS (
    SELECT model, label AS class, feature, sum(value) AS mass
    FROM features JOIN examples USING (model, id) WHERE learn GROUP BY ALL),
classes AS (
    SELECT model, class, ln(n_rows / n_learned) AS prior,
           (SELECT coalesce(sum(mass), 0) FROM masses m WHERE m.model = c.model AND m.class = c.class)
           + smoothing * (if(mixed, 2, 0) + (SELECT count(*) FROM vocabulary v WHERE v.model = c.model)) AS total
    FROM class_sizes c JOIN models USING (model)),
scores AS (
    SELECT model, id, class, prior + coalesce(sum(value * ln((coalesce(mass, 0) + smoothing) / total)), 0) AS score
    FROM examples JOIN classes USING (model) LEFT JOIN features USING (model, id)
         LEFT JOIN masses USING (model, class, feature)
    GROUP BY model, id, class, prior),
verdicts AS (
    SELECT model, id, min(class) FILTER (gap > -1e-11) AS prediction,
           coalesce(sum(exp(gap)) FILTER (class = 1), 0) / sum(exp(gap)) AS prob_high
    FROM (SELECT *, score - max(score) OVER (PARTITION BY model, id) AS gap FROM scores) GROUP BY ALL),
predictions AS (FROM examples JOIN verdicts USING (model, id))"""


def _json_field(name: str, condition: str, value: str) -> str:
    return f"arg_max_null(if({condition}, {value}, NULL), id) FILTER (key = '{name}') AS {name}"


_IS_NUMBER = "type IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
_JSON_TYPES = {
    ("username", "product_id", "text", "date"): (
        "type IN ('VARCHAR', 'BIGINT', 'UBIGINT')",
        "value ->> '$'",
    ),
    ("hours",): (_IS_NUMBER, "try_cast(value AS DOUBLE)"),
    ("early_access",): ("type = 'BOOLEAN'", "try_cast(value AS BOOLEAN)"),
    ("products", "page", "page_order", "found_funny"): (
        f"{_IS_NUMBER} AND try_cast(value AS DOUBLE) % 1 = 0",
        "try_cast(value AS BIGINT)",
    ),
}

# DuckDB accepts trailing commas, NaN and Infinity, so check for them explicitly outside string literals.
JSON_LINES = r"""json_lines AS (
    SELECT *, json_valid(line) AND NOT regexp_matches(
               regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') AS valid
    FROM scoring_lines)"""

REQUESTS = f"""{JSON_LINES},
objects AS (SELECT line_id, if(valid AND regexp_matches(line, '^\\s*\\{{'), line, NULL) AS object FROM json_lines),
members AS (
    SELECT line_id, {", ".join(_json_field(name, *rule) for names, rule in _JSON_TYPES.items() for name in names)}
    FROM objects, json_each(object) GROUP BY line_id),
requests AS (
    SELECT line_id, object IS NOT NULL AS good, {REVIEW_VALUES} FROM objects LEFT JOIN members USING (line_id))"""


def _saved_vectors(kind: str) -> str:
    return f"""{kind}_vectors AS (
    SELECT * EXCLUDE (features), features::DOUBLE[] AS {kind}_vector
    FROM saved_{kind}s JOIN saved_{kind}_factors USING ({kind}_index)
    WHERE len(features) = 50 AND len(list_filter(features, lambda x: isfinite(x))) = 50)"""


SAVED_VECTORS = f"{_saved_vectors('user')}, {_saved_vectors('product')}"


def recommendation_ctes(table: str) -> str:
    """Build the ``recommended`` CTE: left join the saved user and product vectors and add ``prediction``."""
    return f"""{SAVED_VECTORS},
recommended AS (
    SELECT *, {score_to_hours("list_dot_product(user_vector, product_vector)")} AS prediction
    FROM {table} LEFT JOIN user_vectors USING (username) LEFT JOIN product_vectors USING (product_id))"""
