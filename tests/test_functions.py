import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import expr

from playtally.functions.dates import utc_day, year_prefix
from playtally.functions.numbers import (
    is_finite,
    log_target,
    uniform_draw,
    inverse_log_target,
)
from playtally.functions.strings import WHITESPACE, stripped_sql
from playtally.functions.text import normalize_text, term_counts, text_length, tokenize
from playtally.functions.vectors import dot_product, is_valid_vector
from playtally.operators.tables import create_metrics_table


@pytest.fixture
def evaluate(spark):
    """Return a helper that loads values into column ``x`` and evaluates an expression on them, preserving order."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_metrics_table(spark, enumerate(values), f"i int, x {data_type}")
        return [value for _, value in sorted(df.select("i", expression).collect())]

    return evaluate_expression


def test_stripped_sql_matches_python_strip(evaluate):
    base_texts = ["", "a", "a b", "\u200b", "à", "ą", "\U0001f600", "\x00"]
    padded_texts = [
        padded
        for space in WHITESPACE
        for text in base_texts
        for padded in (space + text, text + space * 2)
    ]
    assert evaluate(expr(stripped_sql("x")), [*base_texts, *padded_texts]) == [
        text.strip() for text in [*base_texts, *padded_texts]
    ]


TEXT_CASES = {
    "Café Cafe\u0301 Straße ﬁne Game™ don’t игра": "cafe cafe strae fine gameTM dont",
    "don't a 10/10 x_y good-game": "don 10 10 x_y good game",
    "The AND of": "",
    "ＦＵＮ İstanbul zero\u200bwidth no\u00a0break": "fun istanbul zerowidth no break",
    "z" * 50_000 + " end": "z" * 50_000 + " end",
    "": "",
}


def test_tokenize(evaluate):
    assert evaluate(tokenize("x", ["the", "and", "of"]), TEXT_CASES) == [
        tokens.split() for tokens in TEXT_CASES.values()
    ]


def test_term_counts_are_consistent_with_tokenize(evaluate):
    counts = evaluate(term_counts("x", ["the", "and", "of"]), [*TEXT_CASES, None])
    assert list(map(dict, counts)) == [
        Counter(tokens.split()) for tokens in [*TEXT_CASES.values(), ""]
    ]


def test_text_functions_handle_null_text_and_empty_stop_words(evaluate):
    assert evaluate(normalize_text("x"), [None]) == [None]
    assert evaluate(tokenize("x", []), ["the end"]) == [["the", "end"]]


def test_text_length_counts_code_points(evaluate):
    assert evaluate(text_length("x"), ["a\U0001f600", "e\u0301"]) == [2, 2]


def test_log_target_and_inverse(evaluate):
    assert evaluate(log_target("x"), [0.0, 1.0, 7.0], "double") == [0, 1, 3]
    assert evaluate(inverse_log_target("x"), [-2.0, 0.0, 3.0, None], "double") == [
        0,
        0,
        7,
        None,
    ]


def test_is_finite(evaluate):
    assert evaluate(
        is_finite("x"), [-1.0, math.nan, math.inf, -math.inf], "double"
    ) == [True, False, False, False]


def test_year_prefix(evaluate):
    dates = [
        "2014-12-31",
        "2015",
        "0999x",
        "201",
        "+201",
        " 201",
        "07/11/2016",
        "\u0662\u0660\u0661\u0665",
        None,
    ]
    assert evaluate(year_prefix("x"), dates) == [2014, 2015, 999, *[None] * 6]


def test_utc_day_ignores_the_session_time_zone(spark):
    timestamps = spark.range(-1, 1).selectExpr("timestamp_micros(id) AS at")
    assert [day for (day,) in timestamps.select(utc_day("at")).collect()] == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]


def test_draws_are_uniform_and_independent_across_salts_and_seeds(spark):
    draws = [
        uniform_draw("sample", 42, "id"),
        uniform_draw("split", 42, "id"),
        uniform_draw("sample", 43, "id"),
    ]
    samples = (
        spark.range(40_000)
        .select(*(draw.alias(f"d{i}") for i, draw in enumerate(draws)))
        .toPandas()
    )
    assert 0 <= samples.min().min() and samples.max().max() < 1
    assert samples.mean().tolist() == pytest.approx([0.5] * 3, abs=0.01)
    assert samples.corr()["d0"].tolist() == pytest.approx([1, 0, 0], abs=0.025)


def test_vector_validation_and_dot_product(evaluate):
    vectors = [[1.0, 2.0], [1.0], [1.0, math.nan], [-math.inf, 0.0], [None, 1.0], None]
    assert evaluate(is_valid_vector("x", 2), vectors, "array<float>") == [
        True,
        *[False] * 5,
    ]
    assert evaluate(dot_product("x", "x"), [[3.0, 4097.0], None], "array<float>") == [
        9 + 4097**2,
        None,
    ]
