"""Tests that randomized and approximate queries stay within their stated error bounds."""

import math

import numpy as np
import pytest

from playtally.queries import quality, splits, text
from playtally.queries.text_sql import REVIEW_TOKENS, TERM_STATISTICS
from tests.support import (
    assert_same_rows,
    query_clean_rows,
    collect_rows,
    run_sql,
    query_usable_rows,
)


@pytest.fixture(params=["crawl", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_binomial(outcomes, probability):
    assert abs(sum(outcomes) - probability * len(outcomes)) <= 5 * math.sqrt(
        probability * (1 - probability) * len(outcomes)
    )


def assert_within_one_percent_of_rank(estimate, values, pct):
    n = len(values)
    assert (
        estimate
        in sorted(values)[
            max((pct - 1) * n // 100 - 1, 0) : math.ceil((pct + 1) * n / 100)
        ]
    )


def test_sample_is_uniform_without_replacement(spark, folder):
    clean_rows = query_clean_rows(folder, "row_id, username, product_id, hours")
    sample = collect_rows(splits.sample_reviews(spark, folder))
    sample_set = set(sample)
    assert len(sample_set) == len(sample) and sample_set <= set(clean_rows)
    for rows in (
        clean_rows,
        clean_rows[: len(clean_rows) // 2],
        clean_rows[len(clean_rows) // 2 :],
    ):
        assert_binomial([row in sample_set for row in rows], 0.05)


def test_random_split_is_independent_of_the_sample(spark, folder):
    split = splits.random_split(spark, folder).toPandas().sort_values("row_id")
    assert (
        split[["row_id", "hours"]].values.tolist()
        == query_usable_rows(folder)[["row_id", "hours"]].values.tolist()
    )
    assert (split.fold.isna() == (split.subset == "dev")).all()
    for rows in (
        split,
        split[
            split.row_id.isin(splits.sample_reviews(spark, folder).toPandas().row_id)
        ],
    ):
        assert_binomial(rows.subset == "dev", 0.2)
        for fold in range(3):
            assert_binomial(rows.fold == fold, 0.8 / 3)


def test_approx_numeric_quantiles_are_within_rank_error(spark, folder):
    quantiles = quality.approx_numeric_quantiles(spark, folder).collect()
    assert len(quantiles) == 30
    for column in {row.column_name for row in quantiles}:
        values = [
            value
            for (value,) in query_clean_rows(folder, column, f"isfinite({column})")
        ]
        for row in (row for row in quantiles if row.column_name == column):
            assert row.n_values == len(values)
            assert_within_one_percent_of_rank(row.value, values or [None], row.pct)


def test_approx_outlier_threshold_is_within_rank_error(spark, folder):
    train = query_usable_rows(folder, "subset = 'train'")
    rows = collect_rows(splits.trim_outliers_approx(spark, folder))
    threshold = rows[0][2]
    assert_within_one_percent_of_rank(threshold, train.hours, 90)
    assert_same_rows(
        rows,
        [
            (row.row_id, row.hours, threshold, row.hours <= threshold)
            for row in train.itertuples()
        ],
    )


def test_approx_product_thresholds_are_within_rank_error(spark, folder):
    hours_by_product = dict(list(query_usable_rows(folder).groupby("product_id").hours))
    rows = quality.approx_product_thresholds(spark, folder).collect()
    assert sorted(row.product_id for row in rows) == sorted(hours_by_product)
    for product_id, n_rows, median, threshold, n_kept in rows:
        assert (n_rows, n_kept) == (
            len(hours_by_product[product_id]),
            np.sum(hours_by_product[product_id] <= threshold),
        )
        assert_within_one_percent_of_rank(median, hours_by_product[product_id], 50)
        assert_within_one_percent_of_rank(threshold, hours_by_product[product_id], 90)


def test_approx_distinct_counts_are_within_relative_error(spark, folder):
    usable_rows = query_usable_rows(folder)
    tokens = {
        row_id: words.split()
        for row_id, _, _, words in run_sql(folder, REVIEW_TOKENS)[1]
    }
    rows_by_period = {"all": usable_rows, **dict(list(usable_rows.groupby("period")))}
    estimates = {
        period: counts
        for period, *counts in quality.approx_distinct_profile(spark, folder).collect()
    }
    assert estimates.keys() == rows_by_period.keys()
    for period, rows in rows_by_period.items():
        n_pairs = len(rows[["username", "product_id"]].dropna().drop_duplicates())
        n_terms = len({word for row_id in rows.row_id for word in tokens[row_id]})
        exact_counts = [
            rows.username.nunique(),
            rows.product_id.nunique(),
            n_pairs,
            n_terms,
        ]
        assert estimates[period][0] == len(rows)
        assert estimates[period][1:] == pytest.approx(exact_counts, rel=0.03)


def test_approx_frequent_terms_are_within_error_bounds(spark, folder):
    n_docs = len(query_usable_rows(folder, "subset = 'train'"))
    exact_counts = {
        term: doc_freq for term, doc_freq, _, _ in run_sql(folder, TERM_STATISTICS)[1]
    }
    estimates = dict(text.approx_frequent_terms(spark, folder).collect())
    assert estimates.keys() >= {
        term for term, doc_freq in exact_counts.items() if doc_freq >= 0.01 * n_docs
    }
    for term, estimate in estimates.items():
        assert (
            exact_counts[term] >= 0.008 * n_docs
            and 0 <= exact_counts[term] - estimate <= 0.002 * n_docs
        )
