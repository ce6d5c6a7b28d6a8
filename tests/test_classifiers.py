import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from playtally.models.estimator import load_estimator
from playtally.models.features import REVIEW_BRANCHES, FeatureRecipe, FittedFeatures
from playtally.models.naive_bayes import fit_naive_bayes
from playtally.models.regression import fit_linear_regression, fit_scaling
from playtally.operators.cleaning import filter_valid_reviews
from playtally.operators.metrics import classification_metrics
from playtally.operators.splits import ordered_split
from playtally.operators.tables import create_metrics_table
from playtally.plans import estimation, periods
from playtally.queries import catalog
from playtally.queries.estimation_sql import ESTIMATION_SWITCH_GRID
from tests.odd_tables import STOP_WORDS
from tests.support import assert_same_rows, run_sql, query_usable_rows

FEATURE_RECIPE = FeatureRecipe(STOP_WORDS)


def documents(spark, labelled_texts):
    rows = [
        (i, label, text, i % 5 == 0) for i, (label, text) in enumerate(labelled_texts)
    ]
    df = create_metrics_table(
        spark, rows, "row_id long, label int, text string, early_access boolean"
    )
    return FEATURE_RECIPE.extract(df.repartition(3), "row_id", "label")


def in_order(df, column):
    return [row[column] for row in df.orderBy("row_id").collect()]


def test_features_combine_l2_normalized_terms_with_unscaled_columns(spark):
    train_docs = documents(spark, [(0, "aa aa bb"), (0, "aa"), (0, "the")])
    features = FittedFeatures.fit(train_docs, list(REVIEW_BRANCHES)).transform(
        documents(spark, [(0, "bb aa new aa")])
    )
    expected = {
        "term:aa": 0.835592,
        "term:bb": 0.549351,
        "text_length": 12,
        "early_access": 1,
    }
    assert dict(features.select("feature", "value").collect()) == pytest.approx(
        expected, abs=1e-6
    )


class TestNaiveBayes:
    def test_out_of_vocabulary_text_falls_back_to_unsmoothed_prior(self, spark):
        model = fit_naive_bayes(
            documents(spark, [(0, "aa"), (1, "bb"), (1, "bb"), (1, "!")])
        )
        assert model.transform(
            documents(spark, [(0, "new")])
        ).first().probabilities == pytest.approx([0.25, 0.75])

    def test_preserves_label_values_and_breaks_ties_by_lowest_label(self, spark):
        model = fit_naive_bayes(documents(spark, [(1, "aa"), (3, "bb")]))
        test_docs = documents(spark, [(0, "aa"), (0, "bb"), (0, "bb aa"), (0, "")])
        assert in_order(model.transform(test_docs), "prediction") == [1, 3, 1, 1]

    def test_single_class_with_empty_vocabulary(self, spark):
        model = fit_naive_bayes(documents(spark, [(0, "!")]))
        assert in_order(
            model.transform(documents(spark, [(0, "aa")])), "probabilities"
        ) == [[1, 0]]


class TestRegression:
    def test_matches_numpy_least_squares(self, spark):
        values = np.random.default_rng(0).normal([1e6, 0, 0, 0], [50, 1, 1, 1], (60, 4))
        df = create_metrics_table(
            spark, values.tolist(), "a double, b double, c double, y double"
        ).repartition(4)
        model = fit_linear_regression(df, ["a", "b", "c"], col("y"), standardized=["a"])
        a, b, c, y = values.T
        expected, *_ = np.linalg.lstsq(
            np.column_stack([np.ones(60), (a - a.mean()) / a.std(), b, c]), y
        )
        assert [model.intercept, *model.weights.values()] == pytest.approx(
            expected, abs=1e-9
        )

    def test_collinear_features_get_zero_weight(self, spark):
        df = spark.range(9).selectExpr(
            "0.1D AS constant", "id AS x", "7 - id / 3 AS echo", "2 * id + 1 AS y"
        )
        model = fit_linear_regression(df, ["constant", "x", "echo"], col("y"))
        assert (model.intercept, model.weights) == (
            pytest.approx(1),
            {"constant": 0, "x": pytest.approx(2), "echo": 0},
        )

    def test_scaling_uses_population_standard_deviation(self, spark):
        df = create_metrics_table(
            spark, [(x, 5) for x in (1, 2, 3, 10)], "x int, constant int"
        )
        assert vars(fit_scaling(df, "x")) == pytest.approx(
            {"center": 4, "scale": 3.535534}
        )
        assert vars(fit_scaling(df, "constant")) == {"center": 5, "scale": 1}


def to_dense_matrix(features):
    """Pivot the features into a dense float32 matrix, matching the precision used for tree splits."""
    return (
        features.toPandas()
        .pivot(index="row_id", columns="feature", values="value")
        .fillna(0)
        .to_numpy(np.float32)
    )


def compute_reference_tree_leaves(features, row_indices, targets, depth):
    """Return the row indices in each leaf of a regression tree built by exhaustive split search."""

    def sum_squared_errors(indices):
        return np.var(targets[indices]) * len(indices)

    splits = [
        (row_indices[column < threshold], row_indices[column >= threshold])
        for column in features[row_indices].T
        for threshold in np.unique(column)[1:]
    ]
    best_split = min(
        splits, key=lambda split: sum(map(sum_squared_errors, split)), default=None
    )
    if (
        not depth
        or best_split is None
        or sum(map(sum_squared_errors, best_split))
        > sum_squared_errors(row_indices) - 1e-9
    ):
        return [row_indices]
    return [
        leaf
        for child in best_split
        for leaf in compute_reference_tree_leaves(features, child, targets, depth - 1)
    ]


def generate_noisy_texts(n_rows, n_classes):
    rng = random.Random(3)
    labels = rng.choices(range(n_classes), k=n_rows)
    word_lists = (
        [f"w{int(rng.gauss(label * 2, 2))}" for _ in range(rng.randrange(6))]
        for label in labels
    )
    return [(label, " ".join(words) or "!") for label, words in zip(labels, word_lists)]


def compute_accuracy_metrics(rows) -> list:
    """Return the row count, accuracy, and counts of underpredictions and overpredictions."""
    return [
        len(rows),
        (rows.prediction == rows.label).mean(),
        sum(rows.prediction < rows.label),
        sum(rows.prediction > rows.label),
    ]


class TestJobs:
    @pytest.fixture
    def dev(self, spark, odd):
        return ordered_split(filter_valid_reviews(catalog.reviews(spark, odd))).where(
            "subset = 'dev'"
        )

    def test_saved_estimator_respects_outlier_and_log_scale_flags(
        self, spark, odd, dev, tmp_path
    ):
        inputs = (spark, catalog.reviews(spark, odd), STOP_WORDS, str(tmp_path))
        metrics = estimation.estimate_hours(
            *inputs, remove_outliers=False, log_scale=False
        ).first()
        _, _, n_fit, mse, *error_metrics = min(run_sql(odd, ESTIMATION_SWITCH_GRID)[1])
        assert [
            metrics.n_fit,
            metrics.rmse_hours,
            metrics.n_under,
            metrics.n_over,
        ] == pytest.approx([n_fit, *error_metrics])
        estimates = (
            load_estimator(spark, f"{tmp_path}/estimator")
            .estimate(dev, "row_id")
            .join(dev, "row_id")
        )
        assert estimates.selectExpr("avg(pow(estimate - hours, 2))").first()[
            0
        ] == pytest.approx(mse)

    def test_cutoff_year_is_configurable_and_undated_rows_are_reported(
        self, spark, odd, tmp_path
    ):
        years = query_usable_rows(odd).review_year
        inputs = (spark, catalog.reviews(spark, odd), STOP_WORDS, str(tmp_path))
        result_df = periods.cross_period_evaluation(
            *inputs, last_early_year=2015, n_bins=3
        )
        n_early = int(sum(years <= 2015))
        n_late = int(sum(years > 2015))
        n_undated = int(sum(years.isna()))
        expected = [
            ("early_to_late", n_early, n_late, n_undated),
            ("late_to_early", n_late, n_early, n_undated),
        ]
        assert_same_rows(
            result_df.select("direction", "n_train", "n_test", "n_undated"), expected
        )
