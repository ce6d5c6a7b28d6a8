"""Test ALS factorisation and serving against a reference that solves one ridge regression per ID."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.ml.recommendation import ALS

from playtally.functions.numbers import log_target, inverse_log_target
from playtally.models.als import RatingBlocks, fit_als
from playtally.models.als_tuning import cross_validate, score_pairs
from playtally.models.mllib_import import load_mllib_recommender
from playtally.operators.cleaning import filter_interactions
from playtally.operators.splits import random_fold
from playtally.plans import recommendation, refreshing
from playtally.queries import recommendation as queries
from playtally.queries import catalog
from playtally.queries.catalog_sql import SAVED_VECTORS, build_query
from playtally.queries.estimation_sql import regression, text_model
from playtally.session import ROWS_PER_TASK
from playtally.sources.publication import current_version, load_published
from tests.support import (
    assert_same_rows,
    override_spark_conf,
    run_sql,
    query_usable_rows,
)


def load_saved_vectors(folder, kind):
    id_column = "username" if kind == "user" else "product_id"
    _, rows = run_sql(
        folder,
        build_query(
            SAVED_VECTORS, f"SELECT {id_column}, {kind}_vector FROM {kind}_vectors"
        ),
    )
    return {entity_id: np.array(vector) for entity_id, vector in rows}


def solve_ridge_factors(ratings, id_column, fixed_id_column, fixed_factors):
    factors = {}
    for entity_id, rows in ratings.groupby(id_column):
        design_matrix = np.array(
            [fixed_factors[fixed_id] for fixed_id in rows[fixed_id_column]], float
        )
        penalty = 0.1 * len(rows) * np.eye(50)
        factors[entity_id] = np.linalg.solve(
            design_matrix.T @ design_matrix + penalty, design_matrix.T @ rows.log_hours
        )
    return factors


def compute_residuals(ratings, users, products):
    return np.array(
        [
            users[row.username] @ products[row.product_id] - row.log_hours
            for row in ratings.itertuples()
        ]
    )


def has_known_user_and_product(known_ratings, ratings):
    return ratings.username.isin(known_ratings.username) & ratings.product_id.isin(
        known_ratings.product_id
    )


def rms(values):
    return float(np.sqrt(np.mean(np.square(values))))


@pytest.fixture(params=["crawl", "odd"])
def folder(request) -> str:
    """Return the path to the crawl dataset, or to the edge-case dataset with hot-key splitting enabled."""
    if request.param == "odd":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


def test_als_fits_ratings_and_product_factors_match_ridge_solution(spark, folder):
    ratings = query_usable_rows(folder, "interaction")
    factors = dict(
        list(
            queries.als_factors(spark, folder)
            .toPandas()
            .set_index("id")
            .groupby("kind")
        )
    )
    users, products = (
        factors[kind].features.map(np.array).to_dict() for kind in ("user", "product")
    )
    assert (
        factors["user"].n_ratings.to_dict() == ratings.username.value_counts().to_dict()
    )
    assert (
        factors["product"].n_ratings.to_dict()
        == ratings.product_id.value_counts().to_dict()
    )
    for product_id, expected in solve_ridge_factors(
        ratings, "product_id", "username", users
    ).items():
        assert np.linalg.norm(products[product_id] - expected) < 1e-5
    assert (
        rms(compute_residuals(ratings, users, products)) < ratings.log_hours.std() / 2
    )


def test_multiple_blocks_per_partition_produce_same_factors(spark, crawl):
    ratings = recommendation.log_ratings(
        filter_interactions(catalog.reviews(spark, crawl))
    )

    def fit_product_factors() -> list:
        return [
            row.features
            for row in fit_als(ratings, rank=3, sweeps=2)
            .products.orderBy("id")
            .collect()
        ]

    with override_spark_conf(spark, {ROWS_PER_TASK: "100"}):
        users = RatingBlocks.of(ratings).users
        assert users.blocks.count() > 5 * users.blocks.rdd.getNumPartitions()
        multi_block_factors = fit_product_factors()
    np.testing.assert_allclose(multi_block_factors, fit_product_factors(), atol=1e-4)


def test_warm_start_resumes_from_last_published_sweep(spark, folder, tmp_path):
    products = load_saved_vectors(folder, "product")
    ratings = query_usable_rows(folder, "interaction")
    ratings = ratings[ratings.product_id.isin(products)]
    expected = []
    for sweep in (1, 2, 3):
        users = solve_ridge_factors(ratings, "username", "product_id", products)
        products = solve_ridge_factors(ratings, "product_id", "username", users)
        residuals = compute_residuals(ratings, users, products)
        squared_norm_sum = sum(
            np.square([users[row.username], products[row.product_id]]).sum()
            for row in ratings.itertuples()
        )
        expected.append(
            (
                sweep,
                len(ratings),
                rms(residuals),
                residuals @ residuals + 0.1 * squared_norm_sum,
            )
        )

    raw_df = catalog.reviews(spark, folder)
    initial_factors = catalog.saved_embedding(spark, folder, "product").vectors()
    assert_same_rows(
        refreshing.warm_start(raw_df, initial_factors, str(tmp_path), sweeps=2),
        expected[:2],
    )
    assert_same_rows(
        refreshing.warm_start(raw_df, initial_factors, str(tmp_path), sweeps=3),
        expected,
    )
    assert current_version(spark, str(tmp_path)) == 3
    for product_id, features in (
        load_published(spark, str(tmp_path)).tables["product_factors"].collect()
    ):
        np.testing.assert_allclose(features, products[product_id], atol=1e-9)


def test_shared_cross_validation_matches_independent_fits(spark, odd):
    interactions = filter_interactions(catalog.reviews(spark, odd)).withColumn(
        "fold", random_fold()
    )
    ratings = recommendation.log_ratings(interactions, "row_id", "fold")
    cv_result = cross_validate(ratings, grid=[1, 3], rank=4)

    def assert_same_scores(*dfs):
        actual, expected = (
            df.toPandas().sort_values("row_id").score.to_numpy(float) for df in dfs
        )
        np.testing.assert_allclose(actual, expected, atol=1e-4)

    for sweeps, fold in ((1, 0), (3, 2)):
        fold_factors = fit_als(ratings.where(f"fold != {fold}"), rank=4, sweeps=sweeps)
        holdout_scores = score_pairs(ratings.where(f"fold = {fold}"), fold_factors)
        assert_same_scores(
            cv_result.scores.where(f"fold = {fold} AND sweeps = {sweeps}"),
            holdout_scores,
        )
    refit_factors = fit_als(ratings, rank=4, sweeps=cv_result.best_sweeps)
    assert_same_scores(
        score_pairs(ratings, cv_result.best_factors),
        score_pairs(ratings, refit_factors),
    )


def test_imported_mllib_model_matches_mllib_predictions(spark, odd, tmp_path):
    ratings = filter_interactions(catalog.reviews(spark, odd)).withColumn(
        "rating", log_target("hours")
    )
    indexed = ratings
    for kind, column in (("user", "username"), ("product", "product_id")):
        indexer = StringIndexer(
            inputCol=column, outputCol=kind, handleInvalid="keep"
        ).fit(ratings.where("row_id < 900"))
        indexer.save(f"{tmp_path}/{kind}_indexer")
        indexed = indexer.transform(indexed)
    als = ALS(
        rank=3, maxIter=2, itemCol="product", coldStartStrategy="drop", seed=0
    ).fit(indexed.where("row_id < 900"))
    als.save(f"{tmp_path}/als_model")

    expected = dict(
        als.transform(indexed)
        .select("row_id", inverse_log_target("prediction"))
        .collect()
    )
    predictions = load_mllib_recommender(spark, str(tmp_path)).predict_pairs(ratings)
    assert 0 < len(expected) < ratings.count()
    assert dict(predictions.select("row_id", "prediction").collect()) == pytest.approx(
        expected, rel=1e-4, abs=1e-5
    )
