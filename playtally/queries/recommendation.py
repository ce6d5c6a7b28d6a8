"""Queries that train the recommender and its baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from playtally.functions.numbers import log_target, inverse_log_target
from playtally.models.als import fit_als
from playtally.models.als_tuning import cross_validate
from playtally.models.offsets import fit_offsets
from playtally.operators.cleaning import IS_INTERACTION, filter_valid_reviews
from playtally.operators.splits import random_fold
from playtally.operators.tables import union_with_labels
from playtally.plans import recommendation, refreshing
from playtally.plans.holdout import REGRESSION_TRIM, Holdout
from playtally.plans.recommendation import log_ratings
from playtally.queries import catalog
from playtally.queries.catalog import with_output_schema
from playtally.scratch import scratch_folder


@with_output_schema(
    "row_id bigint, username string, product_id string, hours double, subset string, sweeps int, prediction double"
)
def train_recommender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune, save and reload the recommender, then predict hours for every interaction."""
    output_dir = scratch_folder(spark, "recommender")
    result = recommendation.train_recommender(
        spark, catalog.reviews(spark, sf_dir), output_dir
    )
    return result.predictions.withColumn("sweeps", lit(result.sweeps))


@with_output_schema(
    "sweeps int, n_rows bigint, n_scored bigint, coverage double, rmse double, n_under bigint, n_over bigint, "
    "under_pct double, over_pct double"
)
def recommender_dev_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a recommender and return its error (in hours) and prediction coverage on the dev set."""
    output_dir = scratch_folder(spark, "recommender")
    result = recommendation.train_recommender(
        spark, catalog.reviews(spark, sf_dir), output_dir
    )
    return result.dev_metrics.withColumn("sweeps", lit(result.sweeps))


@with_output_schema("kind string, id string, n_ratings bigint, features array<float>")
def als_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ALS on the log hours of all interactions and return the user and product latent factors."""
    factors = fit_als(log_ratings(filter_valid_reviews(catalog.reviews(spark, sf_dir))))
    return union_with_labels(
        "kind", {"user": factors.users, "product": factors.products}
    )


@with_output_schema(
    "row_id bigint, sweeps int, fold int, log_hours double, score double, mean_rmse double, best boolean"
)
def als_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return out-of-fold scores for the outlier-trimmed training interactions after 5, 10 and 15 ALS iterations."""
    holdout = Holdout.of(catalog.reviews(spark, sf_dir), "username", "product_id")
    train_df = holdout.rows.filter(holdout.is_fit(REGRESSION_TRIM)).withColumn(
        "fold", random_fold()
    )
    cv_result = cross_validate(log_ratings(train_df, "row_id", "fold"))
    rmse_by_iterations = map_from_arrays(
        lit(list(cv_result.mean_rmse)), lit(list(cv_result.mean_rmse.values()))
    )
    return cv_result.scores.withColumns(
        {
            "log_hours": col("rating"),
            "mean_rmse": rmse_by_iterations[col("sweeps")],
            "best": col("sweeps") == cv_result.best_sweeps,
        }
    )


@with_output_schema("sweep int, n_ratings bigint, rmse double, objective double")
def als_warm_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Warm-start ALS from the saved product factors and return training metrics for each iteration."""
    product_factors = catalog.saved_embedding(spark, sf_dir, "product").vectors()
    output_dir = scratch_folder(spark, "warm-start")
    return refreshing.warm_start(
        catalog.reviews(spark, sf_dir), product_factors, output_dir, interim_users=False
    )


@with_output_schema(
    "row_id bigint, user_offset double, product_offset double, prediction double"
)
def bias_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict hours for each dev review from the global mean plus the user and product biases."""
    holdout = Holdout.of(catalog.reviews(spark, sf_dir), "username", "product_id")
    model = fit_offsets(
        holdout.train.filter(IS_INTERACTION).withColumn("rating", log_target("hours"))
    )
    return model.transform(holdout.dev).withColumn(
        "prediction", inverse_log_target("score")
    )


@with_output_schema(
    "model string, n_rows bigint, rmse_log double, rmse_hours double, n_under bigint, n_over bigint"
)
def compare_hours_predictors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the text estimator and matrix factorisation with a constant baseline on the same dev set."""
    raw_df = catalog.reviews_to_tokenize(spark, sf_dir)
    stop_words = catalog.stop_words(spark, sf_dir)
    return recommendation.compare_hours_predictors(raw_df, stop_words)
