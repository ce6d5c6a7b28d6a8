"""Train the recommender and compare it with other models for predicting hours."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit, when

from playtally.functions.numbers import log_target, inverse_log_target
from playtally.models.als import RANK, REGULARIZATION, fit_als
from playtally.models.als_tuning import ITERATION_GRID, cross_validate, score_pairs
from playtally.models.recommender import (
    Embedding,
    Recommender,
    load_recommender,
    save_recommender,
)
from playtally.operators.cleaning import IS_INTERACTION, HAS_VALID_HOURS
from playtally.operators.dictionaries import encode_ids, index_ids
from playtally.operators.joins import Lookup
from playtally.operators.metrics import regression_metrics
from playtally.operators.quantiles import approx_quantile
from playtally.operators.splits import SEED, random_fold, random_split, sample_rows
from playtally.plans.estimation import TextStage, hours_error_metrics
from playtally.plans.holdout import IS_DEV, IS_TRAIN, REGRESSION_TRIM
from playtally.plans.ingestion import (
    ReviewSource,
    build_clean_snapshot,
    with_source_row_id,
)
from playtally.schema import ID_COLUMNS
from playtally.scratch import materialize
from playtally.session import parallel_map, run_in_parallel
from playtally.sources.files import write_text

_log = logging.getLogger(__name__)


def log_ratings(reviews: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert reviews that have both ids to (``user``, ``product``, ``rating``), with log-scaled hours as the rating."""
    ratings = reviews.filter(IS_INTERACTION).withColumn("rating", log_target("hours"))
    return ratings.selectExpr(
        *extra_columns, "username AS user", "product_id AS product", "rating"
    )


def fit_dictionaries(train: DataFrame) -> dict[str, DataFrame]:
    """Build the 'user' and 'product' id dictionaries, each with ``id``, ``n_rows`` and ``id_index``."""

    def fit_dictionary(kind: str) -> DataFrame:
        return index_ids(
            train.selectExpr(f"{ID_COLUMNS[kind]} AS id"), "id", "id_index"
        )

    return parallel_map(train.sparkSession, ID_COLUMNS, fit_dictionary)


def encode_interactions(
    reviews: DataFrame, dictionaries: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``user_index``, ``product_index`` and ``known``, which is true if neither is the reserved unknown-id index."""

    def build_lookup(kind: str) -> Lookup:
        column = ID_COLUMNS[kind]
        return Lookup.of(
            dictionaries[kind].selectExpr(
                f"id AS {column}", f"id_index AS {kind}_index"
            ),
            column,
        )

    users, products = parallel_map(
        reviews.sparkSession, ID_COLUMNS, build_lookup
    ).values()
    encoded = encode_ids(
        encode_ids(reviews, products, "product_index"), users, "user_index"
    )
    return encoded.withColumn(
        "known",
        expr(f"user_index < {users.n_rows} AND product_index < {products.n_rows}"),
    )


def _mark_outliers(df: DataFrame) -> DataFrame:
    """Set ``subset`` to 'trimmed' for training rows above an approximate percentile of training hours."""
    (threshold,) = approx_quantile(df.filter(IS_TRAIN), "hours", [REGRESSION_TRIM])
    is_outlier = expr(IS_TRAIN) & (col("hours") > lit(threshold))
    return df.withColumn("subset", when(is_outlier, "trimmed").otherwise(col("subset")))


def _build_embedding(dictionary: DataFrame, vectors: DataFrame) -> Embedding:
    return Embedding(
        dictionary.select("id", "id_index"),
        vectors.selectExpr("id AS id_index", "features"),
    )


@dataclass(frozen=True)
class TrainedRecommender:
    """Training result. ``predictions`` holds every interaction with its ``subset``: 'train', 'trimmed' or 'dev'."""

    model: Recommender
    sweeps: int
    predictions: DataFrame
    dev_metrics: DataFrame


def train_recommender(
    spark: SparkSession,
    source: ReviewSource,
    output: str,
    fraction: float = 1.0,
    remove_outliers: bool = True,
    log_scale: bool = True,
    grid: Sequence[int] = ITERATION_GRID,
    rank: int = RANK,
    reg: float = REGULARIZATION,
    seed: int = SEED,
) -> TrainedRecommender:
    """Train and tune a model on raw reviews, writing ``output/recommender`` and ``output/dev_metrics.json``.

    A committed clean snapshot under ``output`` is reused. The dictionaries are fitted before outlier
    removal, so an id may have an index but no vector. All predictions come from the reloaded model.
    """
    snapshot = build_clean_snapshot(spark, source, output, file_format="parquet")
    reviews = with_source_row_id(snapshot) if isinstance(source, str) else snapshot
    interactions = reviews.filter(f"{HAS_VALID_HOURS} AND {IS_INTERACTION}").select(
        "row_id", "username", "product_id", "hours"
    )
    interactions = materialize(
        random_split(sample_rows(interactions, fraction, seed), seed=seed)
    )

    dictionaries = fit_dictionaries(interactions.filter(IS_TRAIN))
    if remove_outliers:
        interactions = _mark_outliers(interactions)

    ratings = encode_interactions(interactions.filter(IS_TRAIN), dictionaries).select(
        col("user_index").alias("user"),
        col("product_index").alias("product"),
        (log_target("hours") if log_scale else col("hours")).alias("rating"),
        random_fold(seed=seed).alias("fold"),
    )
    cv_result = cross_validate(materialize(ratings), grid, rank=rank, reg=reg)
    users = _build_embedding(dictionaries["user"], cv_result.best_factors.users)
    products = _build_embedding(
        dictionaries["product"], cv_result.best_factors.products
    )
    save_recommender(
        spark, Recommender(users, products, rank, log_scale), f"{output}/recommender"
    )

    model = load_recommender(spark, f"{output}/recommender")
    predictions = materialize(
        model.transform(interactions).drop("user_known", "product_known")
    )
    coverage = expr("try_divide(n_scored, n_rows)")
    dev_metrics = regression_metrics(predictions.filter(IS_DEV)).withColumn(
        "coverage", coverage
    )
    report = {
        "sweeps": cv_result.best_sweeps,
        "cross_validation_rmse": cv_result.mean_rmse,
        **dev_metrics.first().asDict(),
    }
    write_text(spark, f"{output}/dev_metrics.json", json.dumps(report, indent=2))
    _log.info("recommender on the dev rows, in hours: %s", report)
    return TrainedRecommender(model, cv_result.best_sweeps, predictions, dev_metrics)


def compare_hours_predictors(raw: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Compare a constant baseline, the text estimator and ALS on the dev rows that all three can score."""
    stage = TextStage.fit(raw, stop_words, keep=list(ID_COLUMNS.values()))
    train = stage.documents.filter(stage.corpus.holdout.is_fit(REGRESSION_TRIM))
    mean_log_hours, regression, factors = run_in_parallel(
        raw.sparkSession,
        lambda: train.agg(avg(log_target("hours"))).first()[0],
        stage.fit_regression,
        lambda: fit_als(log_ratings(train)),
    )
    dev = stage.dev_estimates(regression).selectExpr(
        "hours",
        "username AS user",
        "product_id AS product",
        f"{mean_log_hours!r}D AS constant",
        "score AS regression",
    )
    return (
        score_pairs(dev, factors)
        .filter("score IS NOT NULL")
        .withColumnRenamed("score", "factorisation")
        .unpivot("hours", ["constant", "regression", "factorisation"], "model", "score")
        .withColumn("estimate", inverse_log_target("score"))
        .groupBy("model")
        .agg(expr("count(*) AS n_rows"), *hours_error_metrics())
    )
