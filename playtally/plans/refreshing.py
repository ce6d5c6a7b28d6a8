"""Incrementally refresh a recommender without training from scratch. The saved model is never modified."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playtally.functions.vectors import dot_product
from playtally.models.als import (
    REGULARIZATION,
    N_ITERATIONS,
    Factors,
    Inbox,
    RatingBlocks,
    partition_ratings,
)
from playtally.models.recommender import Recommender
from playtally.operators.cleaning import clean_table, filter_valid_reviews
from playtally.operators.dictionaries import extend_dictionary
from playtally.operators.joins import Lookup
from playtally.operators.tables import create_metrics_table
from playtally.plans.recommendation import log_ratings
from playtally.schema import ID_COLUMNS
from playtally.scratch import materialize
from playtally.session import parallel_map
from playtally.sources.publication import (
    Publication,
    current_version,
    load_published,
    publish,
    publish_table,
)


def _cast_features_to_double(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("id", "features::array<double> AS features")


def _ids_with_vectors(vectors: DataFrame, side: str) -> Lookup:
    return Lookup.of(vectors.selectExpr(f"id AS {side}"), side)


def _compute_fit_metrics(factors: Factors, reg: float) -> tuple[int, float, float]:
    """Return the rating count, RMSE and objective. Products are solved last, so their residuals are the model's."""
    penalty = (col("n_ratings") * reg * dot_product("features", "features")).alias(
        "penalty"
    )
    loss_terms = factors.products.select("n_ratings", "squared_error", penalty)
    loss_terms = loss_terms.unionByName(
        factors.users.select(penalty), allowMissingColumns=True
    )
    metrics = (
        "sum(n_ratings)",
        "sqrt(sum(squared_error) / sum(n_ratings))",
        "sum(squared_error) + sum(penalty)",
    )
    return tuple(loss_terms.selectExpr(*metrics).first())


def warm_start(
    raw: DataFrame,
    product_vectors: DataFrame,
    output: str,
    sweeps: int = N_ITERATIONS,
    reg: float = REGULARIZATION,
    interim_users: bool = True,
) -> DataFrame:
    """Retrain from saved (``id``, ``features``) product vectors, and return training metrics per ALS iteration.

    Each iteration checkpoints ``user_factors``, ``product_factors`` and the metric history under ``output``.
    A rerun resumes from the latest checkpoint. Resuming needs only the product factors, so if
    ``interim_users`` is false, the much larger ``user_factors`` table is published only on the final iteration.
    """
    spark = raw.sparkSession
    initial_factors = _cast_features_to_double(product_vectors)
    history = []
    if current_version(spark, output):
        checkpoint = load_published(spark, output)
        initial_factors = checkpoint.tables["product_factors"]
        history = checkpoint.settings["history"]
        if len(history) >= sweeps and "user_factors" not in checkpoint.tables:
            initial_factors, history, sweeps = (
                checkpoint.tables["earlier_product_factors"],
                history[:-1],
                len(history),
            )

    if len(history) < sweeps:
        ratings = _ids_with_vectors(initial_factors, "product").join(
            log_ratings(filter_valid_reviews(raw)), "semi"
        )
        blocks = partition_ratings(
            ratings,
            initial_factors.selectExpr("coalesce(max(size(features)), 0)").first()[0],
            reg,
        )
        products = blocks.given_products(initial_factors)
        while blocks.n_ratings and len(history) < sweeps:
            factors = blocks.sweep(products)
            history.append((len(history) + 1, *_compute_fit_metrics(factors, reg)))
            include_users = interim_users or len(history) == sweeps
            tables = (
                {"user_factors": factors.users}
                if include_users
                else {"earlier_product_factors": products}
            )
            tables["product_factors"] = products = factors.products
            tables = {
                name: table.select("id", "features") for name, table in tables.items()
            }
            publish(spark, output, Publication(tables, {"history": history}))
    return create_metrics_table(
        spark, history, "sweep int, n_ratings long, rmse double, objective double"
    )


def fold_in_users(
    raw: DataFrame, model: Recommender, output: str, reg: float = REGULARIZATION
) -> DataFrame:
    """Compute and publish vectors for users who have none, holding the product vectors fixed."""
    known_ids = parallel_map(
        raw.sparkSession,
        ID_COLUMNS,
        lambda side: _ids_with_vectors(model.vectors(side), side),
    )
    ratings = log_ratings(filter_valid_reviews(raw), "hours")
    ratings = ratings if model.log_scale else ratings.withColumn("rating", col("hours"))
    blocks = RatingBlocks.of(
        known_ids["user"].join(known_ids["product"].join(ratings, "semi"), "anti"), reg
    )
    product_factors = blocks.products.given_vectors(
        _cast_features_to_double(model.vectors("product"))
    )
    vectors = blocks.users.solve(Inbox.of(product_factors)).selectExpr(
        "id AS username",
        "features",
        "n_ratings",
        "sqrt(squared_error / n_ratings) AS fit_rmse",
    )
    return publish_table(vectors, output)


def extend_dictionaries(
    feed: DataFrame, dictionaries: Mapping[str, DataFrame], output: str
) -> Mapping[str, DataFrame]:
    """Add new ids from the cleaned feed to both dictionaries, and publish them under ``output``."""
    spark = feed.sparkSession
    deliveries = materialize(
        clean_table(feed).select("delivery_id", *ID_COLUMNS.values()).distinct()
    )

    def add_new_ids(kind: str) -> DataFrame:
        feed_ids = deliveries.selectExpr(f"{ID_COLUMNS[kind]} AS id")
        return extend_dictionary(dictionaries[kind], feed_ids, "id", "id_index")

    publish(spark, output, Publication(parallel_map(spark, dictionaries, add_new_ids)))
    return load_published(spark, output).tables
