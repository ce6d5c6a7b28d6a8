"""Evaluate recommenders against users' subsequent reviews and promote the better model."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, lit, sqrt

from playtally.functions.numbers import log_target
from playtally.models.als import N_ITERATIONS
from playtally.models.recommender import (
    Embedding,
    Recommender,
    load_recommender,
    save_recommender,
)
from playtally.models.top_products import ProductSearch
from playtally.operators.cleaning import clean_table, filter_interactions
from playtally.operators.joins import shuffle_join
from playtally.operators.metrics import filter_valid_predictions
from playtally.operators.ranking import add_row_numbers
from playtally.operators.tables import create_metrics_table, union_with_labels
from playtally.plans.merging import MERGE_KEYS
from playtally.plans.refreshing import warm_start
from playtally.schema import ID_COLUMNS
from playtally.scratch import materialize, materialize_with_metrics
from playtally.session import parallel_map
from playtally.sources.publication import current_version, load_published


def _retrain_recommender(
    raw: DataFrame, saved_model: Recommender, staging_dir: str, n_iterations: int
) -> Recommender:
    """Warm-start from the saved product factors and return a recommender with new id dictionaries."""
    spark = raw.sparkSession
    warm_start(
        raw,
        saved_model.vectors("product"),
        staging_dir,
        n_iterations,
        interim_users=False,
    )
    factors = (
        load_published(spark, staging_dir).tables
        if current_version(spark, staging_dir)
        else {}
    )

    def build_embedding(kind: str) -> Embedding:
        vectors = (
            factors[f"{kind}_factors"]
            if factors
            else create_metrics_table(spark, [], "id string, features array<double>")
        )
        indexed = add_row_numbers(vectors, ["id"], "id_index", start=0)
        return Embedding(
            indexed.select("id", "id_index"), indexed.select("id_index", "features")
        )

    return Recommender(
        *parallel_map(spark, ID_COLUMNS, build_embedding).values(), saved_model.rank
    )


def promote_recommender(
    raw: DataFrame,
    feed: DataFrame,
    root: str,
    staging_dir: str,
    n_iterations: int = N_ITERATIONS,
) -> DataFrame:
    """Retrain the model under ``root`` on the raw reviews, and replace it only if log-scale RMSE improves.

    Both models are evaluated on feed pairs that are absent from the reviews and that both can score.
    Retraining checkpoints to ``staging_dir`` and resumes from there, so ``root`` always holds a complete model.
    """
    spark = raw.sparkSession
    saved_model = load_recommender(spark, root)
    models = {
        "saved": saved_model,
        "retrained": _retrain_recommender(raw, saved_model, staging_dir, n_iterations),
    }

    deliveries = (
        filter_interactions(feed).select("delivery_id", *MERGE_KEYS, "hours").distinct()
    )
    scored = test = materialize(
        shuffle_join(
            deliveries,
            filter_interactions(raw).select(MERGE_KEYS).distinct(),
            MERGE_KEYS,
            "anti",
        )
    )
    for name, model in models.items():
        scored = model.for_users_of(test).transform(scored)
        scored = scored.withColumnRenamed("prediction", name).drop(
            "user_known", "product_known"
        )
    test, counts = materialize_with_metrics(
        scored, n_test="count(*)", **{name: f"count({name})" for name in models}
    )

    scored_by_both = filter_valid_predictions(
        filter_valid_predictions(test, prediction="saved"), prediction="retrained"
    )
    residuals = {
        name: (log_target(name) - log_target("hours"), col(name) - col("hours"))
        for name in models
    }
    n_common, *rmses = scored_by_both.agg(
        count("*"),
        *(
            array(*(sqrt(avg(residual**2)) for residual in pair))
            for pair in residuals.values()
        ),
    ).first()
    best_name = "retrained" if n_common and rmses[1][0] < rmses[0][0] else "saved"
    if best_name == "retrained":
        save_recommender(spark, models[best_name], root)
    counts[best_name] = (
        load_recommender(spark, root).for_users_of(test).predict_pairs(test).count()
    )

    rows = [
        (name, counts["n_test"], counts[name], n_common, *rmse, name == best_name)
        for name, rmse in zip(models, rmses)
    ]
    columns = "model string, n_test long, n_scored long, n_common long, rmse_log double, rmse_hours double"
    return create_metrics_table(spark, rows, f"{columns}, published boolean")


def _build_popularity_baseline(
    search: ProductSearch, reviews: DataFrame
) -> ProductSearch:
    """Return a copy of ``search`` with 1-D vectors whose dot product is the product's review count."""
    review_counts = shuffle_join(
        search.products.table,
        reviews.groupBy("product_id").count(),
        "product_id",
        "left",
    )
    products = search.products.with_table(
        review_counts.withColumn("features", expr("array(coalesce(count, 0D))"))
    )
    return replace(
        search,
        users=search.users.withColumn("features", expr("array(1D)")),
        products=products,
    )


def evaluate_recommendations(
    model: Recommender, raw: DataFrame, feed: DataFrame, k: int = 10
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` on the feed for the 'recommender' and the 'popular' baseline.

    A product is relevant if the user reviews it for the first time in the feed. Only users with a
    relevant product are evaluated; the result is empty if there are none.
    """
    reviews = materialize(clean_table(raw).select(MERGE_KEYS))
    search = ProductSearch.of(model, reviews)
    feed_pairs = search.with_indexes(clean_table(feed)).distinct()
    relevant = materialize(
        shuffle_join(feed_pairs, search.reviewed.distinct(), feed_pairs.columns, "anti")
    )
    relevant_counts = relevant.groupBy("username").agg(expr("count(*) AS n_relevant"))
    users, metrics = materialize_with_metrics(
        shuffle_join(search.users, relevant_counts, "username"), n_users="count(*)"
    )
    search = replace(search, users=users, n_users=metrics["n_users"])

    top_k = union_with_labels(
        "method",
        {
            "recommender": search.scores(k),
            "popular": _build_popularity_baseline(search, reviews).scores(k),
        },
    )
    labeled = shuffle_join(
        top_k, relevant.withColumn("hit", lit(1)), relevant.columns, "left"
    ).fillna(0, "hit")
    ideal_dcg = f"aggregate(sequence(1, least(n_relevant, {k})), 0D, (gain, at) -> gain + 1 / log2(at + 1))"
    n_users = "count_if(place = 1)"
    return (
        shuffle_join(labeled, users.drop("features"), "username")
        .groupBy("method")
        .agg(
            expr(f"{n_users} AS n_users"),
            expr("sum(n_relevant) FILTER (WHERE place = 1) AS n_relevant"),
            expr("sum(hit) AS n_hits"),
            expr("count(DISTINCT product_index) AS n_products"),
            expr(f"sum(hit) / {k} / {n_users} AS precision"),
            expr(f"sum(hit / n_relevant) / {n_users} AS recall"),
            expr(f"sum(hit / log2(place + 1) / {ideal_dcg}) / {n_users} AS ndcg"),
        )
    )
