"""Batch inference on new data with saved models. No models are refitted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, struct

from playtally.models.classifier import load_classifier
from playtally.models.estimator import HoursEstimator, load_estimator
from playtally.models.recommender import Recommender, load_recommender
from playtally.operators.cleaning import clean_table
from playtally.operators.joins import shuffle_join
from playtally.operators.splits import sample_rows
from playtally.schema import review_fields
from playtally.scratch import materialize
from playtally.sources.decoding import json_record
from playtally.sources.lines import number_lines, read_lines
from playtally.sources.publication import publish_table
from playtally.sources.records import parse_records

# Input columns for the text models. Hours are not required for inference.
TEXT_INPUTS = ("early_access", "text")


def parse_requests(lines: DataFrame, *extra_fields: str) -> DataFrame:
    """Parse the user and product ids of each JSON line verbatim, and materialize the result for downstream joins."""
    schema = review_fields("username", "product_id", *extra_fields)
    return materialize(parse_records(lines, json_record, schema).drop("line"))


def write_predictions(scored: DataFrame, output: str) -> DataFrame:
    """Publish predicted hours as JSON Lines, replacing the previous version, and return the reloaded table."""
    return publish_table(
        scored.select("username", "product_id", "prediction"), output, "json"
    )


def score_batch(
    spark: SparkSession,
    source: str,
    model_root: str,
    output: str,
    fraction: float = 1.0,
) -> DataFrame:
    """Predict hours for user-product pairs in JSON Lines files, skipping malformed lines and ids without a vector.

    A ``fraction`` below 1 scores a deterministic sample keyed on file name and line number.
    """
    lines = read_lines(spark, source)
    if fraction != 1:
        lines = sample_rows(
            number_lines(lines).withColumn("key", struct("file_name", "line_no")),
            fraction,
            key="key",
        )
    requests = parse_requests(lines.select("line"))
    return write_predictions(
        load_recommender(spark, model_root).predict_pairs(requests), output
    )


def request_outcomes(lines: DataFrame, model: Recommender) -> DataFrame:
    """Return each line's ``prediction`` and ``status``: 'scored', or the first reason it could not be scored."""
    status_sql = """CASE WHEN NOT good THEN 'bad_line'
                     WHEN username IS NULL OR product_id IS NULL THEN 'missing_id'
                     WHEN NOT user_known THEN 'cold_user'
                     WHEN NOT product_known THEN 'cold_product'
                     ELSE 'scored'
                END AS status"""
    return model.transform(parse_requests(lines.select("line_id", "line"))).selectExpr(
        "line_id", status_sql, "prediction"
    )


def estimate_deliveries(feed: DataFrame, model_root: str) -> DataFrame:
    """Estimate hours for each distinct delivery that has text and an early-access flag."""
    deliveries = clean_table(
        feed.select("delivery_id", *TEXT_INPUTS), TEXT_INPUTS
    ).distinct()
    return load_estimator(feed.sparkSession, model_root).estimate(
        deliveries, "delivery_id"
    )


def classify_lines(
    lines: DataFrame, keys: Sequence[str], model_root: str, name: str, output: str
) -> DataFrame:
    """Classify the JSON lines that have text and an early-access flag, and write the predictions."""
    reviews = parse_records(
        lines.select(*keys, "line"), json_record, review_fields(*TEXT_INPUTS)
    )
    classifier = load_classifier(lines.sparkSession, model_root, name)
    classified = classifier.classify(clean_table(reviews, TEXT_INPUTS), *keys)
    return publish_table(classified.select(*keys, "prediction"), output, "json")


def predict_with_fallback(
    lines: DataFrame,
    recommender: Recommender,
    estimator: HoursEstimator,
    median_hours: float,
) -> DataFrame:
    """Predict hours for each valid line using the first applicable ``method``: 'recommender', 'text' or 'median'."""
    requests = parse_requests(lines.select("line_id", "line"), *TEXT_INPUTS).filter(
        "good"
    )
    scored = materialize(
        recommender.transform(requests).select("line_id", "prediction", *TEXT_INPUTS)
    )
    unscored = scored.filter("prediction IS NULL").drop("prediction")
    estimates = estimator.estimate(clean_table(unscored, TEXT_INPUTS), "line_id")
    fallbacks = shuffle_join(
        unscored.select("line_id"), estimates, "line_id", "left"
    ).select(
        "line_id",
        expr("if(estimate IS NULL, 'median', 'text') AS method"),
        coalesce("estimate", lit(median_hours)).alias("prediction"),
    )
    return fallbacks.union(
        scored.filter("prediction IS NOT NULL").selectExpr(
            "line_id", "'recommender'", "prediction"
        )
    )
