"""Queries that replay a stored table through a streaming job and return the job's final output."""

from pyspark.sql import DataFrame, SparkSession

from playtally.models.classifier import Classifier
from playtally.operators.cleaning import filter_valid_reviews
from playtally.plans.holdout import Holdout
from playtally.queries import catalog
from playtally.queries.catalog import with_output_schema
from playtally.queries.estimation import fit_text_stage
from playtally.schema import FEED_SCHEMA, REVIEW_DDL
from playtally.scratch import scratch_folder
from playtally.session import run_in_parallel
from playtally.sources.lines import stream_lines
from playtally.sources.tables import read_table
from playtally.streaming import intake, monitors
from playtally.streaming.sources import compute_files_per_batch, replay_as_stream


def _replay_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return replay_as_stream(catalog.feed(spark, sf_dir), FEED_SCHEMA)


@with_output_schema(
    "file_name string, n_lines bigint, n_bad bigint, n_dropped bigint, n_clean bigint"
)
def stream_ingest_dumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the dump files as a stream and count the malformed, dropped and clean lines per file."""
    dumps = catalog.dump_files(spark, sf_dir)
    output_dir = scratch_folder(spark, "dump-intake")
    intake.start_dump_ingestion(
        stream_lines(spark, dumps, compute_files_per_batch(spark, dumps)), output_dir
    ).awaitTermination()
    return intake.count_dump_outcomes(intake.read_ingested_lines(spark, output_dir))


@with_output_schema(f"delivery_id bigint, fetched_at timestamp, {REVIEW_DDL}")
def stream_clean_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated feed deliveries."""
    output_dir = scratch_folder(spark, "clean-feed")
    intake.start_clean_feed(_replay_feed(spark, sf_dir), output_dir).awaitTermination()
    return intake.read_clean_feed(spark, output_dir)


@with_output_schema(
    "username string, product_id string, delivery_id bigint, fetched_at timestamp, hours double, log_hours double"
)
def stream_latest_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest hours for each (user, product) pair in the feed."""
    output_dir = scratch_folder(spark, "latest-hours")
    intake.start_latest_hours(
        _replay_feed(spark, sf_dir), output_dir
    ).awaitTermination()
    return intake.read_latest_hours(spark, output_dir)


@with_output_schema("line_id bigint, status string, prediction double")
def stream_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved recommender's prediction for each request, or the reason it could not be scored."""
    requests_df = read_table(spark, sf_dir, "scoring_lines").select("line_id", "line")
    model = catalog.saved_recommender(spark, sf_dir)
    output_dir = scratch_folder(spark, "scoring")
    intake.start_scoring(
        replay_as_stream(requests_df, requests_df.schema), model, output_dir
    ).awaitTermination()
    return intake.read_scores(spark, output_dir)


@with_output_schema(
    "fetch_day date, n_received bigint, n_deliveries bigint, n_missing_hours bigint, n_missing_early_access bigint, "
    "n_missing_text bigint, n_dropped bigint, min_hours double, max_hours double"
)
def stream_daily_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily data quality metrics for the feed."""
    output_dir = scratch_folder(spark, "daily-quality")
    monitors.start_daily_quality(
        _replay_feed(spark, sf_dir), output_dir
    ).awaitTermination()
    return monitors.read_daily_quality(spark, output_dir)


@with_output_schema(
    "username string, n_deliveries bigint, n_products bigint, first_fetched_at timestamp, last_fetched_at timestamp"
)
def stream_repeat_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the users who appear more than once in the feed."""
    output_dir = scratch_folder(spark, "repeat-users")
    monitors.start_repeat_users(
        _replay_feed(spark, sf_dir), output_dir
    ).awaitTermination()
    return monitors.read_repeat_users(spark, output_dir)


@with_output_schema(
    "fetch_day date, n_rows bigint, accuracy double, n_under bigint, n_over bigint"
)
def stream_classifier_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the text classifier on the stored reviews and return its daily accuracy on the feed."""
    stage, feed_df = run_in_parallel(
        spark,
        lambda: fit_text_stage(spark, sf_dir),
        lambda: _replay_feed(spark, sf_dir),
    )
    classifier = Classifier(stage.corpus.recipe, stage.bins, stage.model)
    output_dir = scratch_folder(spark, "accuracy")
    monitors.start_classifier_monitor(
        feed_df, classifier, output_dir
    ).awaitTermination()
    return monitors.read_classifier_accuracy(spark, output_dir)


@with_output_schema(
    "window_start date, n_rows bigint, n_scored bigint, rmse double, n_under bigint, n_over bigint"
)
def stream_recommender_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved recommender's coverage and error on the feed over seven-day sliding windows."""
    model = catalog.saved_recommender(spark, sf_dir)
    output_dir = scratch_folder(spark, "recommender-error")
    monitors.start_recommender_monitor(
        _replay_feed(spark, sf_dir), model, output_dir
    ).awaitTermination()
    return monitors.read_recommender_error(spark, output_dir)


@with_output_schema("term string, doc_freq bigint, idf double, is_new boolean")
def stream_term_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the training vocabulary from the feed and return its term statistics."""
    valid_df = filter_valid_reviews(catalog.reviews_to_tokenize(spark, sf_dir))
    output_dir = scratch_folder(spark, "vocabulary")
    holdout, feed_df = run_in_parallel(
        spark, lambda: Holdout.of_usable(valid_df), lambda: _replay_feed(spark, sf_dir)
    )
    train_df = valid_df.filter(holdout.cut.is_train)
    monitors.start_term_statistics(
        feed_df, train_df, catalog.stop_words(spark, sf_dir), output_dir
    ).awaitTermination()
    return monitors.read_term_statistics(spark, output_dir)
