"""Exactly-once streaming ingestion of dump lines, deliveries, latest hours and scored requests.

Each ``start_`` function takes a streaming DataFrame and an output path and returns the running query.
The matching ``read_`` function returns the data written there so far.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playtally.functions.numbers import log_target
from playtally.models.recommender import Recommender
from playtally.operators.cleaning import (
    clean_table,
    filter_interactions,
    is_complete,
    normalize_values,
)
from playtally.operators.ranking import latest_per_key
from playtally.plans.scoring import request_outcomes
from playtally.schema import FEED_SCHEMA, REVIEW_COLUMNS, REVIEW_DDL, REVIEW_SCHEMA
from playtally.sources.decoding import literal_record
from playtally.sources.files import exists
from playtally.sources.records import parse_records
from playtally.streaming.running import IncrementalTable, start_stream
from playtally.streaming.sources import deduplicate_deliveries


def _read_if_exists(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(*([path] if exists(spark, path) else []))


def start_dump_ingestion(
    lines: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Parse and clean a stream of (``file_name``, ``line``) into a table partitioned by ``outcome``.

    'clean' holds valid reviews, 'dropped' holds records missing a required value, and 'bad' quarantines
    malformed raw lines. A single sink commits all three partitions atomically.
    """
    records = parse_records(lines, literal_record, REVIEW_SCHEMA)
    normalized = normalize_values(
        records.selectExpr("struct(file_name, line) AS source", "good", *REVIEW_COLUMNS)
    )
    outcome = (
        when(~col("good"), "bad")
        .when(is_complete(normalized), "clean")
        .otherwise("dropped")
    )
    writer = normalized.select(
        "source.*", *REVIEW_COLUMNS, outcome.alias("outcome")
    ).writeStream.partitionBy("outcome")
    return start_stream(
        writer.format("parquet").option("path", f"{output_path}/lines"),
        output_path,
        trigger_interval,
    )


def read_ingested_lines(spark: SparkSession, output_path: str) -> DataFrame:
    return _read_if_exists(
        spark,
        f"{output_path}/lines",
        f"file_name string, line string, {REVIEW_DDL}, outcome string",
    )


def count_dump_outcomes(ingested_lines: DataFrame) -> DataFrame:
    """Count each file's lines, in total and by outcome."""
    outcome_counts = (
        expr(f"count_if(outcome = '{name}') AS n_{name}")
        for name in ("bad", "dropped", "clean")
    )
    return ingested_lines.groupBy("file_name").agg(
        expr("count(*) AS n_lines"), *outcome_counts
    )


def start_clean_feed(
    feed: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Clean, deduplicate and append deliveries. Late deliveries and those without a fetch time are kept."""
    writer = (
        deduplicate_deliveries(clean_table(feed))
        .writeStream.format("parquet")
        .option("path", f"{output_path}/deliveries")
    )
    return start_stream(writer, output_path, trigger_interval)


def read_clean_feed(spark: SparkSession, output_path: str) -> DataFrame:
    return _read_if_exists(spark, f"{output_path}/deliveries", FEED_SCHEMA)


def _latest_hours_table(spark: SparkSession, output_path: str) -> IncrementalTable:
    return IncrementalTable(
        spark,
        f"{output_path}/latest_hours",
        "username string, product_id string, delivery_id long, fetched_at timestamp, hours double",
        lambda df: latest_per_key(
            df, ["username", "product_id"], ["fetched_at", "delivery_id"]
        ),
    )


def start_latest_hours(
    feed: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert hours per user and product, keeping the latest fetch regardless of arrival order or duplicates."""
    table = _latest_hours_table(feed.sparkSession, output_path)
    updates = filter_interactions(feed).select(
        "username", "product_id", "delivery_id", "fetched_at", "hours"
    )
    return start_stream(
        table.follow(updates, table.combine), output_path, trigger_interval
    )


def read_latest_hours(spark: SparkSession, output_path: str) -> DataFrame:
    return (
        _latest_hours_table(spark, output_path)
        .read()
        .withColumn("log_hours", log_target("hours"))
    )


def _scores_table(spark: SparkSession, output_path: str) -> IncrementalTable:
    return IncrementalTable(
        spark, f"{output_path}/scores", "line_id long, status string, prediction double"
    )


def start_scoring(
    requests: DataFrame,
    model: Recommender,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each (``line_id``, ``line``) request, storing a prediction or the reason it could not be scored."""
    writer = _scores_table(requests.sparkSession, output_path).follow(
        requests, lambda batch_df: request_outcomes(batch_df, model)
    )
    return start_stream(writer, output_path, trigger_interval)


def read_scores(spark: SparkSession, output_path: str) -> DataFrame:
    return _scores_table(spark, output_path).read()
