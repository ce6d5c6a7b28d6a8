"""Queries over raw record files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from playtally.functions.numbers import is_finite
from playtally.operators.cleaning import clean_table
from playtally.operators.tables import union_with_labels
from playtally.plans import ingestion, merging
from playtally.plans.studies import METRIC_COLUMNS, run_studies
from playtally.queries import catalog
from playtally.queries.catalog import with_output_schema
from playtally.schema import REVIEW_DDL, REVIEW_SCHEMA
from playtally.scratch import materialize, scratch_folder
from playtally.session import parallel_map, run_in_parallel
from playtally.sources.decoding import json_record, literal_record
from playtally.sources.records import (
    unpivot_records,
    parse_records,
    profile_keys,
    read_json_lines,
    read_literal_records,
    write_json_lines,
)


@with_output_schema(f"file_name string, line_no bigint, good boolean, {REVIEW_DDL}")
def ingest_review_dumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the dumps and return each line as a typed review or a quarantined record."""
    tables = ingestion.ingest_dumps(
        spark, catalog.dump_files(spark, sf_dir), scratch_folder(spark, "ingest")
    )
    valid_df = tables["reviews"].selectExpr("*", "true AS good")
    invalid_df = tables["quarantine"].selectExpr("*", "false AS good")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


@with_output_schema("file_name string, line_no bigint, line string")
def quarantined_dump_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quarantined dump lines verbatim so they can be repaired or fetched again."""
    tables = ingestion.ingest_dumps(
        spark, catalog.dump_files(spark, sf_dir), scratch_folder(spark, "ingest")
    )
    return tables["quarantine"]


@with_output_schema(f"file_name string, line_no bigint, {REVIEW_DDL}")
def build_clean_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the cleaned dump records to a JSON Lines snapshot and read it back."""
    return ingestion.build_clean_snapshot(
        spark, catalog.dump_files(spark, sf_dir), scratch_folder(spark, "snapshot")
    )


@with_output_schema(f"row_id bigint, {REVIEW_DDL}")
def export_clean_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the cleaned reviews as JSON Lines with explicit nulls and read them back."""
    return write_json_lines(
        clean_table(catalog.reviews(spark, sf_dir)), scratch_folder(spark, "export")
    )


@with_output_schema(
    "file_name string, n_lines bigint, n_invalid bigint, first_invalid_line bigint, n_written bigint"
)
def compress_json_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gzip the valid JSON Lines files and report each file's line counts and first invalid line, if any."""
    return ingestion.compress_json_lines(
        spark, catalog.scoring_files(spark, sf_dir), scratch_folder(spark, "archive")
    )


@with_output_schema(f"line_id bigint, good boolean, {REVIEW_DDL}")
def read_json_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each JSON line into the review schema, keeping and flagging malformed lines."""
    return parse_records(
        catalog.scoring_lines(spark, sf_dir).select("line_id", "line"),
        json_record,
        REVIEW_SCHEMA,
    )


@with_output_schema(
    "source string, field string, n_absent bigint, n_null bigint, n_boolean bigint, n_integer bigint, "
    "n_float bigint, n_string bigint, n_other bigint, inferred_type string"
)
def discover_record_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count value types and infer a column type for each key in the dumps and JSON files."""
    dump_profile, json_profile = run_in_parallel(
        spark,
        lambda: profile_keys(catalog.dump_lines(spark, sf_dir), literal_record),
        lambda: profile_keys(catalog.scoring_lines(spark, sf_dir), json_record),
    )
    return union_with_labels("source", {"dump": dump_profile, "json": json_profile})


@with_output_schema(
    "source string, file_name string, line_no bigint, field string, data_type string, as_boolean boolean, "
    "as_bigint bigint, as_double double, as_string string"
)
def read_inferred_dumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the dumps and JSON files with inferred schemas and unpivot them to one row per value."""
    sources = {
        "dump": (catalog.dump_files, read_literal_records),
        "json": (catalog.scoring_files, read_json_lines),
    }

    def read_and_unpivot(source: str) -> DataFrame:
        export_files, read = sources[source]
        tables = ingestion.publish_records(
            read(spark, export_files(spark, sf_dir)), scratch_folder(spark, source)
        )
        return unpivot_records(tables["reviews"])

    return union_with_labels("source", parallel_map(spark, sources, read_and_unpivot))


@with_output_schema("stage string, metric string, column_name string, value bigint")
def snapshot_all_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the dumps into a snapshot that keeps every key; count rows and non-missing values before and after."""
    return ingestion.snapshot_all_keys(
        spark, catalog.dump_files(spark, sf_dir), scratch_folder(spark, "all-keys")
    )


@with_output_schema(
    "file_name string, column_name string, n_records bigint, n_with_key bigint, n_present bigint, "
    "absent boolean, file_accepted boolean"
)
def check_required_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each dump file for the required columns and report their completeness."""
    return ingestion.check_required_columns(catalog.dump_lines(spark, sf_dir))


@with_output_schema(f"origin string, source_id bigint, {REVIEW_DDL}")
def snapshot_upsert_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed's latest deliveries into a snapshot of the cleaned reviews and return the result."""
    snapshot_dir = scratch_folder(spark, "merged-snapshot")
    merging.create_snapshot(catalog.reviews(spark, sf_dir), snapshot_dir)
    return merging.upsert_deliveries(catalog.feed(spark, sf_dir), snapshot_dir)


@with_output_schema(
    "run_no int, origin string, n_rows bigint, n_users bigint, n_chars bigint, total_hours double"
)
def refresh_snapshot_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the snapshot's gzip archive before and after upserting the feed and overwriting the archive."""
    output_dir = scratch_folder(spark, "archived-snapshot")

    def archive_and_summarize(snapshot: DataFrame) -> DataFrame:
        archived_df = ingestion.archive_table(
            snapshot.drop("fetched_at"), f"{output_dir}/export", f"{output_dir}/archive"
        )
        count_exprs = (
            "count(*) AS n_rows",
            "count(DISTINCT username) AS n_users",
            "sum(length(text)) AS n_chars",
        )
        total_hours = F.sum(when(is_finite("hours"), col("hours"))).alias("total_hours")
        return materialize(
            archived_df.groupBy("origin").agg(*map(expr, count_exprs), total_hours)
        )

    before_df = archive_and_summarize(
        merging.create_snapshot(
            catalog.reviews(spark, sf_dir), f"{output_dir}/snapshot"
        )
    )
    after_df = archive_and_summarize(
        merging.upsert_deliveries(catalog.feed(spark, sf_dir), f"{output_dir}/snapshot")
    )
    return union_with_labels("run_no", {1: before_df, 2: after_df})


@with_output_schema(METRIC_COLUMNS)
def studies_from_dumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the estimation and cross-period studies on the dump files and return their metrics."""
    dump_dir = catalog.dump_files(spark, sf_dir)
    stop_words = catalog.stop_words(spark, sf_dir)
    return run_studies(spark, dump_dir, stop_words, scratch_folder(spark, "studies"))
