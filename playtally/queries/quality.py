"""Queries that clean and profile the reviews."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import profiling
from playtally.operators.cleaning import clean_table, filter_valid_reviews
from playtally.operators.duplicates import duplicate_rows, repeated_keys
from playtally.operators.quantiles import Distribution
from playtally.operators.tables import create_metrics_table
from playtally.plans import exploration, ingestion
from playtally.queries import catalog
from playtally.queries.catalog import with_output_schema
from playtally.schema import REVIEW_DDL
from playtally.scratch import materialize, scratch_folder

TRIAL_ROWS = 1000


@with_output_schema(f"row_id bigint, {REVIEW_DDL}")
def clean_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim strings, normalize missing values and drop reviews that lack a required value."""
    return ingestion.clean_and_count(
        catalog.reviews(spark, sf_dir), scratch_folder(spark, "cleaning")
    )


@with_output_schema(f"row_id bigint, slice_position bigint, {REVIEW_DDL}")
def clean_head_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the first ``TRIAL_ROWS`` raw reviews for a trial run."""
    return ingestion.clean_head_slice(catalog.reviews(spark, sf_dir), TRIAL_ROWS)


@with_output_schema("stage string, metric string, column_name string, value double")
def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile duplicates, missing values and numeric ranges before and after cleaning, and write a text report."""
    return ingestion.write_quality_report(
        catalog.reviews(spark, sf_dir), scratch_folder(spark, "quality")
    )


@with_output_schema("row_id bigint, missing_columns string, dropped boolean")
def incomplete_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List raw reviews with missing values, the affected columns and whether cleaning drops the row."""
    return profiling.incomplete_rows(catalog.reviews(spark, sf_dir))


@with_output_schema("row_id bigint, first_row_id bigint, n_copies bigint")
def duplicate_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List raw reviews that have an exact duplicate, with each group's first row ID and size."""
    return duplicate_rows(catalog.reviews(spark, sf_dir))


@with_output_schema(
    "row_id bigint, username string, occurrence bigint, first_row_id bigint"
)
def repeat_user_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all but the first raw review for each username."""
    return repeated_keys(catalog.reviews(spark, sf_dir), "username")


@with_output_schema(
    "column_name string, required boolean, n_null bigint, n_nan bigint, n_blank bigint, n_missing bigint, "
    "n_padded bigint, n_sole_cause bigint, n_missing_after bigint"
)
def missing_value_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each column's null, NaN and blank values, and the rows dropped because of them."""
    return profiling.missing_value_profile(catalog.reviews(spark, sf_dir))


@with_output_schema(
    "stage string, column_name string, data_type string, n_values bigint, mean double, std double, "
    "min_value double, q1 double, median double, q3 double, max_value double"
)
def numeric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for each numeric column, before and after cleaning."""
    return profiling.numeric_summary(catalog.reviews(spark, sf_dir))


@with_output_schema("pct int, hours double, n_kept bigint")
def hours_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute percentiles 0-100 of usable hours and how many rows each would keep as an outlier threshold."""
    distribution = Distribution.of(
        materialize(
            filter_valid_reviews(catalog.reviews(spark, sf_dir)).select("hours")
        ),
        "hours",
    )
    thresholds = distribution.percentiles([pct / 100 for pct in range(101)])
    rows = [
        (pct, threshold, distribution.trimmed(pct / 100).n_values)
        for pct, threshold in enumerate(thresholds)
    ]
    return create_metrics_table(spark, rows, "pct int, hours double, n_kept bigint")


@with_output_schema("stage string, n_rows bigint, share_of_raw double")
def stage_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows at each pipeline stage, from raw input to model training."""
    return exploration.stage_row_counts(catalog.reviews(spark, sf_dir))


@with_output_schema(
    "product_id string, n_reviews bigint, n_users bigint, mean_hours double, median_hours double, "
    "p90_hours double, max_hours double, n_above_cut bigint"
)
def product_hours_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each product's hours and count its reviews above the global outlier threshold."""
    return exploration.product_hours_profile(catalog.reviews(spark, sf_dir))


@with_output_schema("column_name string, pct int, n_values bigint, value double")
def approx_numeric_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles for each numeric column of the cleaned reviews, within 1% rank error."""
    return profiling.approx_numeric_quantiles(
        clean_table(catalog.reviews(spark, sf_dir)), (25, 50, 75, 80, 90, 99)
    )


@with_output_schema(
    "product_id string, n_rows bigint, edge double, threshold double, n_kept bigint"
)
def approx_product_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each product's class boundary and outlier threshold, within 1% rank error."""
    return exploration.approx_product_thresholds(catalog.reviews(spark, sf_dir))


@with_output_schema(
    "period string, n_rows bigint, n_users bigint, n_products bigint, n_pairs bigint, n_terms bigint"
)
def approx_distinct_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct counts of users, products, pairs and terms to size models before training."""
    raw_df = catalog.reviews_to_tokenize(spark, sf_dir)
    stop_words = catalog.stop_words(spark, sf_dir)
    return exploration.approx_distinct_profile(raw_df, stop_words)
