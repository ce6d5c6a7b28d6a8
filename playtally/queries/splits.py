"""Queries that split, sample, trim, label and index the reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from playtally.functions.numbers import log_target
from playtally.operators import cleaning, quantiles, splits
from playtally.operators.cleaning import (
    IS_INTERACTION,
    clean_table,
    filter_valid_reviews,
)
from playtally.operators.quantiles import quantile_bins
from playtally.operators.ranking import add_row_numbers
from playtally.operators.tables import union_with_labels
from playtally.plans import exploration, recommendation
from playtally.plans.holdout import IS_TRAIN, REGRESSION_TRIM, Holdout
from playtally.queries import catalog
from playtally.queries.catalog import with_output_schema
from playtally.scratch import scratch_folder
from playtally.session import parallel_map
from playtally.sources.publication import Publication, load_published, publish


@with_output_schema("row_id bigint, row_no bigint, subset string, interaction boolean")
def ordered_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split valid reviews in source order into a training set (the first 80%) and a dev set."""
    valid_df = filter_valid_reviews(catalog.reviews(spark, sf_dir)).withColumn(
        "interaction", expr(IS_INTERACTION)
    )
    return add_row_numbers(
        Holdout.of_usable(valid_df, "interaction").rows.drop("hours"),
        ["row_id"],
        "row_no",
    )


@with_output_schema(
    "row_id bigint, subset string, text string, early_access boolean, target double"
)
def select_model_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the key, feature and target columns of the training and dev reviews."""
    raw_df = catalog.reviews(spark, sf_dir)
    split_df = Holdout.of(raw_df).cut.apply(filter_valid_reviews(raw_df))
    return cleaning.select_model_columns(
        split_df, ["text", "early_access"], "hours", keys=["row_id", "subset"]
    )


@with_output_schema("row_id bigint, review_year int, period string")
def year_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each valid review to a period: up to 2014, 2015 onwards, or undated."""
    return splits.year_split(filter_valid_reviews(catalog.reviews(spark, sf_dir)))


@with_output_schema("row_id bigint, username string, product_id string, hours double")
def sample_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible 5% sample of the cleaned reviews."""
    return clean_table(splits.sample_rows(catalog.reviews(spark, sf_dir)))


@with_output_schema("row_id bigint, hours double, subset string, fold int")
def random_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible 80/20 split of the valid reviews, with the training rows divided into three folds."""
    split_df = splits.random_split(filter_valid_reviews(catalog.reviews(spark, sf_dir)))
    return split_df.withColumn("fold", when(expr(IS_TRAIN), splits.random_fold()))


@with_output_schema(
    "pct int, row_id bigint, hours double, threshold double, log_hours double"
)
def trim_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim the training set at the exact 80th and 90th percentiles of hours and add the log target."""
    train_df = Holdout.of(catalog.reviews(spark, sf_dir)).train
    trimmed_by_pct = parallel_map(
        spark,
        (80, 90),
        lambda pct: quantiles.trim_outliers(train_df, "hours", pct / 100),
    )
    return union_with_labels("pct", trimmed_by_pct).withColumn(
        "log_hours", log_target("hours")
    )


@with_output_schema("row_id bigint, hours double, threshold double, kept boolean")
def trim_outliers_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the training rows retained when trimming at the approximate 90th percentile of hours."""
    train_df = Holdout.of(catalog.reviews(spark, sf_dir)).train
    return quantiles.trim_outliers_approx(
        train_df, "hours", REGRESSION_TRIM, mark_only=True
    )


@with_output_schema("row_id bigint, subset string, hours double, bin_2 int, bin_4 int")
def hours_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucket hours into two and four quantile bins, with edges fitted on the training set."""
    holdout = Holdout.of(catalog.reviews(spark, sf_dir))
    return holdout.rows.withColumns(
        {f"bin_{n}": quantile_bins(holdout.train_hours, n).label() for n in (4, 2)}
    )


@with_output_schema("kind string, id string, n_rows bigint, id_index bigint")
def index_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit frequency-ordered user and product ID dictionaries on the training set, then publish and reload them."""
    train_df = Holdout.of(
        catalog.reviews(spark, sf_dir), "username", "product_id"
    ).train
    output_dir = scratch_folder(spark, "dictionaries")
    publish(spark, output_dir, Publication(recommendation.fit_dictionaries(train_df)))
    return union_with_labels("kind", load_published(spark, output_dir).tables)


@with_output_schema(
    "row_id bigint, subset string, user_index bigint, product_index bigint, known boolean, log_hours double"
)
def encode_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each valid review as a user index, a product index and log hours."""
    holdout = Holdout.of(catalog.reviews(spark, sf_dir), "username", "product_id")
    encoded_df = recommendation.encode_interactions(
        holdout.rows, recommendation.fit_dictionaries(holdout.train)
    )
    return encoded_df.withColumn("log_hours", log_target("hours"))


@with_output_schema(
    "user_status string, product_status string, n_rows bigint, share double"
)
def cold_start_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count dev reviews by user and product cold-start status, showing how many a recommender cannot score."""
    return exploration.cold_start_coverage(catalog.reviews(spark, sf_dir))
