"""Exploratory profiling of reviews before training: row counts per stage and distributions of hours and IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from playtally.functions.text import term_counts
from playtally.operators.cleaning import (
    IS_INTERACTION,
    HAS_VALID_HOURS,
    is_complete,
    normalize_values,
    filter_valid_reviews,
)
from playtally.operators.joins import Lookup, shuffle_join
from playtally.operators.profiling import row_counts
from playtally.operators.quantiles import (
    Distribution,
    describe_groups,
    sketched_quantiles,
)
from playtally.operators.splits import OrderedCut, year_split
from playtally.plans.holdout import CLASSIFIER_TRIM, REGRESSION_TRIM, Holdout
from playtally.schema import ID_COLUMNS
from playtally.scratch import materialize
from playtally.session import parallel_map, run_in_parallel

# Each HyperLogLog sketch has 2**SKETCH_BITS registers, giving a standard error under 1%.
SKETCH_BITS = 14


def stage_row_counts(raw_df: DataFrame) -> DataFrame:
    """Count the rows at each stage from raw input to training, scanning the raw table once."""
    reviews = year_split(
        normalize_values(raw_df.withColumn("is_clean", is_complete(raw_df)))
    )
    reviews = materialize(reviews.select("row_id", "hours", "period", "is_clean"))
    is_valid = expr(f"is_clean AND {HAS_VALID_HOURS}")
    split = OrderedCut.find(reviews.filter(is_valid))
    holdout = Holdout(split.apply(reviews.filter(is_valid)), split)
    subset_filters = {
        "train": split.is_train,
        "dev": ~split.is_train,
        "trimmed_80": holdout.is_fit(CLASSIFIER_TRIM),
        "trimmed_90": holdout.is_fit(REGRESSION_TRIM),
        **{period: col("period") == period for period in ("early", "late", "undated")},
    }
    stage_filters = {"raw": lit(True), "clean": col("is_clean"), "usable": is_valid}
    return row_counts(
        reviews,
        stage_filters
        | {name: is_valid & predicate for name, predicate in subset_filters.items()},
    )


def product_hours_profile(
    raw_df: DataFrame, trim_quantile: float = REGRESSION_TRIM
) -> DataFrame:
    """Compute exact hours statistics per product and count its reviews above the global outlier threshold."""
    reviews = materialize(
        filter_valid_reviews(raw_df).select("product_id", "username", "hours")
    )
    product_reviews = reviews.filter("product_id IS NOT NULL")
    threshold, counts = run_in_parallel(
        raw_df.sparkSession,
        lambda: Distribution.of(reviews, "hours").percentile(trim_quantile),
        lambda: materialize(
            product_reviews.groupBy("product_id", expr("hours AS value")).agg(
                expr("count(*) AS n")
            )
        ),
    )
    product_counts = product_reviews.groupBy("product_id").agg(
        count_distinct("username").alias("n_users"),
        count_if(col("hours") > threshold).alias("n_above_cut"),
    )
    hours_stats = describe_groups(
        counts, ["product_id"], {"median_hours": 0.5, "p90_hours": 0.9}
    )
    renamed_df = hours_stats.withColumnsRenamed(
        {"n_values": "n_reviews", "mean": "mean_hours", "max_value": "max_hours"}
    )
    return shuffle_join(
        renamed_df.drop("std", "min_value"), product_counts, "product_id"
    )


def approx_product_thresholds(
    raw_df: DataFrame, trim_quantile: float = REGRESSION_TRIM
) -> DataFrame:
    """Estimate each product's median (``edge``) and outlier threshold using mergeable sketches.

    Also counts the rows at or below each threshold.
    """
    reviews = materialize(
        filter_valid_reviews(raw_df).select("product_id", "hours").dropna()
    )
    quantiles = reviews.groupBy("product_id").agg(
        sketched_quantiles("hours", [0.5, trim_quantile]).alias("quantiles")
    )
    thresholds = quantiles.selectExpr(
        "product_id", "quantiles[0] AS edge", "quantiles[1] AS threshold"
    )
    by_product = (
        Lookup.of(thresholds, "product_id")
        .join(reviews, "inner")
        .groupBy("product_id", "edge", "threshold")
    )
    return by_product.agg(
        expr("count(*) AS n_rows"), expr("count_if(hours <= threshold) AS n_kept")
    )


def cold_start_coverage(
    raw_df: DataFrame, trim_quantile: float = REGRESSION_TRIM
) -> DataFrame:
    """Count the held-out rows by the cold-start status of their user and product.

    An ID is 'known', 'dropped' (all its training rows are trimmed or lack the other ID), 'unseen'
    or 'missing'. A recommender can only score rows where both IDs are known.
    """
    holdout = Holdout.of(raw_df, *ID_COLUMNS.values())
    is_known = bool_or(holdout.is_fit(trim_quantile) & expr(IS_INTERACTION))

    def build_status_lookup(entity: str) -> Lookup:
        status = when(is_known, "known").otherwise("dropped").alias(f"{entity}_status")
        return Lookup.of(
            holdout.train.groupBy(ID_COLUMNS[entity]).agg(status), ID_COLUMNS[entity]
        )

    user_lookup, product_lookup = parallel_map(
        raw_df.sparkSession, ID_COLUMNS, build_status_lookup
    ).values()
    dev_df = product_lookup.join(user_lookup.join(holdout.dev)).selectExpr(
        *(
            f"if({column} IS NULL, 'missing', coalesce({entity}_status, 'unseen')) AS {entity}_status"
            for entity, column in ID_COLUMNS.items()
        )
    )
    counts = dev_df.groupBy("user_status", "product_status").agg(
        expr("count(*) AS n_rows")
    )
    return counts.withColumn("share", col("n_rows") / holdout.cut.n_dev)


def approx_distinct_profile(raw_df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Estimate distinct user, product, user-product pair and term counts per period and for 'all', in one pass."""
    documents = year_split(filter_valid_reviews(raw_df)).withColumn(
        "terms", term_counts("text", stop_words)
    )
    doc_terms = documents.selectExpr(
        "period",
        "username",
        "product_id",
        "posexplode_outer(terms.term) AS (place, term)",
    )
    once_per_review = "FILTER (WHERE coalesce(place, 0) = 0)"
    pair_hash = f"if({IS_INTERACTION}, xxhash64(username, product_id), NULL)"
    sketches = {
        "n_users": f"hll_sketch_agg(username, {SKETCH_BITS}) {once_per_review}",
        "n_products": f"hll_sketch_agg(product_id, {SKETCH_BITS}) {once_per_review}",
        "n_pairs": f"hll_sketch_agg({pair_hash}, {SKETCH_BITS}) {once_per_review}",
        "n_terms": f"hll_sketch_agg(binary(term), {SKETCH_BITS})",
    }
    period_sketches = doc_terms.groupBy("period").agg(
        expr(f"count(*) {once_per_review} AS n_rows"),
        *(expr(f"{sql} AS {name}") for name, sql in sketches.items()),
    )
    with_total = period_sketches.withColumn(
        "period", expr("explode(array(period, 'all'))")
    ).groupBy("period")
    estimates = (
        expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        for name in sketches
    )
    return with_total.agg(expr("sum(n_rows) AS n_rows"), *estimates)
