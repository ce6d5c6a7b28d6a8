"""Streaming metrics for the live feed: data quality, repeat users, model error and term statistics.

Deliveries are deduplicated and attributed to their fetch day, however late they or their duplicates arrive. Each
``start_`` function returns the running query, and the matching ``read_`` function returns the current metrics.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.dates import utc_day
from playtally.functions.text import term_counts
from playtally.models.classifier import Classifier, load_classifier, save_classifier
from playtally.models.recommender import Recommender
from playtally.operators.cleaning import (
    clean_table,
    normalize_values,
    filter_valid_reviews,
)
from playtally.operators.metrics import classification_metrics, regression_metrics
from playtally.operators.ranking import latest_per_key
from playtally.operators.terms import inverse_document_frequency
from playtally.schema import REQUIRED_COLUMNS
from playtally.scratch import materialize, materialize_with_metrics
from playtally.sources.publication import (
    Publication,
    current_version,
    load_published,
    publish,
)
from playtally.streaming.running import IncrementalTable, start_stream
from playtally.streaming.sources import deduplicate_deliveries, deduplicate_stream

WINDOW_DAYS = 7


def _make_sum_aggregator(group_key: str) -> Callable[[DataFrame], DataFrame]:
    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(group_key).agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in df.columns
                if name != group_key
            )
        )

    return sum_by_key


def _with_fetch_day(feed: DataFrame) -> DataFrame:
    return feed.filter("fetched_at IS NOT NULL").withColumn(
        "fetch_day", utc_day("fetched_at")
    )


def _daily_quality_table(spark: SparkSession, output_path: str) -> IncrementalTable:
    count_names = [
        "received",
        "deliveries",
        *(f"missing_{name}" for name in REQUIRED_COLUMNS),
        "dropped",
    ]
    return IncrementalTable(
        spark,
        f"{output_path}/daily_quality",
        f"fetch_day date, {', '.join(f'n_{name} long' for name in count_names)}, min_hours double, max_hours double",
        lambda df: latest_per_key(df, ["fetch_day"], ["n_received"]),
    )


def start_daily_quality(
    feed: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track rows received, distinct deliveries, their missing values and the range of clean hours per UTC day."""
    missing_flags = [f"missing_{name}" for name in REQUIRED_COLUMNS]
    flagged = normalize_values(_with_fetch_day(feed)).selectExpr(
        "delivery_id",
        "fetch_day",
        "hours",
        *(f"{name} IS NULL AS missing_{name}" for name in REQUIRED_COLUMNS),
    )
    # Union deduplicated deliveries with a date-only copy of every row to get distinct and raw counts in one aggregation.
    events = deduplicate_deliveries(flagged).unionByName(
        flagged.select("fetch_day"), allowMissingColumns=True
    )
    drop_condition = " OR ".join(missing_flags)
    daily_metrics = events.groupBy("fetch_day").agg(
        expr("count_if(delivery_id IS NULL) AS n_received"),
        expr("count(delivery_id) AS n_deliveries"),
        *(expr(f"count_if({flag}) AS n_{flag}") for flag in missing_flags),
        expr(f"count_if({drop_condition}) AS n_dropped"),
        *(
            expr(f"{agg_name}(if({drop_condition}, NULL, hours)) AS {agg_name}_hours")
            for agg_name in ("min", "max")
        ),
    )
    return start_stream(
        _daily_quality_table(feed.sparkSession, output_path).follow(daily_metrics),
        output_path,
        trigger_interval,
    )


def read_daily_quality(spark: SparkSession, output_path: str) -> DataFrame:
    return _daily_quality_table(spark, output_path).read()


def _repeat_users_table(spark: SparkSession, output_path: str) -> IncrementalTable:
    return IncrementalTable(
        spark,
        f"{output_path}/repeat_users",
        "username string, n_deliveries long, n_products long, first_fetched_at timestamp, last_fetched_at timestamp",
        lambda df: latest_per_key(df, ["username"], ["n_deliveries"]),
    )


def start_repeat_users(
    feed: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track users with two or more deliveries, including incomplete ones.

    Each delivery is expanded into a (user, delivery) event and a (user, product) event. Deduplicating these
    before counting keeps the aggregation state fixed-size per user, regardless of the number of products.
    """
    events = (
        normalize_values(feed)
        .filter("username IS NOT NULL")
        .selectExpr(
            "username",
            "fetched_at",
            "stack(2, delivery_id, NULL, NULL, product_id) AS (delivery_id, product_id)",
        )
    )
    distinct_events = deduplicate_stream(
        events, ["username", "delivery_id", "product_id"]
    )
    user_stats = distinct_events.groupBy("username").agg(
        expr("count(delivery_id) AS n_deliveries"),
        expr("count(product_id) AS n_products"),
        expr("min(fetched_at) AS first_fetched_at"),
        expr("max(fetched_at) AS last_fetched_at"),
    )
    return start_stream(
        _repeat_users_table(feed.sparkSession, output_path).follow(
            user_stats.filter("n_deliveries > 1")
        ),
        output_path,
        trigger_interval,
    )


def read_repeat_users(spark: SparkSession, output_path: str) -> DataFrame:
    return _repeat_users_table(spark, output_path).read()


def _classifier_accuracy_table(
    spark: SparkSession, output_path: str
) -> IncrementalTable:
    schema = "fetch_day date, n_rows long, n_under long, n_over long"
    return IncrementalTable(
        spark,
        f"{output_path}/classifier_accuracy",
        schema,
        _make_sum_aggregator("fetch_day"),
    )


def start_classifier_monitor(
    feed: DataFrame,
    classifier: Classifier,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Classify each valid delivery and count misclassifications per day.

    The first run saves the classifier under ``output_path``. Later runs load the saved classifier so that
    all counts describe the same model.
    """
    spark = feed.sparkSession
    if current_version(spark, f"{output_path}/model"):
        classifier = load_classifier(spark, output_path, "model")
    else:
        save_classifier(spark, classifier, output_path, "model")

    def count_misclassifications(batch_df: DataFrame) -> DataFrame:
        return classification_metrics(
            classifier.classify(batch_df, "delivery_id", "fetch_day", "label"),
            by=["fetch_day"],
        )

    labelled = deduplicate_deliveries(
        filter_valid_reviews(_with_fetch_day(feed))
    ).withColumn("label", classifier.bins.label())
    return start_stream(
        _classifier_accuracy_table(spark, output_path).follow(
            labelled, count_misclassifications
        ),
        output_path,
        trigger_interval,
    )


def read_classifier_accuracy(spark: SparkSession, output_path: str) -> DataFrame:
    return (
        _classifier_accuracy_table(spark, output_path)
        .read()
        .selectExpr("*", "(n_rows - n_under - n_over) / n_rows AS accuracy")
    )


def _recommender_error_table(spark: SparkSession, output_path: str) -> IncrementalTable:
    schema = "fetch_day date, n_rows long, n_scored long, squared_error double, n_under long, n_over long"
    return IncrementalTable(
        spark,
        f"{output_path}/recommender_error",
        schema,
        _make_sum_aggregator("fetch_day"),
    )


def start_recommender_monitor(
    feed: DataFrame,
    model: Recommender,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Predict hours for each valid delivery and aggregate coverage and error per day."""

    def sum_errors(batch_df: DataFrame) -> DataFrame:
        daily_metrics = regression_metrics(
            model.transform(materialize(batch_df)), by=["fetch_day"]
        )
        return daily_metrics.selectExpr("*", "mse * n_valid AS squared_error")

    valid_reviews = filter_valid_reviews(_with_fetch_day(feed)).select(
        "delivery_id", "fetch_day", "username", "product_id", "hours"
    )
    writer = _recommender_error_table(feed.sparkSession, output_path).follow(
        deduplicate_deliveries(valid_reviews), sum_errors
    )
    return start_stream(writer, output_path, trigger_interval)


def read_recommender_error(
    spark: SparkSession, output_path: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return metrics over sliding windows starting at each UTC midnight, computed from daily sums, not raw rows."""
    daily_metrics = _recommender_error_table(spark, output_path).read()
    window_start_sql = (
        f"explode(sequence(fetch_day - {window_days - 1}, fetch_day)) AS window_start"
    )
    window_metrics = _make_sum_aggregator("window_start")(
        daily_metrics.selectExpr("* EXCEPT (fetch_day)", window_start_sql)
    )
    return window_metrics.selectExpr(
        "* EXCEPT (squared_error)", "sqrt(try_divide(squared_error, n_scored)) AS rmse"
    )


def _compute_document_frequencies(
    texts: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Count documents per term. A null sentinel term is added to every document to track the total document count."""
    documents = texts.select(term_counts("text", stop_words).alias("terms"))
    terms = documents.selectExpr(
        "explode(array_append(terms.term, string(NULL))) AS term"
    )
    return terms.groupBy("term").agg(expr("count(*) AS doc_freq"))


def _vocabulary_table(spark: SparkSession, output_path: str) -> IncrementalTable:
    return IncrementalTable(
        spark,
        f"{output_path}/added_terms",
        "term string, doc_freq long",
        _make_sum_aggregator("term"),
    )


def start_term_statistics(
    feed: DataFrame,
    initial_corpus: DataFrame,
    stop_words: Sequence[str],
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the term statistics of ``initial_corpus``, treating each clean delivery as a new document.

    The first run persists the initial statistics and the stop words; later runs reuse them unchanged.
    """
    spark = feed.sparkSession
    root = f"{output_path}/initial_terms"
    if not current_version(spark, root):
        tables = {"terms": _compute_document_frequencies(initial_corpus, stop_words)}
        publish(spark, root, Publication(tables, {"stop_words": list(stop_words)}))
    stop_words = load_published(spark, root).settings["stop_words"]
    texts = deduplicate_deliveries(clean_table(feed).select("delivery_id", "text"))
    writer = _vocabulary_table(spark, output_path).follow(
        texts, lambda batch_df: _compute_document_frequencies(batch_df, stop_words)
    )
    return start_stream(writer, output_path, trigger_interval)


def read_term_statistics(spark: SparkSession, output_path: str) -> DataFrame:
    """Return each term's current ``doc_freq`` and ``idf``. ``is_new`` flags terms absent from the initial corpus."""
    initial_terms = (
        load_published(spark, f"{output_path}/initial_terms")
        .tables["terms"]
        .selectExpr("*", "false AS is_new")
    )
    added_terms = (
        _vocabulary_table(spark, output_path).read().selectExpr("*", "true AS is_new")
    )
    by_term = initial_terms.union(added_terms).groupBy("term")
    terms = by_term.agg(
        expr("sum(doc_freq) AS doc_freq"), expr("every(is_new) AS is_new")
    )
    terms, metrics = materialize_with_metrics(
        terms, n_documents="coalesce(max(doc_freq), 0)"
    )
    return terms.filter("term IS NOT NULL").select(
        "*", inverse_document_frequency(metrics["n_documents"])
    )
