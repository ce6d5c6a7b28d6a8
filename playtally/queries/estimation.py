"""Queries for the hours estimator and its underlying text classifier."""

from pyspark.sql import DataFrame, SparkSession

from playtally.models.estimator import save_estimator
from playtally.operators.metrics import confusion_matrix
from playtally.operators.tables import create_metrics_table
from playtally.plans import estimation, scoring
from playtally.plans.estimation import TextStage
from playtally.plans.holdout import IS_DEV
from playtally.queries import catalog
from playtally.queries.catalog import with_output_schema
from playtally.scratch import scratch_folder

_COEFFICIENT_COLUMNS = (
    "feature string, coefficient double, center double, scale double, n_fit bigint"
)


def fit_text_stage(
    spark: SparkSession, folder: str, *extra_cols: str, n_bins: int = 2
) -> TextStage:
    return TextStage.fit(
        catalog.reviews_to_tokenize(spark, folder),
        catalog.stop_words(spark, folder),
        n_bins,
        extra_cols,
    )


@with_output_schema(
    "n_train bigint, n_fit bigint, n_dev bigint, threshold double, nb_accuracy double, rmse_hours double, "
    "rmse_log double, n_under bigint, n_over bigint, under_pct double, over_pct double"
)
def estimate_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the hours estimator, a linear regression stacked on a text classifier, on held-out reviews."""
    raw_df = catalog.reviews_to_tokenize(spark, sf_dir)
    stop_words = catalog.stop_words(spark, sf_dir)
    return estimation.estimate_hours(
        spark, raw_df, stop_words, scratch_folder(spark, "estimation")
    )


@with_output_schema(
    "row_id bigint, subset string, label int, prediction int, prob_high double"
)
def text_naive_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each usable review as low or high hours using only its text."""
    stage = fit_text_stage(spark, sf_dir)
    predictions = stage.model.transform(
        stage.documents.select("row_id", "subset", "label", "terms")
    )
    return predictions.selectExpr("*", "probabilities[1] AS prob_high")


@with_output_schema(
    "term string, doc_freq bigint, prob_low double, prob_high double, ratio double"
)
def naive_bayes_term_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each term's class-conditional probabilities and their ratio (above 1 favors high hours)."""
    probabilities = fit_text_stage(spark, sf_dir).model.term_probabilities(
        {"prob_low": 0, "prob_high": 1}
    )
    return probabilities.selectExpr("*", "prob_high / prob_low AS ratio")


@with_output_schema("label int, prediction int, n_rows bigint, share_of_label double")
def quartile_confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the text classifier's confusion matrix for hours quartiles on held-out reviews."""
    stage = fit_text_stage(spark, sf_dir, n_bins=4)
    return confusion_matrix(
        stage.model.transform(
            stage.documents.filter(IS_DEV).select("row_id", "label", "terms")
        )
    )


@with_output_schema(
    "row_id bigint, subset string, length_z double, nb_pred int, early_access int, log_hours double"
)
def regression_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the regression features and target for each usable review."""
    return estimation.regression_features(fit_text_stage(spark, sf_dir))


@with_output_schema(_COEFFICIENT_COLUMNS)
def regression_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the estimator's fitted regression coefficients, in log2 hours."""
    linear = fit_text_stage(spark, sf_dir).fit_regression().linear
    length_scaling = linear.scalings["text_length"]
    rows = [
        ("intercept", linear.intercept, None, None),
        (
            "length_z",
            linear.weights["text_length"],
            length_scaling.center,
            length_scaling.scale,
        ),
        ("nb_pred", linear.weights["nb_pred"], None, None),
        ("early_access", linear.weights["early_access"], None, None),
    ]
    return create_metrics_table(
        spark, [(*row, linear.n_rows) for row in rows], _COEFFICIENT_COLUMNS
    )


@with_output_schema(
    "remove_outliers boolean, log_target boolean, n_fit bigint, mse double, rmse double, n_under bigint, n_over bigint"
)
def estimation_switch_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare estimation error for each combination of outlier trimming and log-transforming the target."""
    return estimation.compare_preprocessing_options(fit_text_stage(spark, sf_dir))


@with_output_schema(
    "variant string, nb_train_accuracy double, nb_weight double, rmse_log double, rmse_hours double"
)
def out_of_fold_stacking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure leakage from training the regression on in-sample rather than out-of-fold text predictions."""
    return estimation.measure_stacking_leakage(fit_text_stage(spark, sf_dir))


@with_output_schema(
    "product_id string, n_rows bigint, mean_hours double, mean_estimate double, rmse_hours double, "
    "n_under bigint, n_over bigint"
)
def estimate_error_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hours estimator's error metrics per product."""
    return estimation.errors_by_product(fit_text_stage(spark, sf_dir, "product_id"))


@with_output_schema("delivery_id bigint, nb_pred int, estimate double")
def estimate_feed_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload the estimator, then predict hours for the feed's deliveries."""
    stage = fit_text_stage(spark, sf_dir)
    model_dir = scratch_folder(spark, "estimator")
    save_estimator(spark, stage.estimator(stage.fit_regression()), model_dir)
    return scoring.estimate_deliveries(catalog.feed(spark, sf_dir), model_dir)
