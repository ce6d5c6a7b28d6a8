"""Training, evaluation and ablation studies for the two-stage estimator that predicts hours from a review."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, lit, sqrt, when

from playtally.errors import NoTrainingRowsError
from playtally.functions.numbers import clamp_score, log_target
from playtally.models.estimator import (
    HoursEstimator,
    HoursRegression,
    save_estimator,
    stack_prediction,
)
from playtally.models.features import FeatureRecipe
from playtally.models.naive_bayes import NaiveBayesModel, fit_naive_bayes
from playtally.models.regression import fit_scaling
from playtally.operators.joins import shuffle_join
from playtally.operators.metrics import accuracy, prediction_bias, regression_error
from playtally.operators.quantiles import Bins, quantile_bins
from playtally.operators.ranking import add_row_numbers
from playtally.operators.splits import N_FOLDS
from playtally.operators.tables import union_with_labels
from playtally.plans.holdout import IS_DEV, IS_TRAIN, REGRESSION_TRIM, Corpus
from playtally.plans.ingestion import ReviewSource, load_reviews, write_quality_report
from playtally.scratch import materialize
from playtally.session import parallel_map, run_in_parallel


@dataclass(frozen=True)
class TextStage:
    """The first stage: a text-only naive Bayes model, fitted on all training rows before outlier trimming."""

    corpus: Corpus
    bins: Bins
    model: NaiveBayesModel

    @classmethod
    def fit(
        cls,
        raw_df: DataFrame,
        stop_words: Sequence[str],
        n_bins: int = 2,
        keep: Sequence[str] = (),
    ) -> "TextStage":
        corpus = Corpus.of(raw_df, FeatureRecipe(stop_words), *keep)
        bins = quantile_bins(corpus.holdout.train_hours, n_bins)
        return cls(
            corpus,
            bins,
            fit_naive_bayes(corpus.train.withColumn("label", bins.label())),
        )

    @property
    def documents(self) -> DataFrame:
        """Training and dev documents with their ``label``."""
        return self.corpus.documents.withColumn("label", self.bins.label())

    @cached_property
    def stacked(self) -> DataFrame:
        """All rows with ``nb_pred``. Training predictions are in-sample, which overstates the text model's accuracy."""
        return materialize(stack_prediction(self.model, self.documents))

    def fit_regression(
        self, trim_quantile: float = REGRESSION_TRIM, log_scale: bool = True
    ) -> HoursRegression:
        """Fit the second stage on training rows with hours up to ``trim_quantile``; 1 disables trimming."""
        return HoursRegression.fit(
            self.stacked.filter(self.corpus.holdout.is_fit(trim_quantile)), log_scale
        )

    def estimator(self, regression: HoursRegression) -> HoursEstimator:
        return HoursEstimator(self.corpus.recipe, self.model, regression)

    def dev_estimates(self, regression: HoursRegression) -> DataFrame:
        """Return the dev rows with their ``estimate``. The dev set is never trimmed."""
        return regression.transform(self.stacked.filter(IS_DEV))


def hours_error_metrics() -> list[Column]:
    """Return aggregates comparing ``estimate`` with ``hours``: RMSE in hours, log-scale RMSE and prediction bias."""
    log_error = log_target(clamp_score("estimate")) - log_target("hours")
    return [
        expr("sqrt(avg(pow(estimate - hours, 2))) AS rmse_hours"),
        sqrt(avg(log_error**2)).alias("rmse_log"),
        *prediction_bias("hours", "estimate"),
    ]


def evaluate_estimator(
    stage: TextStage,
    regression: HoursRegression,
    trim_quantile: float = REGRESSION_TRIM,
) -> DataFrame:
    """Return one row with the split sizes, the outlier threshold and the dev set metrics."""
    holdout = stage.corpus.holdout
    return stage.dev_estimates(regression).agg(
        expr(f"{holdout.cut.n_train}L AS n_train"),
        expr(f"{regression.linear.n_rows}L AS n_fit"),
        expr("count(*) AS n_dev"),
        lit(holdout.train_hours.percentile(trim_quantile)).alias("threshold"),
        accuracy("label", "nb_pred").alias("nb_accuracy"),
        *hours_error_metrics(),
    )


def estimate_hours(
    spark: SparkSession,
    source: ReviewSource,
    stop_words: Sequence[str],
    output_dir: str,
    n_bins: int = 2,
    remove_outliers: bool = True,
    log_scale: bool = True,
) -> DataFrame:
    """Train the estimator on raw reviews and return its dev set metrics.

    The quality report and the ``estimator`` are saved under ``output_dir``.
    """
    raw_df = load_reviews(spark, source, output_dir)
    trim_quantile = REGRESSION_TRIM if remove_outliers else 1
    _, stage = run_in_parallel(
        spark,
        lambda: write_quality_report(raw_df, output_dir),
        lambda: TextStage.fit(raw_df, stop_words, n_bins),
    )
    regression = stage.fit_regression(trim_quantile, log_scale)
    save_estimator(spark, stage.estimator(regression), f"{output_dir}/estimator")
    return evaluate_estimator(stage, regression, trim_quantile)


def regression_features(
    stage: TextStage, trim_quantile: float = REGRESSION_TRIM
) -> DataFrame:
    """Return the regression features and target for every row; ``subset`` is 'fit', 'trimmed' or 'dev'."""
    is_fit = stage.corpus.holdout.is_fit(trim_quantile)
    return stage.stacked.select(
        "row_id",
        when(expr(IS_DEV), "dev")
        .when(is_fit, "fit")
        .otherwise("trimmed")
        .alias("subset"),
        fit_scaling(stage.stacked.filter(is_fit), "text_length")
        .apply("text_length")
        .alias("length_z"),
        "nb_pred",
        "early_access",
        log_target("hours").alias("log_hours"),
    )


def compare_preprocessing_options(stage: TextStage) -> DataFrame:
    """Compare dev errors, always in hours, for each combination of outlier trimming and log-transformed target."""
    dev_df = stage.stacked.filter(IS_DEV)

    def evaluate(options: tuple[bool, bool]) -> DataFrame:
        remove_outliers, log_scale = options
        regression = stage.fit_regression(
            REGRESSION_TRIM if remove_outliers else 1, log_scale
        )
        return regression.transform(dev_df).agg(
            expr(f"{remove_outliers} AS remove_outliers"),
            expr(f"{log_scale} AS log_target"),
            expr(f"{regression.linear.n_rows}L AS n_fit"),
            *regression_error("hours", "estimate"),
            *prediction_bias("hours", "estimate"),
        )

    return reduce(
        DataFrame.union,
        parallel_map(
            dev_df.sparkSession, product((True, False), repeat=2), evaluate
        ).values(),
    )


def errors_by_product(stage: TextStage) -> DataFrame:
    """Compute the global estimator's dev errors per product. ``stage`` must have retained ``product_id``."""
    estimates = stage.dev_estimates(stage.fit_regression()).filter(
        "product_id IS NOT NULL"
    )
    return estimates.groupBy("product_id").agg(
        expr("count(*) AS n_rows"),
        expr("avg(hours) AS mean_hours"),
        expr("avg(estimate) AS mean_estimate"),
        *hours_error_metrics(),
    )


def stack_out_of_fold(stage: TextStage, n_folds: int = N_FOLDS) -> DataFrame:
    """Return the training rows with an out-of-fold ``nb_pred`` from a text model fitted on the other folds."""
    row_numbers = add_row_numbers(
        stage.corpus.holdout.train.select("row_id"), ["row_id"], "row_no"
    )
    folds = row_numbers.selectExpr("row_id", f"row_no % {n_folds} AS fold")
    train_df = materialize(
        shuffle_join(stage.documents.filter(IS_TRAIN), folds, "row_id")
    )

    def predict_fold(fold: int) -> DataFrame:
        held_out_df = train_df.filter(f"fold = {fold}")
        try:
            return stack_prediction(
                fit_naive_bayes(train_df.filter(f"fold != {fold}")), held_out_df
            )
        except NoTrainingRowsError:
            return held_out_df.drop("terms").withColumn("nb_pred", lit(0))

    return materialize(
        union_with_labels(
            "fold", parallel_map(train_df.sparkSession, range(n_folds), predict_fold)
        )
    )


def measure_stacking_leakage(stage: TextStage) -> DataFrame:
    """Compare estimators trained on in-sample and out-of-fold text predictions."""
    spark = stage.corpus.documents.sparkSession
    is_fit = stage.corpus.holdout.is_fit(REGRESSION_TRIM)
    in_sample, out_of_fold = run_in_parallel(
        spark, lambda: stage.stacked.filter(IS_TRAIN), lambda: stack_out_of_fold(stage)
    )
    variants = {"in_sample": in_sample, "out_of_fold": out_of_fold}

    def evaluate(variant: str) -> DataFrame:
        train_df = variants[variant]
        regression = HoursRegression.fit(train_df.filter(is_fit))
        return stage.dev_estimates(regression).agg(
            lit(train_df.agg(accuracy("label", "nb_pred")).first().accuracy).alias(
                "nb_train_accuracy"
            ),
            lit(regression.linear.weights["nb_pred"]).alias("nb_weight"),
            *hours_error_metrics(),
        )

    return union_with_labels("variant", parallel_map(spark, variants, evaluate))
