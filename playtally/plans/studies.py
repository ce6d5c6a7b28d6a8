"""Run the estimation and cross-period studies over dump files as a single resumable job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playtally.errors import NoTrainingRowsError
from playtally.models.features import FeatureRecipe
from playtally.operators.tables import create_metrics_table
from playtally.plans.estimation import TextStage, evaluate_estimator
from playtally.plans.ingestion import build_clean_snapshot, with_source_row_id
from playtally.plans.periods import DatedCorpus
from playtally.schema import REQUIRED_COLUMNS
from playtally.scratch import materialize
from playtally.session import parallel_map
from playtally.sources.publication import (
    current_version,
    load_table,
    materialize_once,
    publish_table,
)

METRIC_COLUMNS = "study string, metric string, value double"
ESTIMATION_METRICS = (
    "n_train",
    "n_fit",
    "n_dev",
    "nb_accuracy",
    "rmse_hours",
    "n_under",
    "n_over",
)
PERIOD_METRICS = ("n_train", "n_test", "accuracy", "n_under", "n_over")


def _unpivot_metrics(
    results: DataFrame, study_sql: str, metrics: Sequence[str]
) -> DataFrame:
    wide_metrics = results.selectExpr(
        f"{study_sql} AS study", *(f"double({name}) AS {name}" for name in metrics)
    )
    return wide_metrics.unpivot("study", list(metrics), "metric", "value")


def _run_estimation_study(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    try:
        stage = TextStage.fit(reviews, stop_words)
    except NoTrainingRowsError:
        return create_metrics_table(reviews.sparkSession, [], METRIC_COLUMNS)
    return _unpivot_metrics(
        evaluate_estimator(stage, stage.fit_regression()),
        "'estimate'",
        ESTIMATION_METRICS,
    )


def _run_period_study(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    return _unpivot_metrics(
        DatedCorpus.of(reviews, FeatureRecipe(stop_words)).cross_test(),
        "direction",
        PERIOD_METRICS,
    )


def run_studies(
    spark: SparkSession, dumps: str, stop_words: Sequence[str], output: str
) -> DataFrame:
    """Load and clean the dumps once, run both studies, and return the table ``output/metrics``.

    The snapshot, each study and the final table are separate stages, each with its own output directory.
    A rerun skips completed stages and restarts incomplete ones from scratch.
    """
    studies = {
        f"{output}/estimation": _run_estimation_study,
        f"{output}/cross_period": _run_period_study,
    }
    pending = [root for root in studies if not current_version(spark, root)]
    if pending:
        snapshot = build_clean_snapshot(spark, dumps, output)
        reviews = materialize(
            with_source_row_id(snapshot).select("row_id", "date", *REQUIRED_COLUMNS)
        )
        parallel_map(
            spark,
            pending,
            lambda root: publish_table(studies[root](reviews, stop_words), root),
        )

    def union_metrics() -> DataFrame:
        return DataFrame.union(*(load_table(spark, root) for root in studies))

    return materialize_once(
        spark, f"{output}/metrics", union_metrics, refresh=bool(pending)
    )
