"""Evaluate how well a classifier trained on one time period generalizes to another."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playtally.models.features import FeatureRecipe
from playtally.models.naive_bayes import fit_naive_bayes
from playtally.operators.cleaning import filter_valid_reviews
from playtally.operators.metrics import classification_metrics
from playtally.operators.quantiles import Distribution, quantile_bins
from playtally.operators.splits import LAST_EARLY_YEAR, year_split
from playtally.operators.tables import create_metrics_table
from playtally.operators.terms import document_frequencies
from playtally.plans.ingestion import ReviewSource, load_reviews, write_quality_report
from playtally.scratch import materialize_as_parquet
from playtally.session import parallel_map, run_in_parallel

_log = logging.getLogger(__name__)

_IS_EARLY = "period = 'early'"
_IS_LATE = "period = 'late'"
_TRIAL_COLUMNS = (
    "edge double, n_train long, n_test long, accuracy double, "
    "n_under long, n_over long, under_pct double, over_pct double"
)


@dataclass(frozen=True)
class DatedCorpus:
    """Valid reviews including outliers, tokenized once, with ``review_year`` and ``period``."""

    documents: DataFrame
    branches: Sequence[str]
    last_early_year: int
    n_early: int
    n_late: int
    n_undated: int

    @classmethod
    def of(
        cls,
        raw: DataFrame,
        recipe: FeatureRecipe,
        last_early_year: int = LAST_EARLY_YEAR,
    ) -> "DatedCorpus":
        dated = year_split(filter_valid_reviews(raw), last_early_year=last_early_year)
        counts = [
            expr(f"count_if(period = '{period}') AS n_{period}")
            for period in ("early", "late", "undated")
        ]
        documents = recipe.extract(dated, "row_id", "hours", "review_year", "period")
        observation = Observation()
        return cls(
            materialize_as_parquet(documents.observe(observation, *counts)),
            list(recipe.branches),
            last_early_year,
            **observation.get,
        )

    def _trial(
        self,
        hours: Distribution,
        n_bins: int,
        train_filter: str,
        test_filter: str,
        frequencies: DataFrame | None = None,
    ) -> tuple:
        """Label rows by quantile bins of ``hours``, fit on the training rows only, and evaluate on the test rows."""
        columns = [
            "row_id",
            quantile_bins(hours, n_bins).label().alias("label"),
            "terms",
            *self.branches,
        ]
        train = self.documents.filter(train_filter).select(columns)
        test = self.documents.filter(test_filter).select(columns)
        model = fit_naive_bayes(train, self.branches, frequencies=frequencies)
        n_train = sum(totals.n_rows for totals in model.classes)
        return (
            hours.percentile(0.5),
            n_train,
            *classification_metrics(model.transform(test)).first(),
        )

    def cross_test(self, n_bins: int = 2) -> DataFrame:
        """Train on each period and test on the other. Return no rows if either period is empty.

        Both directions use bins from the early period so that their labels are comparable.
        ``edge`` is the median hours of the early period.
        """
        spark = self.documents.sparkSession
        directions = {
            "early_to_late": (_IS_EARLY, _IS_LATE),
            "late_to_early": (_IS_LATE, _IS_EARLY),
        }
        rows = []
        if self.n_early and self.n_late:
            hours = Distribution.of(self.documents.filter(_IS_EARLY), "hours")
            results = parallel_map(
                spark,
                directions,
                lambda direction: self._trial(hours, n_bins, *directions[direction]),
            )
            rows = [
                (direction, *metrics, self.n_undated)
                for direction, metrics in results.items()
            ]
        return create_metrics_table(
            spark, rows, f"direction string, {_TRIAL_COLUMNS}, n_undated long"
        )

    def rolling_backtest(self, n_bins: int = 2) -> DataFrame:
        """Backtest each year of the late period with bins and a model fitted on all preceding years.

        Document frequencies are computed once per year and summed over each training window. Per-class
        sums cannot be reused because the IDF values and the median change with every year.
        """
        spark = self.documents.sparkSession
        years = sorted(
            year
            for (year,) in self.documents.select("review_year")
            .dropna()
            .distinct()
            .collect()
        )
        yearly_frequencies = materialize_as_parquet(
            document_frequencies(self.documents, "review_year")
        )

        def backtest(year: int) -> tuple:
            train_filter = f"review_year < {year}"
            hours = Distribution.of(self.documents.filter(train_filter), "hours")
            frequencies = (
                yearly_frequencies.filter(train_filter)
                .groupBy("term")
                .agg(F.sum("doc_freq").alias("doc_freq"))
            )
            return year, *self._trial(
                hours, n_bins, train_filter, f"review_year = {year}", frequencies
            )

        rows = parallel_map(
            spark, [year for year in years[1:] if year > self.last_early_year], backtest
        )
        return create_metrics_table(
            spark, rows.values(), f"test_year int, {_TRIAL_COLUMNS}"
        )

    def term_drift(self) -> DataFrame:
        """Compute each term's smoothed ratio of late to early relative document frequency."""
        period_terms = self.documents.filter("period != 'undated'").selectExpr(
            "period", "inline(terms)"
        )
        counts = period_terms.groupBy("term").agg(
            expr(f"count_if({_IS_EARLY}) AS early_docs"),
            expr(f"count_if({_IS_LATE}) AS late_docs"),
        )
        drift_sql = f"((late_docs + 1) / {self.n_late + 1}) / ((early_docs + 1) / {self.n_early + 1})"
        return counts.withColumn("drift", expr(drift_sql))


def cross_period_evaluation(
    spark: SparkSession,
    source: ReviewSource,
    stop_words: Sequence[str],
    output: str,
    last_early_year: int = LAST_EARLY_YEAR,
    n_bins: int = 2,
) -> DataFrame:
    """Load raw reviews, write a quality report under ``output``, and run :meth:`DatedCorpus.cross_test`."""
    raw = load_reviews(spark, source, output)
    _, corpus = run_in_parallel(
        spark,
        lambda: write_quality_report(raw, output),
        lambda: DatedCorpus.of(raw, FeatureRecipe(stop_words), last_early_year),
    )
    _log.info("%d undated reviews take no part", corpus.n_undated)
    return corpus.cross_test(n_bins)
