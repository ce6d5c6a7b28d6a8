"""Ordered holdout split used by most studies: the first 80% of valid reviews for training, the rest for evaluation."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from playtally.models.features import FeatureRecipe
from playtally.operators.cleaning import filter_valid_reviews
from playtally.operators.quantiles import Distribution
from playtally.operators.splits import OrderedCut
from playtally.scratch import materialize, materialize_as_parquet
from playtally.session import run_in_parallel

# Outlier thresholds per model type: rows above this percentile of training hours are excluded from fitting.
REGRESSION_TRIM = 0.9
CLASSIFIER_TRIM = 0.8

IS_TRAIN = "subset = 'train'"
IS_DEV = "subset = 'dev'"


@dataclass(frozen=True)
class Holdout:
    """Train/dev split. ``rows`` is a materialized projection of the valid reviews, labeled by ``subset``.

    The split boundary and percentiles are computed from this projection to avoid scanning the review text.
    """

    rows: DataFrame
    cut: OrderedCut

    @classmethod
    def of(cls, raw: DataFrame, *columns: str) -> "Holdout":
        """Split raw reviews, keeping ``row_id``, ``hours`` and the named columns."""
        return cls.of_usable(filter_valid_reviews(raw), *columns)

    @classmethod
    def of_usable(cls, valid_reviews: DataFrame, *columns: str) -> "Holdout":
        rows = materialize(valid_reviews.select("row_id", "hours", *columns))
        cut = OrderedCut.find(rows)
        return cls(cut.apply(rows), cut)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(IS_TRAIN)

    @property
    def dev(self) -> DataFrame:
        return self.rows.filter(IS_DEV)

    @cached_property
    def train_hours(self) -> Distribution:
        return Distribution.of(self.train, "hours")

    def is_fit(self, trim_percentile: float) -> Column:
        """Return a predicate matching training rows at or below the given percentile of training hours."""
        if not self.cut.n_train:
            return lit(False)
        return self.cut.is_train & (
            col("hours") <= self.train_hours.percentile(trim_percentile)
        )


@dataclass(frozen=True)
class Corpus:
    """Valid reviews, tokenized once, with ``row_id``, ``hours``, ``subset``, ``terms`` and the feature branches."""

    recipe: FeatureRecipe
    documents: DataFrame
    holdout: Holdout

    @classmethod
    def of(cls, raw: DataFrame, recipe: FeatureRecipe, *columns: str) -> "Corpus":
        valid_reviews = filter_valid_reviews(raw)
        documents, holdout = run_in_parallel(
            raw.sparkSession,
            lambda: materialize_as_parquet(
                recipe.extract(valid_reviews, "row_id", "hours", *columns)
            ),
            lambda: Holdout.of_usable(valid_reviews),
        )
        return cls(recipe, holdout.cut.apply(documents), holdout)

    @property
    def train(self) -> DataFrame:
        return self.documents.filter(IS_TRAIN)

    @property
    def dev(self) -> DataFrame:
        return self.documents.filter(IS_DEV)
