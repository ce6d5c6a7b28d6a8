"""Stacked hours estimator: a text classifier whose predicted class is a feature of a linear regression."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.functions.numbers import log_target, inverse_log_target
from playtally.models.features import FeatureRecipe
from playtally.models.naive_bayes import NaiveBayesModel
from playtally.models.regression import LinearModel, fit_linear_regression
from playtally.scratch import materialize
from playtally.sources.publication import Publication, load_published, publish

REGRESSION_FEATURES = ("text_length", "nb_pred", "early_access")


def stack_prediction(model: NaiveBayesModel, documents: DataFrame) -> DataFrame:
    """Replace each document's terms with ``nb_pred``, the class predicted by the text model."""
    return (
        model.transform(documents)
        .drop("probabilities")
        .withColumnRenamed("prediction", "nb_pred")
    )


@dataclass(frozen=True)
class HoursRegression:
    """Second-stage regression, fitted to raw or log-transformed hours."""

    linear: LinearModel
    log_scale: bool

    @classmethod
    def fit(cls, stacked_df: DataFrame, log_scale: bool = True) -> "HoursRegression":
        target = log_target("hours") if log_scale else col("hours")
        return cls(
            fit_linear_regression(
                stacked_df, REGRESSION_FEATURES, target, standardized=["text_length"]
            ),
            log_scale,
        )

    def transform(self, stacked_df: DataFrame) -> DataFrame:
        """Add the fitted value ``score`` and the ``estimate`` in hours."""
        scored_df = stacked_df.withColumn("score", self.linear.fitted_value())
        return scored_df.withColumn(
            "estimate", inverse_log_target("score") if self.log_scale else col("score")
        )


@dataclass(frozen=True)
class HoursEstimator:
    recipe: FeatureRecipe
    text_model: NaiveBayesModel
    regression: HoursRegression

    def estimate(self, reviews: DataFrame, key: str) -> DataFrame:
        """Predict ``nb_pred`` and ``estimate`` for reviews with a unique key, trimmed text and ``early_access``."""
        stacked_df = stack_prediction(
            self.text_model, materialize(self.recipe.extract(reviews, key))
        )
        return self.regression.transform(stacked_df).select(key, "nb_pred", "estimate")


def save_estimator(spark: SparkSession, estimator: HoursEstimator, root: str) -> None:
    """Publish the vocabulary, text model, scaling and regression as a single model."""
    text_model = estimator.text_model.to_publication()
    settings = {
        **text_model.settings,
        "recipe": estimator.recipe.to_settings(),
        **asdict(estimator.regression),
    }
    publish(spark, root, Publication(text_model.tables, settings))


def load_estimator(spark: SparkSession, root: str) -> HoursEstimator:
    publication = load_published(spark, root)
    return HoursEstimator(
        FeatureRecipe.from_settings(publication.settings["recipe"]),
        NaiveBayesModel.from_publication(publication),
        HoursRegression(
            LinearModel.from_settings(publication.settings["linear"]),
            publication.settings["log_scale"],
        ),
    )
