"""Feature extraction: text terms combined with numeric features (branches)."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from playtally.functions.text import term_counts
from playtally.operators.joins import Lookup
from playtally.operators.terms import fit_vocabulary, tfidf

# A branch computes one non-negative numeric feature per row. It is either a SQL expression, which is
# saved with the model, or a function from DataFrame to Column, which must be passed in again on load.
Branch = str | Callable[[DataFrame], Column]

REVIEW_BRANCHES = {"text_length": "length(text)", "early_access": "int(early_access)"}
TERM_PREFIX = "term:"


def english_stop_words() -> tuple[str, ...]:
    """Return Spark's default English stop words, for callers without a custom list."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


@dataclass(frozen=True)
class FeatureRecipe:
    """Settings for converting rows to documents. Nothing is fitted, so all models can share one extraction pass."""

    stop_words: Sequence[str]
    branches: Mapping[str, Branch] = field(default_factory=REVIEW_BRANCHES.copy)
    text: str = "text"

    def extract(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the passthrough columns, ``terms``, and one column per branch."""
        branch_cols = [
            (expr(branch) if isinstance(branch, str) else branch(df))
            .cast("double")
            .alias(name)
            for name, branch in self.branches.items()
        ]
        return df.select(
            *passthrough_cols,
            term_counts(self.text, self.stop_words).alias("terms"),
            *branch_cols,
        )

    def to_settings(self) -> dict[str, Any]:
        branches = {
            name: branch if isinstance(branch, str) else None
            for name, branch in self.branches.items()
        }
        return {
            "stop_words": list(self.stop_words),
            "branches": branches,
            "text": self.text,
        }

    @classmethod
    def from_settings(
        cls, settings: Mapping[str, Any], functions: Mapping[str, Branch] | None = None
    ) -> "FeatureRecipe":
        branches = {
            name: sql or (functions or {}).get(name)
            for name, sql in settings["branches"].items()
        }
        if missing := [name for name, branch in branches.items() if branch is None]:
            raise ValueError(
                f"these branches are functions and must be passed in: {', '.join(missing)}"
            )
        return cls(settings["stop_words"], branches, settings["text"])


@dataclass(frozen=True)
class FittedFeatures:
    """Combined TF-IDF and numeric features, fitted on training documents and applied to others without refitting."""

    vocabulary: Lookup
    branches: Sequence[str]

    @classmethod
    def fit(cls, documents: DataFrame, branches: Sequence[str]) -> "FittedFeatures":
        return cls(fit_vocabulary(documents), tuple(branches))

    def transform(self, documents: DataFrame, key: str = "row_id") -> DataFrame:
        """Return one row per document and non-zero ``feature``. Branches are excluded from L2 normalisation."""
        passthrough_cols = [
            column
            for column in documents.columns
            if column not in ("terms", *self.branches)
        ]
        weights = tfidf(documents.drop(*self.branches), self.vocabulary, key)
        features = weights.selectExpr(
            *passthrough_cols, f"'{TERM_PREFIX}' || term AS feature", "weight AS value"
        )
        if not self.branches:
            return features
        return features.union(
            documents.unpivot(
                passthrough_cols, list(self.branches), "feature", "value"
            ).filter("value != 0")
        )
