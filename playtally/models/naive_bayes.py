"""Multinomial naive Bayes over TF-IDF weights and optional numeric features (branches).

The model is a table with one row per term. Fitting is a grouped sum and prediction is a join, so the
vocabulary never has to fit on one machine, as it must for MLlib's ``CountVectorizer`` and ``NaiveBayes``.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playtally.errors import NoTrainingRowsError
from playtally.operators.joins import Lookup, shuffle_join
from playtally.operators.terms import (
    document_frequencies,
    inverse_document_frequency,
    normalized_term_counts,
)
from playtally.sources.publication import Publication

# Scores within this tolerance are ties; they differ only because of floating-point summation order.
TIE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class ClassTotals:
    """Training row count and feature sums for one class."""

    label: int
    n_rows: int
    term_mass: float
    branch_mass: Mapping[str, float]


@dataclass(frozen=True)
class Variant:
    """Hyperparameters that can change without refitting: the smoothing strength and the enabled branches."""

    smoothing: float = 1.0
    branches: Sequence[str] = ()


@dataclass(frozen=True)
class NaiveBayesModel:
    """Fitted model. ``terms`` holds each term's ``idf``, ``doc_freq`` and ``mass`` (TF-IDF sum per class)."""

    terms: Lookup
    classes: Sequence[ClassTotals]
    variant: Variant

    def _normalizer(self, totals: ClassTotals, variant: Variant) -> float:
        total_weight = totals.term_mass + sum(
            totals.branch_mass[name] for name in variant.branches
        )
        return total_weight + variant.smoothing * max(
            self.terms.n_rows + len(variant.branches), 1
        )

    def _score_sql(self, class_index: int, variant: Variant) -> str:
        """Build the SQL for a class's log score, as an aggregate over a document's terms."""
        totals = self.classes[class_index]
        normalizer = self._normalizer(totals, variant)
        log_prior = math.log(
            totals.n_rows / sum(class_totals.n_rows for class_totals in self.classes)
        )
        term_score = (
            f"ln((mass[{class_index}] + {variant.smoothing!r}D) / {normalizer!r}D)"
        )
        text_score = f"coalesce(sum(occurrences * idf * {term_score}) / sqrt(sum(pow(occurrences * idf, 2))), 0)"
        branch_scores = (
            f"{name} * {math.log((totals.branch_mass[name] + variant.smoothing) / normalizer)!r}D"
            for name in variant.branches
        )
        return " + ".join([f"{log_prior!r}D", text_score, *branch_scores])

    def _with_scores(
        self, documents: DataFrame, variants: Sequence[Variant]
    ) -> DataFrame:
        """Return one row per document and ``variant`` index, replacing ``terms`` with ``_scores``."""
        passthrough_cols = [column for column in documents.columns if column != "terms"]
        doc_terms = self.terms.join(
            documents.selectExpr("* EXCEPT (terms)", "inline_outer(terms)")
        )
        scores = (
            ", ".join(self._score_sql(i, variant) for i in range(len(self.classes)))
            for variant in variants
        )
        grid_sql = ", ".join(f"array({class_scores})" for class_scores in scores)
        scored_df = doc_terms.groupBy(*passthrough_cols).agg(
            expr(f"array({grid_sql}) AS _grid")
        )
        return scored_df.selectExpr(
            "* EXCEPT (_grid)", "posexplode(_grid) AS (variant, _scores)"
        )

    def _prediction_sql(self) -> str:
        """Build the SQL that selects the highest-scoring label, breaking ties by lowest label."""
        cases = (
            f"WHEN _scores[{i}] >= array_max(_scores) - {TIE_TOLERANCE}D THEN {totals.label}"
            for i, totals in enumerate(self.classes)
        )
        return f"CASE {' '.join(cases)} END AS prediction"

    def transform(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``prediction`` and ``probabilities``, an array indexed by label.

        The other columns must uniquely identify a document. Documents with no known terms fall back to the prior.
        """
        exp_scores = {
            totals.label: f"exp(_scores[{i}] - array_max(_scores))"
            for i, totals in enumerate(self.classes)
        }
        probs = (
            f"{exp_scores.get(label, '0D')} / ({' + '.join(exp_scores.values())})"
            for label in range(max(*exp_scores, 1) + 1)
        )
        return self._with_scores(documents, [self.variant]).selectExpr(
            "* EXCEPT (variant, _scores)",
            self._prediction_sql(),
            f"array({', '.join(probs)}) AS probabilities",
        )

    def predict_variants(
        self, documents: DataFrame, variants: Sequence[Variant]
    ) -> DataFrame:
        """Compute ``prediction`` for several variants in one join; ``variant`` is the index into ``variants``."""
        return self._with_scores(documents, variants).selectExpr(
            "* EXCEPT (_scores)", self._prediction_sql()
        )

    def term_probabilities(self, label_by_column: Mapping[str, int]) -> DataFrame:
        """Return each term with its ``doc_freq`` and its smoothed probability in each requested class."""
        smoothing = f"{self.variant.smoothing!r}D"
        prob_by_label = {
            totals.label: f"(mass[{i}] + {smoothing}) / {self._normalizer(totals, self.variant)!r}D"
            for i, totals in enumerate(self.classes)
        }
        uniform = f"1D / {max(self.terms.n_rows + len(self.variant.branches), 1)}"
        return self.terms.table.selectExpr(
            "term",
            "doc_freq",
            *(
                f"{prob_by_label.get(label, uniform)} AS {name}"
                for name, label in label_by_column.items()
            ),
        )

    def to_publication(self) -> Publication:
        settings = {
            "classes": [asdict(totals) for totals in self.classes],
            "variant": asdict(self.variant),
        }
        return Publication({"terms": self.terms.table}, settings)

    @classmethod
    def from_publication(cls, publication: Publication) -> "NaiveBayesModel":
        classes = [ClassTotals(**totals) for totals in publication.settings["classes"]]
        return cls(
            Lookup.of(publication.tables["terms"], "term"),
            classes,
            Variant(**publication.settings["variant"]),
        )


def fit_naive_bayes(
    documents: DataFrame,
    branches: Sequence[str] = (),
    smoothing: float = 1.0,
    key: str = "row_id",
    frequencies: DataFrame | None = None,
) -> NaiveBayesModel:
    """Fit the vocabulary, IDF and per-class sums on documents with a small integer ``label``.

    The prior is the unsmoothed class frequency, so a label with no training rows is never predicted.
    Pass precomputed (``term``, ``doc_freq``) rows for these documents as ``frequencies`` to reuse them.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    class_stats_df = documents.groupBy("label").agg(
        expr("count(*) AS n_rows"), *map(F.sum, branches)
    )
    class_stats = sorted(class_stats_df.collect())
    if not class_stats:
        raise NoTrainingRowsError("naive Bayes needs at least one document")

    frequencies = (
        document_frequencies(documents) if frequencies is None else frequencies
    )
    idf = inverse_document_frequency(sum(row.n_rows for row in class_stats))
    vocabulary = Lookup.of(
        frequencies.select("term", "doc_freq", idf), "term"
    ).expecting("doc_freq")
    doc_terms = normalized_term_counts(
        documents.select(key, "label", "terms"), vocabulary, key
    )
    class_sums_sql = ", ".join(
        f"sum(if(label = {row.label}, scaled_count, 0))" for row in class_stats
    )
    term_sums = doc_terms.groupBy("term").agg(expr(f"array({class_sums_sql}) AS mass"))
    # A term's IDF is constant across documents, so apply it once after aggregating.
    weighted_sums = expr("transform(mass, total -> total * idf)")
    terms = Lookup.of(
        shuffle_join(term_sums, vocabulary.table, "term").withColumn(
            "mass", weighted_sums
        ),
        "term",
        **{
            f"mass_{i}": f"coalesce(sum(mass[{i}]), 0)" for i in range(len(class_stats))
        },
    )
    classes = [
        ClassTotals(
            label, n_rows, terms.totals[f"mass_{i}"], dict(zip(branches, branch_sums))
        )
        for i, (label, n_rows, *branch_sums) in enumerate(class_stats)
    ]
    return NaiveBayesModel(terms, classes, Variant(smoothing, tuple(branches)))
