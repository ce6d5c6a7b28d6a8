"""Score toxicity with a weighted lexicon, and learn the lexicon from labelled documents."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from playtally.llm.corpus import sanitize_text
from playtally.llm.labels import sample_labelled_documents
from playtally.llm.lexicon import Matcher
from playtally.llm.words import byte_lengths, chunk_slices, list_values

# Word prefixes of these lengths are also candidate terms, to match inflections not seen in training.
STEM_LENGTHS = (4, 5, 6)
# Minimum number of examples in which a term or exception phrase must occur.
MIN_EXAMPLES = 2
# The weighted sum at which a text scores 0.5, and the word count at which the length normalisation factor is 1.
EVEN_ODDS, PLAIN_LENGTH = 4.0, 100

UNEXPLAINED_SHARE = 0.01
MIN_CREDIT = 0.1
CREDIT_ROUNDS = 60
WEIGHT_DECAY, DESCENT_STEPS = 0.005, 1_000


@dataclass(frozen=True)
class Lexicon:
    """Positively weighted terms and the exception phrases in which they are ignored. See :class:`Matcher`."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def __post_init__(self):
        if not all(weight > 0 for weight in self.weights.values()):
            raise ValueError("the weights of a lexicon must be positive")

    def score(self, text: Column | str = "text") -> Column:
        """Return the toxicity score ``sigmoid(sum of match weights / sqrt(words / 100) - 4)``.

        Square-root length normalisation discounts an isolated match in a long text, while sustained
        abuse still scores high. Texts with no matches, including null and empty ones, score 0.018.
        """

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = Matcher(self.weights, self.exceptions)
            weights = list(self.weights.values())
            for texts in batches:
                match_counts = (
                    _normalized_match_counts(matcher, text.as_py()) for text in texts
                )
                raw_scores = [
                    sum(weights[term] * count for term, count in counts.items())
                    for counts in match_counts
                ]
                yield pa.array(_toxicity_probability(np.array(raw_scores, np.float64)))

        return toxicity(sanitize_text(text))


def _toxicity_probability(raw_scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(EVEN_ODDS - raw_scores))


def _normalized_match_counts(matcher: Matcher, text: str) -> dict[int, float]:
    """Return the match count of each term, normalised by text length."""
    folded = matcher.fold(text)
    counts = Counter(term for term, _, _ in matcher.matches(folded))
    scale = math.sqrt((folded.count(" ") - 1) / PLAIN_LENGTH)
    return {term: count / scale for term, count in counts.items()}


def _count_phrases_by_label(
    examples: DataFrame,
    terms: Sequence[str],
    extract_phrases: Callable[[Matcher, str], Iterable[str]],
) -> DataFrame:
    """Count the toxic and clean examples that contain each phrase."""

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms)
        for batch in batches:
            for chunk in chunk_slices(byte_lengths(batch["text"])):
                by_label = Counter(), Counter()
                for example in batch[chunk].to_pylist():
                    by_label[example["label"]].update(
                        set(extract_phrases(matcher, matcher.fold(example["text"])))
                    )
                for label, counts in enumerate(by_label):
                    n = np.fromiter(counts.values(), np.int64)
                    phrases = pa.array(list(counts), pa.string())
                    yield pa.record_batch(
                        {
                            "phrase": phrases,
                            "n_toxic": n * label,
                            "n_clean": n * (1 - label),
                        }
                    )

    counts = examples.mapInArrow(
        count_phrases, "phrase string, n_toxic long, n_clean long"
    )
    return counts.groupBy("phrase").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
    )


def _words_and_stems(_: Matcher, folded: str) -> list[str]:
    words = set(folded.split())
    return [
        *words,
        *(
            f"{word[:length]}*"
            for length in STEM_LENGTHS
            for word in words
            if len(word) >= length
        ),
    ]


def _iter_match_contexts(matcher: Matcher, folded: str) -> Iterator[str]:
    """Yield each match expanded to word boundaries: alone, with the previous word, and with the next word."""
    for _, start, end in matcher.matches(folded):
        end = folded.index(" ", end - 1)
        prev_start = max(folded.rfind(" ", 0, start), 0)
        next_end = max(folded.find(" ", end + 1), end)
        yield from (
            folded[start + 1 : end],
            folded[prev_start + 1 : end],
            folded[start + 1 : next_end],
        )


def _select_top_phrases(
    counts: DataFrame, condition: str, score_expr: str, limit: int
) -> list[str]:
    top_phrases = (
        counts.filter(condition).orderBy(expr(score_expr).desc(), "phrase").limit(limit)
    )
    return [row.phrase for row in top_phrases.collect()]


@dataclass(frozen=True)
class _Matches:
    """Example labels and a sparse example-term matrix of normalised match counts in coordinate (COO) format."""

    labels: np.ndarray
    example: np.ndarray
    term: np.ndarray
    amount: np.ndarray

    @classmethod
    def of(
        cls, examples: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
    ) -> "_Matches":
        @arrow_udf("struct<terms: array<int>, amounts: array<double>>")
        def count_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = Matcher(terms, exceptions)
            result_type = pa.struct(
                {"terms": pa.list_(pa.int32()), "amounts": pa.list_(pa.float64())}
            )
            for texts in batches:
                match_counts = (
                    _normalized_match_counts(matcher, text.as_py()) for text in texts
                )
                yield pa.array(
                    [(list(counts), list(counts.values())) for counts in match_counts],
                    result_type,
                )

        matches_df = examples.withColumn("found", count_matches("text")).select(
            "doc_id", "label", "found.*"
        )
        table = matches_df.toArrow().sort_by("doc_id")
        (term_ids, bounds), (values, _) = (
            list_values(table[name].combine_chunks()) for name in ("terms", "amounts")
        )
        return cls(
            table["label"].to_numpy(),
            np.repeat(np.arange(len(table)), np.diff(bounds)),
            term_ids,
            values,
        )

    def only(self, term_mask: np.ndarray) -> "_Matches":
        entry_mask = term_mask[self.term]
        return _Matches(
            self.labels,
            self.example[entry_mask],
            self.term[entry_mask],
            self.amount[entry_mask],
        )


def _most_specific_term_mask(matches: _Matches, terms: Sequence[str]) -> np.ndarray:
    """Return a mask that deduplicates terms with identical matches, preferring the word, then the longest stem."""
    projection = np.random.default_rng(0).random(len(matches.labels))
    fingerprints = np.bincount(
        matches.term, projection[matches.example] * matches.amount, len(terms)
    )
    by_specificity = sorted(
        range(len(terms)),
        key=lambda term: (not terms[term].endswith("*"), len(terms[term])),
    )
    return np.isin(
        np.arange(len(terms)),
        list({fingerprints[term]: term for term in by_specificity}.values()),
    )


def _explanatory_term_mask(matches: _Matches, n_terms: int) -> np.ndarray:
    """Return a mask of the terms that explain toxic labels, fitting a noisy-OR model by expectation-maximisation.

    The terms in an example share responsibility for its label, so a word that only co-occurs with
    abusive terms loses probability on each iteration until it is pruned.
    """
    is_toxic = matches.labels[matches.example] == 1
    example_ids = matches.example[is_toxic]
    term_ids = matches.term[is_toxic]
    n_examples = np.maximum(np.bincount(matches.term, minlength=n_terms), 1)
    term_probs = np.bincount(term_ids, minlength=n_terms) / (n_examples + 2)
    for _ in range(CREDIT_ROUNDS):
        example_probs = -np.expm1(
            np.bincount(example_ids, np.log1p(-term_probs[term_ids]))
            - UNEXPLAINED_SHARE
        )
        responsibilities = np.bincount(
            term_ids, term_probs[term_ids] / example_probs[example_ids], n_terms
        )
        term_probs = np.maximum(responsibilities - MIN_CREDIT, 0) / n_examples
    return term_probs > 0


def _fit_weights(matches: _Matches, n_terms: int) -> np.ndarray:
    """Fit a logistic regression with non-negative weights using accelerated projected gradient descent."""
    labels = matches.labels
    example_ids = matches.example
    term_ids = matches.term
    values = matches.amount
    curvature = (
        np.bincount(
            term_ids, values * np.bincount(example_ids, values)[example_ids], n_terms
        )
        / 4
        + WEIGHT_DECAY
    )
    weights = lookahead = np.zeros(n_terms)
    for step in range(DESCENT_STEPS):
        errors = (
            _toxicity_probability(
                np.bincount(example_ids, lookahead[term_ids] * values, len(labels))
            )
            - labels
        )
        gradient = (
            np.bincount(term_ids, values * errors[example_ids], n_terms)
            + WEIGHT_DECAY * lookahead
        )
        prev_weights = weights
        weights = np.maximum(lookahead - gradient / curvature, 0)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    exceptions: Sequence[str] = (),
    max_examples: int = 20_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Learn terms, weights and exception phrases from at most ``max_examples`` labelled documents.

    The candidates are the ``max_terms`` words and stems most associated with toxic examples. Phrases
    that contain a term but occur only in clean examples are added to ``exceptions``. If there are no
    toxic examples, the lexicon is empty.
    """
    examples = sample_labelled_documents(docs, labels, label, max_examples)
    counts = _count_phrases_by_label(examples, (), _words_and_stems)
    score_expr = "2 * n_toxic - n_clean"
    terms = _select_top_phrases(
        counts, f"n_toxic >= {MIN_EXAMPLES} AND {score_expr} > 0", score_expr, max_terms
    )
    matches = _Matches.of(examples, terms, exceptions)
    matches = matches.only(_most_specific_term_mask(matches, terms))
    coefficients = _fit_weights(
        matches.only(_explanatory_term_mask(matches, len(terms))), len(terms)
    )
    weights = {
        term: weight for term, weight in zip(terms, coefficients.tolist()) if weight > 0
    }

    clean_only = f"n_clean >= {MIN_EXAMPLES} AND n_toxic = 0"
    learned_exceptions = _select_top_phrases(
        _count_phrases_by_label(examples, list(weights), _iter_match_contexts),
        clean_only,
        "n_clean",
        max_terms,
    )
    return Lexicon(weights, (*exceptions, *learned_exceptions))
