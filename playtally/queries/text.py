"""Tokenisation, vocabulary and TF-IDF queries over the review text."""

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.text import text_length, tokenize
from playtally.models.features import FeatureRecipe
from playtally.operators import terms
from playtally.operators.cleaning import clean_table, filter_valid_reviews
from playtally.plans.holdout import Corpus, Holdout
from playtally.plans.periods import DatedCorpus
from playtally.queries import catalog
from playtally.queries.catalog import with_output_schema


def _text_only_recipe(spark: SparkSession, sf_dir: str) -> FeatureRecipe:
    return FeatureRecipe(catalog.stop_words(spark, sf_dir), branches={})


def _train_documents(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, int]:
    """Return the tokenised training documents (intended for a single pass) and their row count."""
    cutoff = Holdout.of(catalog.reviews(spark, sf_dir)).cut
    train_df = filter_valid_reviews(catalog.reviews_to_tokenize(spark, sf_dir)).filter(
        cutoff.is_train
    )
    return _text_only_recipe(spark, sf_dir).extract(train_df), cutoff.n_train


@with_output_schema("row_id bigint, text_length bigint, n_tokens bigint, tokens string")
def review_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cleaned review's text length and its accent-folded tokens, excluding stop words."""
    clean_df = clean_table(catalog.reviews_to_tokenize(spark, sf_dir))
    columns = {
        "text_length": text_length("text"),
        "words": tokenize("text", catalog.stop_words(spark, sf_dir)),
    }
    return clean_df.withColumns(columns).selectExpr(
        "*", "size(words) AS n_tokens", "array_join(words, ' ') AS tokens"
    )


@with_output_schema("term string, doc_freq bigint, n_occurrences bigint, idf double")
def term_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the document frequency, occurrence count and IDF of every term in the training reviews."""
    return terms.term_statistics(*_train_documents(spark, sf_dir))


@with_output_schema("term string, est_doc_freq bigint")
def approx_frequent_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the terms estimated to occur in at least 1% of the training reviews."""
    documents_df, _ = _train_documents(spark, sf_dir)
    return terms.frequent_terms(documents_df)


@with_output_schema("row_id bigint, term string, subset string, weight double")
def tfidf_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each valid review as an L2-normalised TF-IDF vector over the training vocabulary."""
    corpus = Corpus.of(
        catalog.reviews_to_tokenize(spark, sf_dir), _text_only_recipe(spark, sf_dir)
    )
    return terms.tfidf(
        corpus.documents, terms.fit_vocabulary(corpus.train, corpus.holdout.cut.n_train)
    )


@with_output_schema(
    "min_doc_freq int, n_terms bigint, n_tokens bigint, n_covered bigint, n_empty_reviews bigint"
)
def vocabulary_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure vocabulary coverage of the dev set at several minimum document frequency thresholds."""
    corpus = Corpus.of(
        catalog.reviews_to_tokenize(spark, sf_dir), _text_only_recipe(spark, sf_dir)
    )
    return terms.vocabulary_coverage(
        terms.document_frequencies(corpus.train), corpus.dev, (1, 2, 5, 10, 100)
    )


@with_output_schema("term string, early_docs bigint, late_docs bigint, drift double")
def period_term_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each term's relative document frequency from 2015 onwards with that of earlier reviews."""
    return DatedCorpus.of(
        catalog.reviews_to_tokenize(spark, sf_dir), _text_only_recipe(spark, sf_dir)
    ).term_drift()
