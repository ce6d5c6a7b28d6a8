"""Vocabularies and TF-IDF weights stored as DataFrames, so vocabulary size is not limited.

A *document* is a row with a ``terms`` column from :func:`playtally.functions.text.term_counts`.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from playtally.operators.joins import Lookup, shuffle_join
from playtally.scratch import materialize_with_metrics


def inverse_document_frequency(n_documents: int) -> Column:
    """Compute smoothed IDF from ``doc_freq``. It is at least 1, so terms in every document keep a nonzero weight."""
    return expr(f"ln({1 + n_documents} / (1 + doc_freq)) + 1 AS idf")


def document_frequencies(documents: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each term's document frequency and total occurrences, grouped by ``group_cols``."""
    # A plain inline would make Spark check for empty arrays first and tokenise each text twice.
    by_term = (
        documents.selectExpr(*group_cols, "inline_outer(terms)")
        .filter("term IS NOT NULL")
        .groupBy(*group_cols, "term")
    )
    return by_term.agg(
        expr("count(*) AS doc_freq"), expr("sum(occurrences) AS n_occurrences")
    )


def term_statistics(documents: DataFrame, n_documents: int | None = None) -> DataFrame:
    """Return :func:`document_frequencies` with an ``idf`` column. Pass ``n_documents`` if known to avoid a count."""
    n_documents = documents.count() if n_documents is None else n_documents
    return document_frequencies(documents).select(
        "*", inverse_document_frequency(n_documents)
    )


def fit_vocabulary(documents: DataFrame, n_documents: int | None = None) -> Lookup:
    """Build an ``idf`` lookup for every term in the documents, with no minimum frequency."""
    return Lookup.of(
        term_statistics(documents, n_documents).select("term", "idf"), "term"
    )


def _with_norms_map_side(documents: DataFrame, vocabulary: Lookup) -> DataFrame:
    """Add the L2 norm of each document's TF-IDF vector as ``_length``, using a broadcast vocabulary.

    A broadcast join could add each term's IDF, but summing per document would then require a shuffle.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
        vocabulary.table.select("term", "idf").toArrow()
    )

    @arrow_udf("double")
    def compute_l2_norms(terms: pa.Array) -> pa.Array:
        entries = terms.flatten()
        idf_table = broadcast_vocab.value
        encoded_terms = entries.field("term").dictionary_encode()
        term_indices = pc.index_in(idf_table["term"], encoded_terms.dictionary)
        idf = np.zeros(len(encoded_terms.dictionary))
        idf[term_indices.drop_null().to_numpy()] = (
            idf_table["idf"].filter(term_indices.is_valid()).to_numpy()
        )
        weights = (
            entries.field("occurrences").to_numpy()
            * idf[encoded_terms.indices.to_numpy()]
        )
        return pa.array(
            np.sqrt(np.bincount(pc.list_parent_indices(terms), weights**2, len(terms)))
        )

    return documents.withColumn("_length", compute_l2_norms("terms"))


def normalized_term_counts(
    documents: DataFrame, vocabulary: Lookup, key: str = "row_id"
) -> DataFrame:
    """Return one row per document and term, with its count divided by the L2 norm of the document's TF-IDF vector.

    If the vocabulary can be broadcast, the documents are not shuffled. Otherwise the norms are joined
    back before exploding, so that join shuffles whole documents rather than individual terms. A
    document with only out-of-vocabulary terms has no usable norm and yields no counts.
    """
    if vocabulary.is_small:
        with_norms = _with_norms_map_side(documents, vocabulary)
    else:
        matched_terms = vocabulary.join(
            documents.selectExpr(key, "inline(terms)"), "inner"
        )
        norms = matched_terms.groupBy(key).agg(
            expr("sqrt(sum(pow(occurrences * idf, 2))) AS _length")
        )
        with_norms = shuffle_join(documents, norms, key)
    doc_terms = with_norms.selectExpr("* EXCEPT (terms)", "inline(terms)")
    return doc_terms.selectExpr(
        "* EXCEPT (occurrences, _length)",
        "try_divide(occurrences, _length) AS scaled_count",
    )


def tfidf(documents: DataFrame, vocabulary: Lookup, key: str = "row_id") -> DataFrame:
    """Return one row per document and in-vocabulary term, with its L2-normalized TF-IDF ``weight``."""
    doc_terms = vocabulary.join(
        normalized_term_counts(documents, vocabulary, key), "inner"
    )
    return doc_terms.selectExpr(
        "* EXCEPT (scaled_count, idf)", "scaled_count * idf AS weight"
    )


def vocabulary_coverage(
    frequencies: DataFrame,
    documents: DataFrame,
    min_doc_freqs: Sequence[int],
    key: str = "row_id",
) -> DataFrame:
    """Report vocabulary size and coverage of the documents for each minimum ``doc_freq``."""
    vocabulary = Lookup.of(frequencies.select("term", "doc_freq"), "term")
    vocab_sizes = vocabulary.table.selectExpr(
        *(f"count_if(doc_freq >= {min_freq})" for min_freq in min_doc_freqs)
    ).first()
    doc_terms = vocabulary.join(documents.selectExpr(key, "inline_outer(terms)"))
    per_document = doc_terms.groupBy(key).agg(
        expr("sum(occurrences) AS n_tokens"),
        *(
            expr(
                f"sum(if(doc_freq >= {min_freq}, occurrences, 0)) AS covered_{min_freq}"
            )
            for min_freq in min_doc_freqs
        ),
    )
    coverage_structs = ", ".join(
        f"""struct({min_freq} AS min_doc_freq, {n_terms}L AS n_terms, coalesce(sum(n_tokens), 0) AS n_tokens,
                   coalesce(sum(covered_{min_freq}), 0) AS n_covered, count_if(covered_{min_freq} = 0) AS n_empty_reviews)"""
        for min_freq, n_terms in zip(min_doc_freqs, vocab_sizes)
    )
    return per_document.selectExpr(f"array({coverage_structs}) AS coverage").selectExpr(
        "inline(coverage)"
    )


def frequent_terms(
    documents: DataFrame, min_share: float = 0.01, error: float = 0.0015
) -> DataFrame:
    """Find the terms that occur in approximately ``min_share`` or more of the documents, in one pass.

    Each batch prunes terms that occur in less than a fraction ``error`` of its documents, so the long
    tail is never shuffled. ``est_doc_freq`` undercounts by less than that fraction of all documents,
    and no term that reaches ``min_share`` is missed.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(batch["terms"].flatten().field("term"))
            pruned_counts = counts.filter(
                pc.greater_equal(counts.field("counts"), error * batch.num_rows)
            )
            yield pa.record_batch(pruned_counts.flatten(), ["term", "n"])
            # Emit the document count in a sentinel row with a null term.
            yield pa.record_batch(
                {"term": pa.nulls(1, pa.string()), "n": [batch.num_rows]}
            )

    partial_counts = documents.select("terms").mapInArrow(
        count_terms, "term string, n long"
    )
    estimates = partial_counts.groupBy("term").agg(expr("sum(n) AS est_doc_freq"))
    estimates, metrics = materialize_with_metrics(
        estimates, n_documents="coalesce(max(est_doc_freq), 0)"
    )
    return estimates.filter(
        f"term IS NOT NULL AND est_doc_freq >= {(min_share - error) * metrics['n_documents']}"
    )
