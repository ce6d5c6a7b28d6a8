"""Queries that run the corpus operators on a folder of Parquet tables with the project's standard settings."""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from playtally.llm.corpus import WHITESPACE_PATTERN
from playtally.llm.embeddings import link_embeddings
from playtally.llm.html_text import extract_visible_text
from playtally.llm.jaccard import jaccard_join
from playtally.llm.labels import in_fold
from playtally.llm.mixing import Mixture, mix_sources
from playtally.llm.packing import SequenceLimits, document_examples, pack_examples
from playtally.llm.quality import QualityClassifier, train_quality_classifier
from playtally.llm.substrings import remove_repeated_passages
from playtally.llm.token_store import read_token_store, write_token_store
from playtally.llm.tokens import tokenizer_file
from playtally.llm.toxicity import learn_lexicon
from playtally.llm.words import list_values
from playtally.operators.ranking import add_row_numbers
from playtally.scratch import scratch_folder
from playtally.sources.tables import read_table

END_ID = 2
SEQUENCE_LIMITS = SequenceLimits(tokens=4096, segments=128, loss_tokens=4096)
MIN_QUALITY, MIN_TOXICITY = 0.7, 0.5
# Each pair is (number of folds, index of the held-out fold).
QUALITY_FOLD, TOXICITY_FOLD = (4, 2), (5, 0)


def _with_predictions(
    docs: DataFrame, score: Column, threshold: float, fold: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*fold).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _read_training_tables(
    spark: SparkSession, folder: str, fold: tuple[int, int]
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "documents"), read_table(
        spark, folder, "labels"
    ).filter(~in_fold(*fold))


def build_quality_classifier(spark: SparkSession, folder: str) -> QualityClassifier:
    """Train a quality classifier on the folder's labelled documents, excluding the held-out fold."""
    return train_quality_classifier(*_read_training_tables(spark, folder, QUALITY_FOLD))


def build_cyclic_mixture(docs: DataFrame) -> Mixture:
    """Build a corpus-sized mixture, cycling weights 1, 2, 3 over the sources sorted by name (nulls last)."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place", start=0
    )
    return mix_sources(
        docs,
        sources.selectExpr("source", "place % 3 + 1 AS weight"),
        share=1.0,
        max_epochs=3,
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents into training sequences, returning each piece with a checksum."""
    pieces = pack_examples(
        document_examples(docs), tokenizer_file(), END_ID, SEQUENCE_LIMITS
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, with a lexicon learned from four fifths of the labels."""
    lexicon = learn_lexicon(*_read_training_tables(spark, sf_dir, TOXICITY_FOLD))
    return _with_predictions(
        read_table(spark, sf_dir, "documents", spread=True),
        lexicon.score(),
        MIN_TOXICITY,
        TOXICITY_FOLD,
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_join(read_table(spark, sf_dir, "documents"), width=3, threshold=0.9)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return each piece's position."""
    return pack_documents(read_table(spark, sf_dir, "documents")).drop("token_ids")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the visible text of every web page, preserving its layout."""
    pages = read_table(spark, sf_dir, "pages", spread=True)
    texts = pages.select("page_id", "url", extract_visible_text().alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95 and flag one per cluster to keep."""
    return link_embeddings(read_table(spark, sf_dir, "embeddings"), threshold=0.95)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when sources are mixed with cyclic weights."""
    return build_cyclic_mixture(read_table(spark, sf_dir, "documents")).amounts()


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all token ids to ORC files, then read back each document's offset and checksum."""

    @arrow_udf("long")
    def ids_crc32(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, bounds in map(list_values, batches):
            ids = ids.astype("<i4", copy=False)
            yield pa.array(
                [zlib.crc32(ids[start:end]) for start, end in zip(bounds, bounds[1:])],
                pa.int64(),
            )

    store_path = scratch_folder(spark, "tokens")
    write_token_store(
        read_table(spark, sf_dir, "documents"), store_path, tokenizer_file(), END_ID
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 35-word passage that occurs more than once and return a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), width=35
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), f"{WHITESPACE_PATTERN}+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, with a classifier trained on three quarters of the labels."""
    score = build_quality_classifier(spark, sf_dir).score()
    return _with_predictions(
        read_table(spark, sf_dir, "documents", spread=True),
        score,
        MIN_QUALITY,
        QUALITY_FOLD,
    )
