"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and, except for the last, returns documents with the same
columns as its input. ``sf_dir`` is the directory containing the ``documents`` and ``labels`` Parquet tables.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from playtally.functions.strings import quote_identifier
from playtally.llm.jaccard import drop_near_duplicates
from playtally.llm.queries import (
    MIN_QUALITY,
    pack_documents,
    build_quality_classifier,
    build_cyclic_mixture,
)
from playtally.llm.substrings import remove_repeated_passages
from playtally.scratch import scratch_folder
from playtally.sources.tables import read_table


def _wrap_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``text`` and the given columns, nesting the original row in a struct to avoid column name collisions."""
    row = struct(*map(quote_identifier, docs.columns)).withField("text", lit(""))
    return docs.select("text", *columns, row.alias("row"))


def _unwrap_rows(docs: DataFrame) -> DataFrame:
    """Restore the rows nested by :func:`_wrap_rows`, updating ``text`` and ``n_chars``."""
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return docs.select(row.alias("row")).select("row.*")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, including rows with no words."""
    return docs.filter(build_quality_classifier(spark, sf_dir).score() >= MIN_QUALITY)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate cluster.

    Documents match at Jaccard similarity >= 0.8 on five-word shingles. Rows with no id or no words are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 35-word passage and drop rows that lose all their words as a result."""
    deduplicated_df = remove_repeated_passages(_wrap_rows(docs, "doc_id"), width=35)
    return _unwrap_rows(deduplicated_df.filter("n_removed = 0 OR n_removed < n_words"))


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per mixture epoch that includes it, keeping its id. Rows with no words are dropped."""
    return _unwrap_rows(
        build_cyclic_mixture(_wrap_rows(docs, "doc_id", "source")).documents()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the packed sequence segments with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mixing", resample_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
