"""Select labelled documents for training a scorer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from playtally.llm.corpus import sanitize_text
from playtally.scratch import materialize
from playtally.session import task_slots


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` full documents by id hash and return (doc_id, label, text).

    Labels other than 0 and 1 are ignored. Examples are deduplicated by id, keeping the highest label.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_column).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = examples.groupBy("doc_id", "label").agg(
        F.max(sanitize_text("text")).alias("text")
    )
    return materialize(examples.repartition(task_slots(docs.sparkSession), "doc_id"))
