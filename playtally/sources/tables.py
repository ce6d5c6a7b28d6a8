"""Read Parquet tables stored under a common directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.session import task_slots

# Stop words are shipped with every task; a longer list is probably a mistake.
MAX_STOP_WORDS = 100_000


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the table ``<folder>/<name>.parquet``.

    Set ``spread`` before expensive per-row work: a table with fewer partitions than the cluster has
    task slots is then repartitioned to use them all. Tables with enough partitions are not shuffled.
    """
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    if spread and df.rdd.getNumPartitions() < task_slots(spark):
        return df.repartition(task_slots(spark))
    return df


def collect_stop_words(
    stop_words_df: DataFrame, max_words: int = MAX_STOP_WORDS
) -> tuple[str, ...]:
    """Collect the non-empty stop words from a single-column DataFrame into a sorted tuple."""
    rows = stop_words_df.take(max_words + 1)
    if len(rows) > max_words:
        raise ValueError(f"more than {max_words} stop words")
    return tuple(sorted(word for (word,) in rows if word))
