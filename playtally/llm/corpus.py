"""Column expressions and statistics shared by the corpus operators."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    regexp_extract_all,
    struct,
    xxhash64,
)

from playtally.functions.strings import quote_identifier
from playtally.session import task_slots

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def extract_words(column: Column | str) -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(coalesce(column, lit("")), lit(WORD_PATTERN), 0)


def total_text_bytes(df: DataFrame, text_col: Column | str = "text") -> int:
    return df.select(F.sum(octet_length(text_col))).first()[0] or 0


def task_count(
    spark: SparkSession, n_bytes: int, min_bytes: int, max_bytes: int
) -> int:
    """Return the number of tasks needed to process at most ``max_bytes`` per task.

    The count is raised to fill the available task slots as long as each task still gets ``min_bytes``.
    """
    return max(
        1, math.ceil(n_bytes / max_bytes), min(task_slots(spark), n_bytes // min_bytes)
    )


def has_duplicates(df: DataFrame, key: str) -> bool:
    """Return whether the key column has duplicates, including repeated nulls. Only that column is read."""
    return not df.groupBy(col(key).alias("key")).count().filter("count > 1").isEmpty()


def deduplicate_by_id(df: DataFrame, key: str, content_col: str) -> DataFrame:
    """Drop rows with a null key and keep the row with the smallest ``content_col`` hash for each key."""
    non_null_df = df.filter(col(key).isNotNull())
    if not has_duplicates(non_null_df, key):
        return non_null_df
    min_hash_row = min_by(
        struct(*map(quote_identifier, df.columns)), xxhash64(content_col)
    )
    return (
        non_null_df.groupBy(col(key).alias("key"))
        .agg(min_hash_row.alias("row"))
        .select("row.*")
    )
