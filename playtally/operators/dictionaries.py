"""Dense indexes for user and product ids, stored as DataFrames so they need not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from playtally.operators.joins import Lookup, shuffle_join
from playtally.operators.ranking import add_row_numbers
from playtally.scratch import materialize_with_metrics


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(expr("count(*) AS n_rows"))
    )


def _index_by_frequency(
    frequencies: DataFrame, id_col: str, index_col: str, start: int
) -> DataFrame:
    return add_row_numbers(frequencies, [desc("n_rows"), id_col], index_col, start)


def index_ids(train_df: DataFrame, id_col: str, index_col: str) -> DataFrame:
    """Return each non-null id with ``n_rows`` and a 0-based index, by descending frequency, then code point order."""
    return _index_by_frequency(
        _count_values(train_df, id_col), id_col, index_col, start=0
    )


def encode_ids(df: DataFrame, dictionary: Lookup, index_col: str) -> DataFrame:
    """Add the index of each row's id. Null and unseen ids map to a reserved index equal to the dictionary size."""
    return dictionary.join(df).withColumn(
        index_col, coalesce(index_col, lit(dictionary.n_rows))
    )


def extend_dictionary(
    dictionary: DataFrame, df: DataFrame, id_col: str, index_col: str
) -> DataFrame:
    """Append new ids from ``df`` after the dictionary's highest index, leaving existing indexes unchanged.

    ``n_rows`` is each id's row count in ``df``, and ``is_new`` flags the added entries.
    """
    merged_df = shuffle_join(
        dictionary.select(id_col, index_col), _count_values(df, id_col), id_col, "full"
    )
    merged_df, metrics = materialize_with_metrics(
        merged_df.fillna(0, "n_rows").withColumn("is_new", col(index_col).isNull()),
        next_index=f"coalesce(max({index_col}) + 1, 0)",
    )
    new_entries = _index_by_frequency(
        merged_df.filter("is_new"), id_col, index_col, metrics["next_index"]
    )
    return merged_df.filter("NOT is_new").unionByName(new_entries)
