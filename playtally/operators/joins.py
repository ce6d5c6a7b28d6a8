"""Join strategies for large tables and skewed keys."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from playtally.functions.strings import quote_identifier
from playtally.operators.skew import FrequentKeys
from playtally.scratch import materialize_with_metrics
from playtally.session import broadcast_bytes, num_shuffle_partitions

# Minimum fraction of rows that must avoid the shuffle to justify a second scan.
MIN_SAVINGS_FRACTION = 0.25
# Salt buckets are hashed to arbitrary tasks, so they are sized this many times smaller than a task's input.
SALT_GRANULARITY = 8


def _size_sql(value: str, data_type: DataType) -> str:
    """Build the SQL that estimates a value's size in bytes within a Spark row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, AtomicType):
        return "8"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8 * coalesce(array_size({value}), 0)"
    return f"24 + 2 * coalesce(octet_length(to_json({value})), 0)"


def _table_size_sql(schema: StructType) -> str:
    row_size = " + ".join(
        [
            "16L",
            *(
                _size_sql(quote_identifier(field.name), field.dataType)
                for field in schema
            ),
        ]
    )
    return f"coalesce(sum({row_size}), 0)"


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, for inputs without key skew.

    Without the hint Spark would broadcast based on estimated size, and it can severely underestimate
    the size of a checkpoint.
    """
    return left.join(right.hint("merge"), on, how)


def cogroup_blocks(
    left: DataFrame, right: DataFrame, n_tasks: int, *keys: str
) -> PandasCogroupedOps:
    """Cogroup on ``keys``. The first key is a block id, used to assign blocks to partitions round-robin.

    Hash partitioning a few ids would leave some tasks idle. ``toDF`` lets both sides derive from the same DataFrame.
    """
    left, right = (
        df.toDF(*df.columns).repartitionById(n_tasks, keys[0]).groupBy(*keys)
        for df in (left, right)
    )
    return left.cogroup(right)


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with one row per key, and its size statistics.

    Vocabularies, id dictionaries and factor tables all grow with the data, so a join uses the
    first of these strategies that the statistics allow:

    1. Broadcast join: broadcast the whole table.
    2. Hybrid join: broadcast only the entries for the most frequent keys, and shuffle the remaining rows.
       A few common words make up most of any text, so most rows avoid the shuffle.
    3. Shuffle join: shuffle all rows, salting hot keys across tasks and replicating their lookup entries.
    """

    table: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    n_bytes: int
    totals: Mapping[str, float]
    frequent: FrequentKeys | None = None

    @classmethod
    def of(cls, table: DataFrame, *keys: str, **totals: str) -> "Lookup":
        """Materialise the table and measure its size. ``totals`` are extra SQL aggregates to compute alongside."""
        size_sql = _table_size_sql(table.schema)
        table, metrics = materialize_with_metrics(
            table, n_rows="count(*)", n_bytes=size_sql, **totals
        )
        return cls(table, keys, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics)

    def with_table(self, table: DataFrame) -> "Lookup":
        """Return a lookup for ``table`` that reuses these statistics. It must have the same keys and no wider rows."""
        return replace(self, table=table)

    def expecting(self, count_col: str) -> "Lookup":
        """Return a lookup that takes expected key frequencies from ``count_col``, so joins need not count them."""
        return (
            self
            if self.is_small
            else replace(
                self, frequent=FrequentKeys.of(self.table, self.keys, count_col)
            )
        )

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= broadcast_bytes(self.table.sparkSession)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Return the equivalent of ``df.join(table, keys, how)`` for an inner, left, semi or anti join."""
        return self.joiner(df, how)(self.table)

    def joiner(
        self, df: DataFrame, how: str = "left"
    ) -> Callable[[DataFrame], DataFrame]:
        """Choose the join strategy once, for loops that join ``df`` to updated versions of this table."""
        keys = list(self.keys)
        if self.is_small:
            return lambda table: df.join(broadcast(table), keys, how)

        frequent_keys = self.frequent or FrequentKeys.of(df, keys)
        if frequent_keys.share >= MIN_SAVINGS_FRACTION and _fits_broadcast(
            frequent_keys.split(self.table)[0]
        ):
            return lambda table: _hybrid_skew_join(df, table, frequent_keys, how)
        if frequent_keys.any_hot:
            return lambda table: _salted_join(df, table, frequent_keys, how)
        return lambda table: shuffle_join(df, table, keys, how)


def _fits_broadcast(table: DataFrame) -> bool:
    return table.selectExpr(_table_size_sql(table.schema)).first()[
        0
    ] <= broadcast_bytes(table.sparkSession)


def _hybrid_skew_join(
    df: DataFrame, table: DataFrame, frequent_keys: FrequentKeys, how: str
) -> DataFrame:
    keys = list(frequent_keys.keys)
    frequent_df, infrequent_df = frequent_keys.split(df)
    frequent_entries, _ = frequent_keys.split(table)
    broadcast_joined_df = frequent_df.join(broadcast(frequent_entries), keys, how)
    return broadcast_joined_df.union(shuffle_join(infrequent_df, table, keys, how))


def _salted_join(
    df: DataFrame, table: DataFrame, frequent_keys: FrequentKeys, how: str
) -> DataFrame:
    def with_n_salts(side: DataFrame) -> DataFrame:
        return frequent_keys.with_pieces(
            side,
            "_salt",
            SALT_GRANULARITY * num_shuffle_partitions(side.sparkSession),
            SALT_GRANULARITY,
        )

    # Including the partition id spreads duplicate rows across salts and is deterministic on task retry.
    scalar_cols = ", ".join(
        quote_identifier(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    )
    salt = expr(f"pmod(hash(spark_partition_id(), struct({scalar_cols})), _salt)")
    all_salts = expr("explode(sequence(0, _salt - 1))")
    salted_df = with_n_salts(df).withColumn("_salt", salt)
    replicated_df = with_n_salts(table).withColumn("_salt", all_salts)
    return shuffle_join(
        salted_df, replicated_df, [*frequent_keys.keys, "_salt"], how
    ).drop("_salt")
