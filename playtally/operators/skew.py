"""Skew detection: find the keys that account for a large share of the rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from playtally.scratch import materialize_with_metrics
from playtally.session import rows_per_task, task_slots

# Limits the broadcast list of frequent keys to a few megabytes. Keys beyond the limit get no special
# handling, and each accounts for less than 1 / MAX_FREQUENT_KEYS of the rows.
MAX_FREQUENT_KEYS = 200_000
# Skew handling costs more than it saves for keys with fewer rows than this.
MIN_FREQUENT_ROWS = 10_000


@dataclass(frozen=True)
class FrequentKeys:
    """Hashes and row counts of the most frequent keys, including null, and their ``share`` of all rows.

    ``keys`` maps each key column to the data type used for hashing. Keys with more than ``piece_rows``
    rows are *hot*: they exceed the per-task row limit or an even share per task slot.
    """

    counts: DataFrame
    keys: Mapping[str, str]
    share: float
    piece_rows: int
    any_hot: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], weight: str = "1"
    ) -> "FrequentKeys":
        """Count rows per key. For pre-aggregated input, pass its count column as ``weight``."""
        spark = rows.sparkSession
        observation = Observation()
        min_rows = min(MIN_FREQUENT_ROWS, rows_per_task(spark))
        counts, metrics = materialize_with_metrics(
            rows.groupBy(xxhash64(*keys).alias("_key_hash"))
            .agg(expr(f"sum({weight}) AS _key_rows"))
            .observe(observation, expr("sum(_key_rows) AS n_rows"))
            .filter(f"_key_rows > {min_rows}")
            .orderBy(desc("_key_rows"), "_key_hash")
            .limit(MAX_FREQUENT_KEYS),
            largest="max(_key_rows)",
            covered="sum(_key_rows)",
        )
        key_types = dict(rows.select(*keys).dtypes)
        if metrics["largest"] is None:
            return cls(counts, key_types, share=0.0, piece_rows=min_rows, any_hot=False)
        n_rows = observation.get["n_rows"]
        skew_threshold = min(
            max(n_rows // task_slots(spark), min_rows), rows_per_task(spark)
        )
        return cls(
            counts,
            key_types,
            metrics["covered"] / n_rows,
            skew_threshold,
            metrics["largest"] > skew_threshold,
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        dtypes = dict(df.dtypes)
        keys = [
            key if dtypes[key] == key_type else col(key).try_cast(key_type)
            for key, key_type in self.keys.items()
        ]
        hashed_df = df.withColumn("_key_hash", xxhash64(*keys))
        return hashed_df.join(broadcast(self.counts), "_key_hash", how).drop(
            "_key_hash"
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a frequent key and all other rows."""
        return self._joined(df, "semi"), self._joined(df, "anti")

    def with_pieces(
        self, df: DataFrame, output_col: str, max_pieces: int, splits_per_task: int = 1
    ) -> DataFrame:
        """Add the number of splits for each row's key.

        Hot keys get ``splits_per_task`` splits per ``piece_rows`` rows, up to ``max_pieces``. Other keys get 1.
        """
        if not self.any_hot:
            return df.withColumn(output_col, lit(1))
        n_splits_sql = f"int(least(ceil({splits_per_task} * _key_rows / {self.piece_rows}), {max_pieces}))"
        return self._joined(df, "left").selectExpr(
            "* EXCEPT (_key_rows)",
            f"if(_key_rows > {self.piece_rows}, {n_splits_sql}, 1) AS {output_col}",
        )
