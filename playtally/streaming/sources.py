"""Parquet streaming sources, table replay and stream deduplication."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.schema import FEED_SCHEMA
from playtally.scratch import scratch_folder

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int,
    schema: StructType = FEED_SCHEMA,
) -> DataFrame:
    """Read a folder of Parquet files as a stream, picking up new files as they arrive."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def compute_files_per_batch(
    spark: SparkSession, folder: str, n_batches: int = REPLAY_BATCHES
) -> int:
    """Return the files per micro-batch needed to process the folder's current files within ``n_batches`` batches."""
    n_files = len(spark.read.text(folder, recursiveFileLookup=True).inputFiles())
    return max(math.ceil(n_files / n_batches), 1)


def replay_as_stream(
    df: DataFrame, schema: StructType, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a static DataFrame as a stream of micro-batches in arbitrary order, e.g. for a backfill."""
    spark = df.sparkSession
    folder = scratch_folder(spark, "replay")
    n_partitions = max(df.rdd.getNumPartitions(), 1)
    df.to(schema).repartition(n_partitions * n_batches).write.parquet(folder)
    return read_parquet_stream(spark, folder, n_partitions, schema)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, regardless of how late duplicates arrive.

    This rules out a watermark, so the state store retains every key, distributed across executors. Spark
    shuffles all rows for a key to one task, so each Arrow batch is deduplicated map-side first.
    """
    keys = list(keys)

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            yield batch.take(
                indexed_keys.group_by(keys)
                .aggregate([("row", "min")])["row_min"]
                .to_numpy()
            )

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        keys
    )


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    return deduplicate_stream(feed, ["delivery_id"])
