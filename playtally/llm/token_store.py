"""Read and write token ids as ORC files.

``ids/`` holds one file per shard, sorted by ``doc_id`` both across and within files. ORC stores
the ids with integer run-length encoding. Each stripe can be read by a separate task and has a row
index and a Bloom filter on ``doc_id``, so lookups can skip unrelated data.
``shards/`` holds each shard's global token offset; it is written last and marks the store complete.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from playtally.llm.corpus import task_count, total_text_bytes, sanitize_text
from playtally.llm.tokens import (
    ENCODE_BYTES,
    MAX_TASK_BYTES,
    MIN_TASK_BYTES,
    Encoder,
    read_tokenizer,
    append_end_id,
)
from playtally.llm.words import byte_lengths, chunk_slices, list_array
from playtally.operators.joins import Lookup

_DOCUMENT_SCHEMA = "doc_id long, shard_start long, n_tokens long, ids array<int>"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = MAX_TASK_BYTES,
    stripe_bytes: int = 16 * 2**20,
    index_stride: int = 1_000,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the ids to a new store at ``path``.

    Each shard covers about ``shard_bytes`` of text. A null or empty text is stored as just ``end_id``.
    Rows with a null ``doc_id`` sort first; rows that share a ``doc_id`` are all stored, in a
    deterministic order.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token_offset = Encoder(tokenizer_json), 0
        for batch in batches:
            for chunk in chunk_slices(byte_lengths(batch["text"]), ENCODE_BYTES):
                ids, bounds = append_end_id(
                    *encoder.encode(batch["text"][chunk]), end_id
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "shard_start": token_offset + bounds[:-1],
                        "n_tokens": bounds[1:] - bounds[:-1],
                        "ids": list_array(ids, bounds),
                    }
                )
                token_offset += len(ids)

    texts = docs.select(col("doc_id").cast("long"), "text")
    n_shards = task_count(spark, total_text_bytes(texts), MIN_TASK_BYTES, shard_bytes)
    # Including the source partition id lets range partitioning split a long run of identical rows.
    ordered = texts.withColumns(
        {"tie": xxhash64("text"), "origin": spark_partition_id()}
    )
    ordered = ordered.repartitionByRange(
        n_shards, "doc_id", "tie", "origin"
    ).sortWithinPartitions("doc_id", "tie")
    encoded = ordered.select("doc_id", sanitize_text("text").alias("text")).mapInArrow(
        encode_batches, _DOCUMENT_SCHEMA
    )
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }
    encoded.withColumn("shard", spark_partition_id()).write.options(**orc_options).orc(
        f"{path}/ids", compression="zstd"
    )

    shard_sizes = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    shard_sizes.withColumn("tokens_before", running_total - col("n_tokens")).write.orc(
        f"{path}/shards"
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_DOCUMENT_SCHEMA}, shard int").orc(f"{path}/ids")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store as (doc_id, start, n_tokens, ids), where ``start`` is the document's global token offset.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    shards = spark.read.schema("shard int, tokens_before long").orc(f"{path}/shards")
    documents = Lookup.of(shards, "shard").join(_read_documents(spark, path))
    return documents.selectExpr(
        "doc_id", "tokens_before + shard_start AS start", "n_tokens", "ids"
    )
