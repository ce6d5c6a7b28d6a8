"""Pack training examples into sequences using vector bin packing.

An example consumes capacity in three dimensions: tokens, segments (one each) and loss tokens. The
dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011) greedily adds
the example whose demand vector best aligns with the sequence's remaining capacity.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    floor,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from playtally.llm.corpus import task_count, sanitize_text
from playtally.llm.tokens import (
    ENCODE_BYTES,
    MAX_TASK_BYTES,
    MIN_TASK_BYTES,
    Encoder,
    read_tokenizer,
    append_end_id,
)
from playtally.llm.words import (
    binary_array,
    lengths_to_bounds,
    byte_lengths,
    chunk_slices,
    list_values,
    segment_sums,
)

_PIECE_SCHEMA = "doc_id long, start long, length long, n_loss_tokens long, doc_tokens long, token_ids binary, loss_mask binary"
# Sequences filled below this fraction of every limit are repacked with the next pool.
MIN_FILL_RATIO = 0.99
MAX_REPACKED_SEQUENCES = 64


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def document_examples(docs: DataFrame) -> DataFrame:
    """Convert each row to a single-part example in which every token contributes to the loss."""
    return docs.select(
        "doc_id",
        array(sanitize_text("text")).alias("parts"),
        array(lit(True)).alias("bears_loss"),
    )


def conversation_examples(
    turns: DataFrame, loss_roles: Sequence[str] = ("assistant",), max_turns: int = 256
) -> DataFrame:
    """Group (conv_id, turn, role, text) rows into conversation examples, using ``conv_id`` as ``doc_id``.

    Only turns from ``loss_roles`` contribute to the loss. Long conversations yield one example per ``max_turns``
    turn numbers. Turns are deduplicated, and a null turn or conv_id is treated as a regular key value.
    """
    message = struct(
        sanitize_text("text").alias("text"),
        col("role").isin(*loss_roles).eqNullSafe(True).alias("bears_loss"),
    )
    distinct_turns = turns.groupBy("conv_id", "turn").agg(F.max(message).alias("said"))
    sorted_turns = sort_array(collect_list(struct("turn", "said.*"))).alias("turns")
    grouped = distinct_turns.groupBy("conv_id", floor(col("turn") / max_turns)).agg(
        sorted_turns
    )
    return grouped.selectExpr(
        "conv_id AS doc_id", "turns.text AS parts", "turns.bears_loss AS bears_loss"
    )


def bin_pack_pieces(demands: np.ndarray, limits: SequenceLimits) -> list[list[int]]:
    """Bin-pack pieces given as rows of (tokens, segments, loss tokens). Each must fit in an empty sequence."""
    capacity = np.array(astuple(limits))
    demands_by_dim = np.ascontiguousarray(demands.T)
    scaled_demands = demands / capacity.astype(float) ** 2
    unassigned = np.ones(len(demands), bool)
    sequences = []
    while unassigned.any():
        remaining = capacity.copy()
        fits = unassigned.copy()
        members = []
        while fits.any():
            best = int(np.where(fits, scaled_demands @ remaining, -1).argmax())
            members.append(best)
            remaining -= demands[best]
            unassigned[best] = fits[best] = False
            fits &= (demands_by_dim <= remaining[:, None]).all(axis=0)
        sequences.append(members)
    return sequences


def _find_split_offsets(
    bounds: np.ndarray, loss_mask: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Return piece boundaries: the example boundaries plus a split wherever a limit is reached."""
    extra_offsets = []
    for example_idx in np.flatnonzero(
        np.diff(bounds) > min(limits.tokens, limits.loss_tokens)
    ):
        start, end = bounds[example_idx : example_idx + 2]
        while start < end:
            cumulative_loss_tokens = np.cumsum(
                loss_mask[start : min(end, start + limits.tokens)]
            )
            start += np.searchsorted(
                cumulative_loss_tokens, limits.loss_tokens, side="right"
            )
            extra_offsets.append(start)
    return np.union1d(bounds, np.array(extra_offsets, np.int64))


def _encode_and_split(
    examples: pa.RecordBatch, encoder: Encoder, end_id: int, limits: SequenceLimits
) -> pa.RecordBatch:
    ids, part_bounds = append_end_id(
        *encoder.encode(examples["parts"].flatten()), end_id
    )
    loss_flags, first_part_indices = list_values(examples["bears_loss"])
    loss_mask = np.repeat(loss_flags.astype(np.uint8), np.diff(part_bounds))
    bounds = part_bounds[first_part_indices]
    split_offsets = _find_split_offsets(bounds, loss_mask, limits)
    example_indices = np.searchsorted(bounds, split_offsets[:-1], side="right") - 1
    return pa.record_batch(
        {
            "doc_id": examples["doc_id"].take(example_indices),
            "start": split_offsets[:-1] - bounds[example_indices],
            "length": np.diff(split_offsets),
            "n_loss_tokens": segment_sums(loss_mask, split_offsets, np.int64),
            "doc_tokens": np.diff(bounds)[example_indices],
            "token_ids": binary_array(ids.astype("<u4"), split_offsets),
            "loss_mask": binary_array(loss_mask, split_offsets),
        }
    )


def _assign_positions(
    pool: pa.RecordBatch, sequences: list[list[int]], first_sequence_id: int
) -> pa.RecordBatch:
    """Return the pieces in sequence order, with ``sequence_id`` and ``offset`` columns added."""
    pieces = pool.take(
        np.array([piece for members in sequences for piece in members], np.int64)
    )
    piece_counts = np.array([len(members) for members in sequences], np.int64)
    token_bounds = lengths_to_bounds(pieces["length"].to_numpy())
    sequence_ids = np.repeat(
        first_sequence_id + np.arange(len(sequences)), piece_counts
    )
    offsets = token_bounds[:-1] - np.repeat(
        token_bounds[lengths_to_bounds(piece_counts)[:-1]], piece_counts
    )
    return pieces.append_column("sequence_id", pa.array(sequence_ids)).append_column(
        "offset", pa.array(offsets)
    )


def _pack_pools(
    pools: Iterator[pa.RecordBatch], limits: SequenceLimits
) -> Iterator[pa.RecordBatch]:
    """Pack each pool of pieces in turn, carrying the least-filled sequences over to the next pool."""
    n_emitted, carryover = 0, None
    for pool in pools:
        if carryover is not None:
            pool = pa.concat_batches([carryover.select(pool.column_names), pool])
        demands = np.column_stack(
            [pool["length"], np.ones(len(pool), np.int64), pool["n_loss_tokens"]]
        )
        sequences = bin_pack_pieces(demands, limits)
        fill_ratios = np.array(
            [
                (demands[members].sum(axis=0) / astuple(limits)).max()
                for members in sequences
            ]
        )
        sequences = [sequences[i] for i in np.argsort(fill_ratios, kind="stable")]
        n_carryover = min(
            int((fill_ratios < MIN_FILL_RATIO).sum()), MAX_REPACKED_SEQUENCES
        )
        yield _assign_positions(pool, sequences[n_carryover:], n_emitted)
        n_emitted += len(sequences) - n_carryover
        carryover = _assign_positions(pool, sequences[:n_carryover], n_emitted)
    if carryover is not None:
        yield carryover


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize (doc_id, parts, bears_loss) examples and pack them into sequences within ``limits``.

    ``end_id`` is appended to every part, so a null or empty text encodes to just that id. An example is split
    only if it exceeds a limit by itself. Every row is a separate example, even with a null or duplicate id.

    Returns one row per piece: ``start`` is its token offset in the example, and ``sequence_id`` and
    ``offset`` give its packed position. ``token_ids`` holds little-endian unsigned 32-bit ids and ``loss_mask``
    one byte per id. The pieces of a sequence are contiguous. Each task packs its own examples to avoid
    a shuffle, and sorts them by hash so that a retried task produces the same sequences.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        pools = (
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(_example_bytes(batch), ENCODE_BYTES)
        )
        return _pack_pools(
            (_encode_and_split(pool, encoder, end_id, limits) for pool in pools), limits
        )

    examples = examples.select(col("doc_id").cast("long"), "parts", "bears_loss")
    n_bytes = (
        examples.selectExpr(
            "sum(aggregate(parts, 0L, (n, part) -> n + octet_length(part)))"
        ).first()[0]
        or 0
    )
    n_tasks = task_count(examples.sparkSession, n_bytes, MIN_TASK_BYTES, MAX_TASK_BYTES)
    sorted_examples = examples.coalesce(n_tasks).sortWithinPartitions(
        xxhash64(*examples.columns)
    )
    pieces = sorted_examples.mapInArrow(
        pack_partition, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )
    return pieces.withColumn(
        "sequence_id", expr("shiftleft(bigint(spark_partition_id()), 32) + sequence_id")
    )


def _example_bytes(examples: pa.RecordBatch) -> np.ndarray:
    n_parts = pc.list_value_length(examples["parts"]).fill_null(0).to_numpy()
    return segment_sums(
        byte_lengths(examples["parts"].flatten()), lengths_to_bounds(n_parts), np.int64
    )
