"""Exact substring deduplication: remove passages that occur more than once in a corpus.

Documents are partitioned into blocks and the window hash space into shards, so the corpus and the
count-min sketch can grow without increasing the size of any task or broadcast:

1. Each block builds a sparse sketch of its windows and sends each shard its slice.
2. Each shard merges its slices and tells the blocks which windows are duplicate candidates.
3. Blocks send 128-bit hashes of the candidates only, which the shards count exactly.
4. Each block removes the words covered by duplicate windows.

Windows are deduplicated within each block and responses are bitmaps, so neither positions nor the
individual occurrences of a frequent passage are ever shuffled.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from playtally.functions.strings import quote_identifier
from playtally.llm.corpus import has_duplicates, task_count, total_text_bytes
from playtally.llm.routes import choose_route
from playtally.llm.words import (
    Words,
    binary_array,
    lengths_to_bounds,
    byte_lengths,
    list_array,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from playtally.operators.joins import cogroup_blocks
from playtally.session import num_shuffle_partitions

# These settings give a false positive rate of about 1% for windows that occur only once.
SKETCH_DEPTH, COUNTERS_PER_ENTRY = 3, 4

_MESSAGE_SCHEMA = "block int, shard int"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _joined(messages: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(messages[column].to_numpy()), dtype)


def _pack_flag_bitmaps(messages: pa.Table, flags: np.ndarray) -> pa.Array:
    """Pack a flat array of per-entry flags into one bitmap per message."""
    sizes = byte_lengths(messages["counts"])
    bounds = lengths_to_bounds((sizes + 7) // 8)
    padded = np.zeros(8 * bounds[-1], bool)
    padded[concat_ranges(8 * bounds[:-1], sizes)] = flags
    return binary_array(np.packbits(padded), bounds)


def _factorize_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct pair, in ascending pair order, and the inverse indices."""
    order = np.argsort(first)
    if ((np.diff(first[order]) == 0) & (np.diff(second[order]) != 0)).any():
        order = np.lexsort((second, first))
    is_new = np.ones(len(order), bool)
    is_new[1:] = (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_new) - 1
    return order[is_new], inverse


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, 2).astype(np.uint8)


def _merge_sketches(slices: pa.Table) -> pa.Table:
    """Merge a shard's slices one sketch row at a time and flag entries with a count-min estimate of at least 2."""
    keys = _joined(slices, "keys", np.uint32)
    counts = _joined(slices, "counts", np.uint8).astype(np.uint32)
    n_bits = min(round(math.log2(COUNTERS_PER_ENTRY * len(keys))), 32)
    is_candidate = np.ones(len(keys), bool)
    counters = np.empty(2**n_bits, np.uint32)
    for multiplier in (
        np.random.default_rng(0).integers(2**32, size=SKETCH_DEPTH, dtype=np.uint32) | 1
    ):
        buckets = keys * multiplier >> 32 - n_bits
        counters.fill(0)
        np.add.at(counters, buckets, counts)
        is_candidate &= counters[buckets] >= 2
    return slices.select(["block", "shard"]).append_column(
        "suspected", _pack_flag_bitmaps(slices, is_candidate)
    )


def _verify_duplicates(candidates: pa.Table) -> pa.Table:
    _, inverse = _factorize_pairs(
        *_joined(candidates, "keys", np.uint64).reshape(-1, 2).T
    )
    is_duplicate = (
        np.bincount(inverse, _joined(candidates, "counts", np.uint8))[inverse] >= 2
    )
    return candidates.select(["block", "shard", "suspected"]).append_column(
        "repeated", _pack_flag_bitmaps(candidates, is_duplicate)
    )


class _Block:
    """The word windows of one block. Entries are distinct windows sorted by hash, independent of row order."""

    def __init__(self, rows: pa.Table, width: int, n_shards: int):
        self.number = rows["block"][0]
        self.width = width
        self.n_shards = n_shards
        self.words = Words.of(rows["text"].combine_chunks())
        # List a row's windows twice if it has multiple copies, so they count as duplicates.
        row_indices = np.repeat(
            np.arange(len(rows)), _clip_counts(rows["copies"].to_numpy())
        )
        self.starts = concat_ranges(
            self.words.bounds[row_indices],
            np.maximum(self.words.counts[row_indices] - width + 1, 0),
        )
        self.hashes = self._hashes(seed=0)

    def _hashes(self, seed: int) -> np.ndarray:
        return window_hashes(self.words.hashes(seed), self.width)[self.starts]

    def _per_shard(self, sorted_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shards the hashes map to and the number of hashes in each."""
        return np.unique(
            ((sorted_hashes >> 32) * self.n_shards >> 32).astype(np.int32),
            return_counts=True,
        )

    def _messages(self, sorted_hashes: np.ndarray, **payloads: np.ndarray) -> pa.Table:
        shards, sizes = self._per_shard(sorted_hashes)
        header = {"block": pa.repeat(self.number, len(shards)), "shard": shards}
        return pa.table(
            header
            | {
                name: binary_array(values, lengths_to_bounds(sizes))
                for name, values in payloads.items()
            }
        )

    def _flags(
        self, sorted_hashes: np.ndarray, responses: pa.Table, column: str
    ) -> np.ndarray:
        """Unpack the shards' bitmaps into one flag per hash, defaulting to False for shards with no response."""
        responses, (shards, sizes) = responses.sort_by("shard"), self._per_shard(
            sorted_hashes
        )
        has_response = np.isin(shards, responses["shard"].to_numpy())
        bits = np.unpackbits(_joined(responses, column, np.uint8))
        starts = 8 * lengths_to_bounds(byte_lengths(responses[column]))
        flags = np.zeros(len(sorted_hashes), bool)
        flags[np.repeat(has_response, sizes)] = bits[
            concat_ranges(starts[:-1], sizes[has_response])
        ]
        return flags

    def _suspects(
        self, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate windows' distinct 128-bit hashes, start positions and inverse indices."""
        unique_hashes, hash_indices = np.unique(self.hashes, return_inverse=True)
        is_candidate = self._flags(unique_hashes, responses, "suspected")[hash_indices]
        first = self.hashes[is_candidate]
        second = self._hashes(seed=1)[is_candidate]
        unique_indices, inverse = _factorize_pairs(first, second)
        return (
            np.column_stack([first[unique_indices], second[unique_indices]]),
            self.starts[is_candidate],
            inverse,
        )

    def sketch(self) -> pa.Table:
        unique_hashes, counts = np.unique(self.hashes, return_counts=True)
        return self._messages(
            unique_hashes,
            keys=unique_hashes.astype(np.uint32),
            counts=_clip_counts(counts),
        )

    def suspects(self, responses: pa.Table) -> pa.Table:
        keys, _, inverse = self._suspects(responses)
        messages = self._messages(
            keys[:, 0], keys=keys, counts=_clip_counts(np.bincount(inverse))
        )
        bitmaps = responses["suspected"].take(
            pc.index_in(messages["shard"], responses["shard"].combine_chunks())
        )
        return messages.append_column("suspected", bitmaps)

    def covered(self, responses: pa.Table) -> np.ndarray:
        """Return a mask of the words covered by a duplicate window."""
        keys, starts, inverse = self._suspects(responses)
        starts = starts[self._flags(keys[:, 0], responses, "repeated")[inverse]]
        deltas = np.zeros(len(self.words.codes) + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + self.width] -= 1
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _find_run_bounds(mask: np.ndarray) -> np.ndarray:
    """Return the alternating start and end offsets of the runs of True values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False))


def _remove_spans(text: str, spans: np.ndarray) -> str:
    """Remove word spans and their trailing whitespace, plus the leading whitespace of a span that ends the text."""
    data = text.encode()
    word_starts = np.append(
        _find_run_bounds(_IS_WORD_BYTE[np.frombuffer(data, np.uint8)])[::2], len(data)
    )
    offsets = [0, *word_starts[spans].tolist(), len(data)]
    remaining = b"".join(
        data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return (remaining.rstrip() if offsets[-2] == len(data) else remaining).decode()


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block operations for steps 1, 3 and 4 of the algorithm."""

    width: int
    n_shards: int

    def sketch(self, rows: pa.Table) -> pa.Table:
        return _Block(rows, self.width, self.n_shards).sketch()

    def suspects(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _Block(rows, self.width, self.n_shards).suspects(responses)

    def cut(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(rows, self.width, self.n_shards)
        duplicate_mask = block.covered(responses)
        bounds = block.words.bounds
        n_removed = segment_sums(duplicate_mask, bounds, np.int64)
        texts = rows["text"].to_pylist()
        spans = [np.zeros(0, np.int64)] * len(rows)
        for row in np.flatnonzero(n_removed):
            spans[row] = _find_run_bounds(duplicate_mask[bounds[row] : bounds[row + 1]])
            texts[row] = _remove_spans(texts[row], spans[row])
        span_bounds = np.concatenate(spans)
        removed_spans = pa.StructArray.from_arrays(
            [span_bounds[::2], span_bounds[1::2]], ["start", "end"]
        )
        result_columns = {
            "text": pa.array(texts, pa.string()),
            "n_words": block.words.counts.astype(np.int64),
            "n_removed": n_removed,
            "removed_spans": list_array(
                removed_spans,
                lengths_to_bounds([len(row_spans) // 2 for row_spans in spans]),
            ),
        }
        return pa.table(
            {"others": rows["others"], "copies": rows["copies"]} | result_columns
        )


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 35,
    block_bytes: int = 6 * 2**20,
    max_direct_blocks: int = 2**15,
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within one document. Duplicates are detected on the
    original input. Words are split on ASCII whitespace and compared without normalisation.
    Returns every input row with its ``text`` deduplicated, plus ``n_words``, ``n_removed`` and
    ``removed_spans`` (word offsets in the original text), which overwrite existing columns of those
    names. Texts with nothing to remove, including nulls, are unchanged. Identical rows count as
    duplicates of each other, and ``doc_id`` does not affect the result.

    A block holds about ``block_bytes`` of text and needs roughly 20 times that in memory. With more
    than ``max_direct_blocks`` blocks, each message holds only a few dozen windows, so messages are
    routed through the relays in :mod:`routes`. The result is the same either way.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    n_bytes = total_text_bytes(docs)
    n_blocks = task_count(spark, n_bytes, block_bytes // 16 + 1, block_bytes)
    processor = _BlockProcessor(width, math.ceil(n_blocks / 2))
    n_tasks = min(n_blocks, num_shuffle_partitions(spark))

    passthrough = (
        struct(*map(quote_identifier, docs.columns))
        .withField("text", lit(0))
        .alias("others")
    )
    rows = docs.select(
        passthrough,
        make_valid_utf8("text").alias("text"),
        lit(1).cast("long").alias("copies"),
    )
    if has_duplicates(docs, "doc_id"):
        # Identical rows hash to the same block, so collapse them into one row to avoid skew.
        grouped = rows.groupBy(to_json("others"), "text")
        rows = grouped.agg(
            F.first("others").alias("others"), count("*").alias("copies")
        ).select(rows.columns)
    rows = rows.withColumn(
        "block", pmod(xxhash64(to_json("others"), "text"), n_blocks).cast("int")
    )

    def partition_and_group(key: str, df: DataFrame):
        return df.repartitionById(n_tasks, key).groupBy(key)

    make_route = partial(
        choose_route, n_groups=n_blocks, n_tasks=n_tasks, max_direct=max_direct_blocks
    )
    sketch_route = make_route(
        f"{_MESSAGE_SCHEMA}, keys binary, counts binary", "block", "shard"
    )
    estimate_route = make_route(
        f"{_MESSAGE_SCHEMA}, suspected binary", "shard", "block"
    )
    candidate_route = make_route(
        f"{_MESSAGE_SCHEMA}, keys binary, counts binary, suspected binary",
        "block",
        "shard",
    )
    duplicate_route = make_route(
        f"{_MESSAGE_SCHEMA}, suspected binary, repeated binary", "shard", "block"
    )

    messages = partition_and_group("block", rows).applyInArrow(
        lambda block: sketch_route.packed(processor.sketch(block)),
        sketch_route.row_type,
    )
    messages = partition_and_group(
        "shard", sketch_route.delivered(messages)
    ).applyInArrow(
        lambda received: estimate_route.packed(
            _merge_sketches(sketch_route.unpacked(received))
        ),
        estimate_route.row_type,
    )
    messages = cogroup_blocks(
        rows, estimate_route.delivered(messages), n_tasks, "block"
    ).applyInArrow(
        lambda block, received: candidate_route.packed(
            processor.suspects(block, estimate_route.unpacked(received))
        ),
        candidate_route.row_type,
    )
    messages = partition_and_group(
        "shard", candidate_route.delivered(messages)
    ).applyInArrow(
        lambda received: duplicate_route.packed(
            _verify_duplicates(candidate_route.unpacked(received))
        ),
        duplicate_route.row_type,
    )

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    deduplicated = cogroup_blocks(
        rows, duplicate_route.delivered(messages), n_tasks, "block"
    ).applyInArrow(
        lambda block, received: processor.cut(
            block, duplicate_route.unpacked(received)
        ),
        StructType([*rows.select("others", "copies").schema, *result_schema]),
    )
    row = col("others")
    for name in result_schema.names:
        row = row.withField(name, col(name))
    return deduplicated.select(
        row.alias("row"), explode(sequence(lit(1), "copies"))
    ).select("row.*")
