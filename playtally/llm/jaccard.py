"""An exact Jaccard self-join on sets of word shingles.

Sets of very different sizes cannot match, so documents are bucketed into size bands. Within a band,
a bitmap filter prunes most pairs. Each shingle toggles the bit it hashes to in its set's bitmap, so
the Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
(Sandes et al., "Bitmap Filter", 2017). The remaining candidates are verified by intersecting sorted
arrays, after factoring out shingles common to most of the tile. Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, floor, lit, log, struct

from playtally.functions.strings import quote_identifier
from playtally.llm.corpus import deduplicate_by_id
from playtally.llm.groups import assign_tiles, assign_tiles_by_core
from playtally.llm.linking import TilingFn, group_items, link_items
from playtally.llm.words import (
    Words,
    lengths_to_bounds,
    byte_lengths,
    combine_hashes,
    chunk_slices,
    list_array,
    list_values,
    mix_hash,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from playtally.operators.joins import Lookup
from playtally.scratch import materialize
from playtally.session import rows_per_task

# Maximum number of bitmaps per tile.
TILE_ROWS = 65_536
# Number of counters used to estimate shingle frequencies, and how many are packed into each shuffled row.
N_COUNTERS, COUNTERS_PER_ROW = 2**20, 2**12
# MinHash LSH parameters. At a similarity of 0.9, only 3 in 100,000 pairs share no anchor (LSH band hash).
N_ANCHORS, MINIMA_PER_ANCHOR = 8, 3


@dataclass(frozen=True)
class _ShingleConfig:
    """Shingle width in words and the minimum Jaccard similarity for a match."""

    width: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes in one flat array, with per-text bounds."""
        words = Words.of(pc.ascii_lower(texts))
        word_counts = words.counts
        # Zero-pad each text so that one with fewer than `width` words still produces a single shingle.
        starts = lengths_to_bounds(word_counts + self.width - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
        n_shingles = np.maximum(word_counts - self.width + 1, word_counts > 0)
        hashes = window_hashes(padded, self.width)[
            concat_ranges(starts[:-1], n_shingles)
        ]
        bounds = lengths_to_bounds(n_shingles)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        distinct_mask = hashes != np.roll(hashes, 1)
        distinct_mask[bounds[:-1][n_shingles > 0]] = True
        return hashes[distinct_mask], lengths_to_bounds(
            segment_sums(distinct_mask, bounds, np.int64)
        )

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def allowed_difference(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size at which two sets still meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size_sums * (denominator - numerator) // (denominator + numerator)

    def bitmaps(self, hashes: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        """Build a bitmap per set, sized to a power of two at which unrelated sets differ by twice the allowed distance."""
        sizes = np.diff(bounds)
        n_bits = 2 ** np.ceil(
            np.log2(4 * self.allowed_difference(2 * sizes) + 64)
        ).astype(np.int64)
        starts = lengths_to_bounds(n_bits)
        bit_indices = np.repeat(starts[:-1], sizes) + (
            hashes.view(np.int64) & np.repeat(n_bits - 1, sizes)
        )
        return list_array(
            np.packbits(np.bincount(bit_indices, minlength=starts[-1]) & 1).view(
                np.int64
            ),
            starts // 64,
        )

    def screen(self, tile_pair: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """For each row flagged ``home``, yield the sets of equal or smaller size that pass the size and bitmap filters."""
        sizes = tile_pair["size"].to_numpy()
        sides = tile_pair["side"].to_numpy()
        order = np.argsort(sizes, kind="stable")
        sizes = sizes[order]
        bitmaps = np.ascontiguousarray(_fold_bitmaps(tile_pair["bitmap"])[order].T)
        starts = np.searchsorted(sizes, self.smallest_partner(sizes))
        max_distances = self.allowed_difference(2 * sizes)
        is_probe = tile_pair["home"].to_numpy(zero_copy_only=False)[order] & (
            starts < np.arange(len(sizes))
        )
        for row in np.flatnonzero(is_probe).tolist():
            start = starts[row]
            distances = np.bitwise_count(
                bitmaps[:, start:row] ^ bitmaps[:, row, None]
            ).sum(axis=0, dtype=np.int32)
            if len(candidates := np.flatnonzero(distances <= max_distances[row])):
                pair_limits = self.allowed_difference(
                    sizes[start + candidates] + sizes[row]
                )
                candidates = order[
                    start + candidates[distances[candidates] <= pair_limits]
                ]
                if len(
                    candidates := candidates[sides[candidates] != sides[order[row]]]
                ):
                    yield order[row], candidates

    def verify(self, tile_pair: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the candidate pairs from :meth:`screen` whose exact Jaccard similarity meets the threshold."""
        values, bounds = _diff_from_majority(*self.sets(tile_pair["content"]))
        sizes = tile_pair["size"].to_numpy()
        lengths = np.diff(bounds)
        for row, candidates in self.screen(tile_pair):
            probe_values = values[bounds[row] : bounds[row + 1]]
            candidate_values = values[
                concat_ranges(bounds[candidates], lengths[candidates])
            ]
            is_shared = (
                np.append(probe_values, -1)[
                    np.searchsorted(probe_values, candidate_values)
                ]
                == candidate_values
            )
            diff_sizes = (
                lengths[candidates]
                + len(probe_values)
                - 2
                * segment_sums(
                    is_shared, lengths_to_bounds(lengths[candidates]), np.int64
                )
            )
            yield row, candidates[
                diff_sizes <= self.allowed_difference(sizes[candidates] + sizes[row])
            ]


def _diff_from_majority(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each set as its symmetric difference from the majority shingles, as sorted shingle ids.

    This preserves pairwise symmetric differences and makes the arrays very short for near-duplicates.
    """
    shingles, shingle_ids, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    set_offsets = np.arange(len(bounds)) * len(shingles)
    majority_ids = set_offsets[:-1, None] + np.flatnonzero(2 * counts >= len(bounds))
    diffs = np.setxor1d(
        np.repeat(set_offsets[:-1], np.diff(bounds)) + shingle_ids,
        majority_ids.ravel(),
        assume_unique=True,
    )
    return diffs % len(shingles), np.searchsorted(diffs, set_offsets)


def _fold_bitmaps(bitmaps: pa.ListArray) -> np.ndarray:
    """Return the bitmaps as a matrix, XOR-folding longer ones to the length of the shortest."""
    words, bounds = list_values(bitmaps)
    width = np.diff(bounds).min()
    return np.bitwise_xor.reduceat(
        words.view(np.uint64).reshape(-1, width), bounds[:-1] // width
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], rule: _ShingleConfig
) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in chunk_slices(byte_lengths(batch["content"])):
            yield batch[row_slice], *rule.sets(batch["content"][row_slice])


def _minhash_anchors(hashes: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Compute each set's anchors: LSH band hashes that each combine several MinHash values."""
    anchors = np.zeros((len(bounds) - 1, N_ANCHORS), np.uint64)
    non_empty = np.diff(bounds) > 0
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(N_ANCHORS, MINIMA_PER_ANCHOR), dtype=np.uint64
        )
        | 1
    )
    for (anchor_idx, _), multiplier in np.ndenumerate(multipliers):
        minhashes = np.minimum.reduceat(hashes * multiplier, bounds[:-1][non_empty])
        anchors[non_empty, anchor_idx] = combine_hashes(
            anchors[non_empty, anchor_idx], minhashes
        )
    return list_array(
        anchors.ravel().view(np.int64), N_ANCHORS * np.arange(len(bounds))
    )


def _summarise_texts(
    texts: DataFrame, rule: _ShingleConfig, with_anchors: bool = False
) -> DataFrame:
    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, hashes, bounds in _iter_shingle_sets(batches, rule):
            sizes = np.diff(bounds)
            hash_sums = np.column_stack(
                [segment_sums(values, bounds) for values in (hashes, mix_hash(hashes))]
            )
            digests = [
                pair.tobytes() if size else b"" for pair, size in zip(hash_sums, sizes)
            ]
            columns = [
                chunk["id"],
                byte_lengths(chunk["content"]),
                digests,
                sizes,
                rule.bitmaps(hashes, bounds),
            ]
            summary = pa.record_batch(
                columns, ["id", "n_bytes", "digest", "size", "bitmap"]
            )
            yield (
                summary.append_column("anchors", _minhash_anchors(hashes, bounds))
                if with_anchors
                else summary
            )

    schema = "id long, n_bytes int, digest binary, size long, bitmap array<long>"
    summaries = texts.mapInArrow(
        summarise_batches, f"{schema}, anchors array<long>" if with_anchors else schema
    )
    return summaries.withColumn("home", lit(True))


def _estimate_shingle_frequencies(texts: DataFrame, rule: _ShingleConfig) -> np.ndarray:
    """Return log-scaled, corpus-wide shingle counts for a fixed number of hash buckets."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_COUNTERS, np.int64)
        for _, hashes, _ in _iter_shingle_sets(batches, rule):
            np.add.at(counts, hashes % N_COUNTERS, 1)
        bounds = np.arange(0, N_COUNTERS + 1, COUNTERS_PER_ROW)
        yield pa.record_batch(
            {"first": bounds[:-1], "counts": list_array(counts, bounds)}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS_PER_ROW, np.int64)
        for batch in batches:
            totals += (
                list_values(batch["counts"])[0]
                .reshape(-1, COUNTERS_PER_ROW)
                .sum(axis=0)
            )
        yield pa.record_batch({"first": batch["first"][:1], "counts": [totals]})

    schema = "first long, counts array<long>"
    merged_counts = (
        texts.mapInArrow(count_shingles, schema)
        .groupBy("first")
        .applyInArrow(merge_counts, schema)
        .toArrow()
        .sort_by("first")
    )
    return (
        4 * np.log2(1 + list_values(merged_counts["counts"].combine_chunks())[0])
    ).astype(np.uint8)


def _with_prefix_filter_keys(
    df: DataFrame, rule: _ShingleConfig, frequencies: np.ndarray
) -> DataFrame:
    """Replace ``content`` with prefix filter ``keys``: enough of each set's rarest shingles that matching sets share one."""
    schema = df.drop("content").withColumn("keys", lit(None).cast("array<long>")).schema

    def select_prefix_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, hashes, bounds in _iter_shingle_sets(batches, rule):
            sizes = np.diff(bounds)
            order = np.lexsort(
                (
                    frequencies[hashes % N_COUNTERS],
                    np.repeat(np.arange(len(chunk)), sizes),
                )
            )
            n_keys = sizes - rule.smallest_partner(sizes) + 1
            keys = hashes[order[concat_ranges(bounds[:-1], n_keys)]].view(np.int64)
            yield chunk.drop_columns("content").append_column(
                "keys", list_array(keys, lengths_to_bounds(n_keys))
            )

    return df.mapInArrow(select_prefix_keys, schema)


def _assign_size_band_tiles(
    sets: DataFrame, texts: DataFrame, rule: _ShingleConfig, tiling: TilingFn
) -> DataFrame:
    """Assign each set to tiles in its own size band (flagged ``home``) and replicate it to the next band.

    Comparison cost is quadratic in the number of sets, so bands that exceed one tile are split further
    by prefix filter key. Only sets that share a key are then compared, which loses no matches.
    """
    tile_rows = min(TILE_ROWS, rows_per_task(sets.sparkSession))
    band_width = max(-math.log(rule.threshold) * (1 + 1e-9), 0.05)
    passthrough_columns = sets.drop("n_bytes", "home").columns
    sets = sets.select(
        *passthrough_columns, floor(log("size") / band_width).alias("own_band")
    )

    def explode_bands(df: DataFrame) -> DataFrame:
        return df.withColumn("band", expr("explode(array(own_band, own_band + 1))"))

    def assign_group(df: DataFrame, group_expr: str) -> DataFrame:
        return df.selectExpr(
            f"{group_expr} AS group", *passthrough_columns, "band = own_band AS home"
        )

    oversized_bands = [
        row.band
        for row in explode_bands(sets)
        .groupBy("band")
        .count()
        .filter(f"count > {tile_rows}")
        .collect()
    ]
    members = assign_group(
        explode_bands(sets).filter(~col("band").isin(oversized_bands)), "band"
    )
    if oversized_bands:
        affected_sets = sets.filter(
            col("own_band").isin(oversized_bands)
            | (col("own_band") + 1).isin(oversized_bands)
        )
        keyed_sets = _with_prefix_filter_keys(
            Lookup.of(affected_sets, "id").join(texts, "inner"),
            rule,
            _estimate_shingle_frequencies(texts, rule),
        )
        keyed_sets = (
            explode_bands(materialize(keyed_sets))
            .filter(col("band").isin(oversized_bands))
            .withColumn("key", explode("keys"))
        )
        members = members.union(assign_group(keyed_sets, "xxhash64(band, key)"))
    return tiling(members, lit(1 / tile_rows))


def _prepare_inputs(
    docs: DataFrame, width: int, threshold: float
) -> tuple[DataFrame, _ShingleConfig]:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must lie in (0, 1]"
        )
    texts = deduplicate_by_id(
        docs.selectExpr("bigint(doc_id) AS id", "string(text) AS content"),
        "id",
        "content",
    )
    return texts, _ShingleConfig(width, Fraction(threshold).limit_denominator(10**6))


def jaccard_join(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns (doc_id, n_shingles, component_id, n_links), where ``component_id`` is the smallest id in the
    connected component and ``n_links`` is the number of other documents linked directly.

    Text is tokenized on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``width`` words forms a single shingle; one with no words never matches. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    texts, rule = _prepare_inputs(docs, width, threshold)
    assign_buckets = partial(
        _assign_size_band_tiles, texts=texts, rule=rule, tiling=assign_tiles
    )
    linked_docs = link_items(
        texts, _summarise_texts(texts, rule), assign_buckets, rule.screen, rule.verify
    )
    return linked_docs.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )


def jaccard_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the same (doc_id, component_id) as :func:`jaccard_join`, at much lower cost for large near-duplicate clusters."""
    texts, rule = _prepare_inputs(docs, width, threshold)
    assign_buckets = partial(
        _assign_size_band_tiles, texts=texts, rule=rule, tiling=assign_tiles_by_core
    )
    components = group_items(
        texts,
        _summarise_texts(texts, rule, with_anchors=True),
        assign_buckets,
        rule.screen,
        rule.verify,
    )
    return components.withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per :func:`jaccard_join` component, choosing the smallest id. Rows with a null id are preserved."""
    unique_docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = (
        jaccard_groups(unique_docs, width, threshold)
        .filter("doc_id != component_id")
        .selectExpr("doc_id AS id")
    )
    packed_rows = unique_docs.select(
        col("doc_id").cast("long").alias("id"),
        struct(*map(quote_identifier, docs.columns)).alias("row"),
    )
    return (
        Lookup.of(duplicate_ids, "id")
        .join(packed_rows, "anti")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )
