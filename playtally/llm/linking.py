"""Shared filter-and-verify pipeline for similarity joins. Pairs stay within a task and are never materialized as rows.

1. Collapse exact duplicates to one representative.
2. Bucket and compare compact summaries of the representatives. Pairs that a similarity bound cannot
   prune connect their items into *candidate groups*.
3. Fetch content only for members of candidate groups, and verify each pair in a group exactly once.

Each task emits a spanning forest of its matches. Large buckets and candidate groups are split into tiles.

Counting links requires comparing every linked pair. When only components are needed, a large cluster of
near-duplicates is first linked to a few of its members, forming a *core* whose internal pairs can be skipped.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, greatest, lit

from playtally.llm.groups import (
    TILE_PAIR_KEYS,
    assign_tiles,
    assign_tiles_by_core,
    connected_components,
    replicate_to_tile_pairs,
    with_group_aggregates,
)
from playtally.operators.joins import Lookup, shuffle_join
from playtally.scratch import materialize
from playtally.session import rows_per_task, num_shuffle_partitions

# Maximum number of items and content bytes per tile of a candidate group.
FAMILY_TILE_ROWS = 512
FAMILY_TILE_BYTES = 4 * 2**20

# Yields (row index, matching row indices) for one tile pair. Each pair appears once, and only if its sides differ.
MatchFn = Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]]
TilingFn = Callable[[DataFrame, Column], DataFrame]


def _iter_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a batch for each run of two or more consecutive rows with the same tile pair key."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        key_changed = reduce(
            np.logical_or,
            (np.diff(batch[name].to_numpy()) != 0 for name in TILE_PAIR_KEYS),
        )
        starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        yield from (
            batch[start:end] for start, end in pairwise(starts) if end - start > 1
        )
        pending = [batch[starts[-1] :]]
    yield from (remainder for remainder in pending if len(remainder) > 1)


def _build_spanning_forest(tile_pair: pa.RecordBatch, match_fn: MatchFn) -> np.ndarray:
    """Return (id, local component root id, link count) for each row with at least one match."""
    ids = tile_pair["id"].to_numpy()
    copy_counts = tile_pair["copies"].to_numpy()
    labels = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for row, matched_rows in match_fn(tile_pair):
        n_links[row] += copy_counts[matched_rows].sum()
        n_links[matched_rows] += copy_counts[row]
        linked_labels = np.append(labels[matched_rows], labels[row])
        if (linked_labels != linked_labels[0]).any():
            merge_mask = np.zeros(len(ids), bool)
            merge_mask[linked_labels] = True
            labels[merge_mask[labels]] = linked_labels[ids[linked_labels].argmin()]
    return np.column_stack([ids, ids[labels], n_links])[n_links > 0]


def _match_in_tiles(tiled_items: DataFrame, match_fn: MatchFn) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forests = [np.empty((0, 3), np.int64)]
        forests += filter(
            len,
            (
                _build_spanning_forest(tile_pair, match_fn)
                for tile_pair in _iter_tile_pairs(batches)
            ),
        )
        yield pa.record_batch(
            list(np.concatenate(forests).T), ["id", "other", "n_links"]
        )

    tile_pairs = (
        replicate_to_tile_pairs(tiled_items)
        .repartition(num_shuffle_partitions(tiled_items.sparkSession), *TILE_PAIR_KEYS)
        .sortWithinPartitions(*TILE_PAIR_KEYS)
    )
    return tile_pairs.mapInArrow(match_partition, "id long, other long, n_links long")


def _group_exact_duplicates(summaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the summaries with each duplicate group's minimum id (``first``) and size (``copies``), and the representatives."""
    duplicate_groups = with_group_aggregates(
        materialize(summaries), "digest", "id", first=("min", "id"), copies=("sum", "1")
    )
    empty_digest_overrides = {
        "first": expr("if(digest = X'', id, first)"),
        "copies": expr("if(digest = X'', 1, copies)"),
    }
    duplicate_groups = materialize(duplicate_groups.withColumns(empty_digest_overrides))
    return duplicate_groups, duplicate_groups.filter(
        "id = first AND digest != X''"
    ).drop("digest", "first")


def _find_candidate_groups(
    representatives: DataFrame, buckets: DataFrame, filter_fn: MatchFn
) -> DataFrame:
    candidate_groups = connected_components(_match_in_tiles(buckets, filter_fn))
    return materialize(
        shuffle_join(
            representatives,
            candidate_groups.withColumnRenamed("component", "group"),
            "id",
        )
    )


def _candidate_tile_rows(items: DataFrame) -> int:
    return min(FAMILY_TILE_ROWS, rows_per_task(items.sparkSession))


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, verify_fn: MatchFn, tiling: TilingFn
) -> DataFrame:
    """Join candidates to their content and verify the pairs that ``tiling`` produces within each ``group``."""
    tiled_candidates = tiling(
        candidates,
        greatest(
            lit(1 / _candidate_tile_rows(items)), col("n_bytes") / FAMILY_TILE_BYTES
        ),
    )
    return materialize(
        _match_in_tiles(
            Lookup.of(tiled_candidates, "id").join(items, "inner"), verify_fn
        )
    )


def _with_cores(
    representatives: DataFrame, items: DataFrame, verify_fn: MatchFn
) -> DataFrame:
    """Replace ``anchors`` with a nullable ``core`` id.

    When more items share an anchor than fit in one tile, each is verified against the one with the smallest id.
    """
    item_anchors = representatives.withColumn("anchor", explode("anchors")).drop(
        "anchors"
    )
    anchor_stats = item_anchors.groupBy("anchor").agg(
        F.min("id").alias("group"), count("*").alias("n_items")
    )
    hot_anchors = Lookup.of(
        anchor_stats.filter(col("n_items") > _candidate_tile_rows(items)).drop(
            "n_items"
        ),
        "anchor",
    )
    if not hot_anchors.n_rows:
        return representatives.drop("anchors").withColumn(
            "core", lit(None).cast("long")
        )
    candidates = (
        hot_anchors.join(item_anchors, "inner")
        .drop("anchor")
        .dropDuplicates(["group", "id"])
    )
    candidates = materialize(candidates.withColumn("core", expr("nullif(group, id)")))
    cores = connected_components(
        _verify_candidates(candidates, items, verify_fn, assign_tiles_by_core)
    )
    cores = cores.withColumnRenamed("component", "core")
    return materialize(
        shuffle_join(representatives.drop("anchors"), cores, "id", "left")
    )


def link_items(
    items: DataFrame,
    summaries: DataFrame,
    assign_buckets: Callable[[DataFrame], DataFrame],
    filter_fn: MatchFn,
    verify_fn: MatchFn,
) -> DataFrame:
    """Return ``summaries`` with ``n_links`` (number of direct matches) and ``component_id`` (smallest connected id).

    ``items`` has columns (id, content) with unique ids. ``summaries`` has one row per item with ``id``,
    ``n_bytes`` and a ``digest`` that is identical for exact duplicates and empty for items that can
    never match. ``assign_buckets`` assigns representatives to buckets and tiles, where ``filter_fn``
    compares their summaries; ``verify_fn`` also receives their content.
    """
    duplicate_groups, representatives = _group_exact_duplicates(summaries)
    candidates = _find_candidate_groups(
        representatives, assign_buckets(representatives), filter_fn
    )
    links = _verify_candidates(candidates, items, verify_fn, assign_tiles)

    link_stats = shuffle_join(
        links.groupBy("id").agg(F.sum("n_links").alias("n_links")),
        connected_components(links),
        "id",
    )
    joined = shuffle_join(duplicate_groups, link_stats, "id", "left")
    propagated = with_group_aggregates(
        joined,
        "first",
        "id",
        n_links=("max", "n_links"),
        component=("max", "component"),
    )
    return propagated.selectExpr(
        *summaries.columns,
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(component, first) AS component_id"
    )


def group_items(
    items: DataFrame,
    summaries: DataFrame,
    assign_buckets: Callable[[DataFrame], DataFrame],
    filter_fn: MatchFn,
    verify_fn: MatchFn,
) -> DataFrame:
    """Return the same (id, component_id) as :func:`link_items` without comparing all pairs in large near-duplicate clusters.

    ``summaries`` must also have ``anchors``, a few locality-sensitive hashes that similar items are likely
    to share. Anchors affect only performance: a pair is skipped only if verified links already connect it.
    The representatives passed to ``assign_buckets`` include a ``core`` column.
    """
    duplicate_groups, representatives = _group_exact_duplicates(summaries)
    representatives = _with_cores(representatives, items, verify_fn)
    candidates = _find_candidate_groups(
        representatives, assign_buckets(representatives), filter_fn
    )
    links = _verify_candidates(
        candidates, items, verify_fn, assign_tiles_by_core
    ).select("id", "other")

    components = connected_components(
        links.union(representatives.select("id", "core").dropna())
    )
    joined = shuffle_join(
        duplicate_groups.select("id", "first"), components, "id", "left"
    )
    propagated = with_group_aggregates(
        joined, "first", "id", component=("max", "component")
    )
    return propagated.selectExpr("id", "coalesce(component, first) AS component_id")
