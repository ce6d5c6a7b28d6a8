"""Detect near-duplicate embeddings by cosine similarity.

Candidate pairs are found within :mod:`cross_polytope` LSH buckets, using int8-quantized vectors and a bound on
the quantization error. Full vectors are fetched only for candidates, which are verified in double precision.
"""

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from playtally.llm.corpus import deduplicate_by_id
from playtally.llm.cross_polytope import CrossPolytopeLSH
from playtally.llm.groups import assign_tiles
from playtally.llm.linking import link_items
from playtally.llm.words import byte_lengths, chunk_slices, list_array, list_values
from playtally.scratch import materialize
from playtally.session import rows_per_task, num_shuffle_partitions

# Target average vectors per bucket, maximum vectors per tile, and vectors per matrix multiplication block.
BUCKET_ROWS = 128
TILE_ROWS = 4_096
BLOCK_ROWS = 256


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and scale them to a magnitude near 1 to avoid overflow when squaring.

    Scaling by a power of two preserves cosine similarity.
    """
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_by_length(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (length, row indices) for each distinct non-zero length."""
    return (
        (length, np.flatnonzero(lengths == length))
        for length in np.unique(lengths).tolist()
        if length
    )


def _code_matrix(codes: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(codes.to_numpy(zero_copy_only=False)), np.int8
    ).reshape(len(codes), -1)


def _summarise_embeddings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in chunk_slices(8 * np.diff(batch["content"].offsets)):
            chunk = batch[span]
            values, offsets = list_values(chunk["content"])
            digests = [b""] * len(chunk)
            codes = [b""] * len(chunk)
            errors = np.zeros(len(chunk), np.float32)
            for dim, rows in _group_by_length(np.diff(offsets)):
                vectors = values[offsets[rows, None] + np.arange(dim)]
                is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
                rows = rows[is_valid]
                vectors = _rescale_vectors(vectors[is_valid])
                quantized = np.rint(
                    127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
                )
                errors[rows] = np.linalg.norm(
                    _l2_normalize(quantized) - _l2_normalize(vectors), axis=1
                )
                for row, vector, code in zip(rows, vectors, quantized.astype(np.int8)):
                    digests[row], codes[row] = (
                        xxhash.xxh3_128_digest(vector),
                        code.tobytes(),
                    )
            columns = [chunk["id"], 8 * np.diff(offsets), digests, codes, errors]
            yield pa.record_batch(columns, ["id", "n_bytes", "digest", "code", "error"])


def _find_similar_pairs(
    rows: np.ndarray,
    vectors: np.ndarray,
    sides: np.ndarray,
    margins: np.ndarray,
    threshold: float,
    n_probing: int = 0,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, matching rows) where cosine similarity plus both error margins reaches the threshold.

    The first ``n_probing`` rows only probe this bucket and are not compared with each other.
    """
    norms = np.linalg.norm(vectors, axis=1)
    for start in range(n_probing, len(rows), BLOCK_ROWS):
        block = slice(start, start + BLOCK_ROWS)
        end = min(start + BLOCK_ROWS, len(rows))
        cosines = vectors[block] @ vectors[:end].T / np.outer(norms[block], norms[:end])
        is_similar = np.tril(
            cosines + margins[:end] >= threshold - margins[block, None], start - 1
        )
        for offset in np.flatnonzero(is_similar.any(axis=1)):
            yield rows[start + offset], rows[:end][
                is_similar[offset] & (sides[:end] != sides[start + offset])
            ]


def _find_candidate_pairs(
    threshold: float, meeting: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    is_primary = meeting["home"].to_numpy(zero_copy_only=False)
    sides = meeting["side"].to_numpy()
    for _, rows in _group_by_length(byte_lengths(meeting["code"])):
        rows = rows[np.argsort(is_primary[rows], kind="stable")]
        vectors = _code_matrix(meeting["code"].take(rows)).astype(np.float32)
        # Add a small tolerance for float32 rounding error.
        margins = meeting["error"].to_numpy()[rows] + 1e-4
        yield from _find_similar_pairs(
            rows,
            vectors,
            sides[rows],
            margins,
            threshold,
            int((~is_primary[rows]).sum()),
        )


def _verify_pairs(
    threshold: float, meeting: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    vectors = _rescale_vectors(
        list_values(meeting["content"])[0].reshape(len(meeting), -1)
    )
    return _find_similar_pairs(
        np.arange(len(meeting)),
        vectors,
        meeting["side"].to_numpy(),
        np.zeros(len(meeting)),
        threshold,
    )


def _assign_lsh_tiles(
    threshold: float, recall: float, n_probes: int, seed: int, vectors: DataFrame
) -> DataFrame:
    """Assign each vector to its primary and probed buckets in every hash table, then split the buckets into tiles."""
    spark = vectors.sparkSession
    lsh = CrossPolytopeLSH(
        math.ceil(math.log2(max(vectors.count() / BUCKET_ROWS, 4 * n_probes))),
        n_probes,
        seed,
    )

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables_needed = cache(lsh.tables_needed)
        for chunk in (
            batch[span]
            for batch in batches
            for span in chunk_slices(16 * byte_lengths(batch["code"]))
        ):
            for dim, rows in _group_by_length(byte_lengths(chunk["code"])):
                codes, tables = _code_matrix(chunk["code"].take(rows)), range(
                    tables_needed(dim, threshold, recall)
                )
                buckets = np.hstack(
                    [lsh.probes(codes, table_index) for table_index in tables]
                )
                offsets = buckets.shape[1] * np.arange(len(rows) + 1)
                yield chunk.take(rows).append_column(
                    "buckets", list_array(buckets.ravel(), offsets)
                )

    vectors = vectors.select("id", "copies", "code", "error").repartition(
        num_shuffle_partitions(spark), "id"
    )
    hashed_df = vectors.mapInArrow(
        add_buckets,
        "id long, copies long, code binary, error float, buckets array<long>",
    )
    members = (
        materialize(hashed_df)
        .select("*", posexplode("buckets").alias("place", "bucket"))
        .selectExpr(
            f"xxhash64(length(code), place DIV {n_probes}, bucket) AS group",
            *vectors.columns,
            f"place % {n_probes} = 0 AS home",
        )
    )
    return assign_tiles(members, lit(1 / min(TILE_ROWS, rows_per_task(spark))))


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    n_probes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Link (vec_id, embedding) rows whose cosine similarity is at least ``threshold``.

    Returns (vec_id, n_links, component_id, kept): the number of directly linked vectors, the smallest
    id in the connected component, and whether that id is the vector's own. Pairs below the threshold
    are never linked. Pairs at the threshold are found with probability ``recall``, and more similar
    pairs with higher probability.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    items = deduplicate_by_id(
        embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS content"),
        "id",
        "content",
    )
    summaries = items.mapInArrow(
        _summarise_embeddings,
        "id long, n_bytes long, digest binary, code binary, error float",
    )
    assign_buckets = partial(_assign_lsh_tiles, threshold, recall, n_probes, seed)
    linked_df = link_items(
        items,
        summaries,
        assign_buckets,
        partial(_find_candidate_pairs, threshold),
        partial(_verify_pairs, threshold),
    )
    return linked_df.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )
