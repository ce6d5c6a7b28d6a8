"""SimHash fingerprinting and near-duplicate search, using only DataFrame operations.

See Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode_outer,
    expr,
    lit,
    lower,
    lpad,
    struct,
)

from playtally.llm.corpus import extract_words
from playtally.llm.groups import (
    TILE_PAIR_KEYS,
    assign_tiles,
    replicate_to_tile_pairs,
    with_group_aggregates,
)
from playtally.operators.joins import shuffle_join
from playtally.scratch import materialize, materialize_with_metrics
from playtally.session import rows_per_task

N_BITS = 64
# A word's weight is its length times its count, since long words tend to be rare. Capping the
# count stops a language's most frequent words from pulling all its texts toward one fingerprint.
MAX_LENGTH, MAX_COUNT = 15, 3
# Target average fingerprints per bucket, maximum per tile, and maximum number of tables (to limit replication).
BUCKET_ROWS, TILE_ROWS, MAX_TABLES = 16, 512, 64


def fingerprint_texts(texts: DataFrame, *keys: str) -> DataFrame:
    """Return ``keys`` (default ``doc_id``) and the 64-bit SimHash ``fingerprint`` of ``text``.

    Each bit is the weighted majority vote of that bit across the hashes of the lowercased words.
    Null texts and texts without words have fingerprint 0.
    Rows with equal keys, including null, are aggregated together, so duplicating a row has no effect.
    """
    # Encode each word as its hash with its length in the low bits, which sorts much faster than a string.
    encode_term = (
        f"word -> xxhash64(word) & ~{MAX_LENGTH} | least(length(word), {MAX_LENGTH})"
    )
    within_max_count = (
        f"(term, place) -> place < {MAX_COUNT} OR terms[place - {MAX_COUNT}] != term"
    )
    weighted_hashes = (
        texts.select(
            struct(*keys or ["doc_id"]).alias("key"),
            extract_words(lower("text")).alias("words"),
        )
        .selectExpr("key", f"sort_array(transform(words, {encode_term})) AS terms")
        .selectExpr("key", f"filter(terms, {within_max_count}) AS voters")
        .select("key", explode_outer("voters").alias("term"))
        .selectExpr(
            "key.*",
            "xxhash64(term) AS _hash",
            f"coalesce(term & {MAX_LENGTH}, 0) AS _weight",
        )
    )
    # Each sum accumulates the weights of two bit positions, in its low and high 32 bits.
    lanes = [
        expr(f"sum((shiftright(_hash, {bit}) & {2**32 + 1}) * _weight) AS _lane{bit}")
        for bit in range(32)
    ]
    weight_sums = weighted_hashes.groupBy(*keys or ["doc_id"]).agg(
        F.sum("_weight").alias("_weight"), *lanes
    )
    bit_weights = [f"_lane{bit} & {2**32 - 1}" for bit in range(32)]
    bit_weights += [f"shiftright(_lane{bit}, 32)" for bit in range(32)]
    append_bit = "(bits, votes) -> shiftleft(bits, 1) | bigint(2 * votes > _weight)"
    fingerprint = expr(
        f"aggregate(array({', '.join(reversed(bit_weights))}), 0L, {append_bit})"
    )
    return weight_sums.select(*keys or ["doc_id"], fingerprint.alias("fingerprint"))


def fingerprint_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(col(left_col).bitwiseXOR(col(right_col))) / N_BITS


def as_hex(fingerprint_col: str) -> Column:
    return lower(lpad(F.hex(fingerprint_col), N_BITS // 4, "0"))


def table_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return a signed bitmask selecting the prefix bits of each permuted table.

    The bits are split into ``radius + k`` blocks, so two fingerprints within the radius match on at least ``k``
    blocks. There is one table per combination of ``k`` blocks, and ``k`` grows with the number of fingerprints.
    """
    for k in range(1, N_BITS - radius + 1):
        n_buckets = 2 ** (N_BITS * k // (radius + k))
        n_tables_next = math.comb(radius + k + 1, radius)
        if n_fingerprints <= BUCKET_ROWS * n_buckets or n_tables_next > MAX_TABLES:
            break
    bounds = [N_BITS * block // (radius + k) for block in range(radius + k + 1)]
    block_masks = [2**end - 2**start for start, end in zip(bounds, bounds[1:])]
    return [
        (sum(selected) + 2**63) % 2**64 - 2**63
        for selected in combinations(block_masks, k)
    ]


def find_similar_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """For each (doc_id, fingerprint) row, find all other rows within Hamming distance ``radius``.

    Identical fingerprints form an equivalence class. ``class_id`` is its smallest doc_id, and that row lists
    the classes within the radius in ``near_classes``. ``n_near`` counts the other rows within the radius,
    including exact matches. Duplicate rows and rows with a null in either column are dropped.
    """
    if not 0 <= radius < N_BITS:
        raise ValueError(f"the radius must lie between 0 and {N_BITS - 1}")
    distinct_rows = materialize(
        fingerprints.select("doc_id", "fingerprint").dropna().distinct()
    )
    classes = distinct_rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("copies")
    )
    classes, metrics = materialize_with_metrics(
        classes.withColumnRenamed("fingerprint", "id"), n_classes="count(*)"
    )

    masks = table_masks(radius, metrics["n_classes"])
    bucket_exprs = ", ".join(
        f"xxhash64({table_idx}, id & {mask}L)" for table_idx, mask in enumerate(masks)
    )
    bucketed = classes.selectExpr("*", f"explode(array({bucket_exprs})) AS group")
    tiled = assign_tiles(
        bucketed, lit(1 / min(TILE_ROWS, rows_per_task(distinct_rows.sparkSession)))
    )
    candidates = (
        replicate_to_tile_pairs(tiled)
        .groupBy(*TILE_PAIR_KEYS)
        .agg(expr("collect_list(struct(id, class_id, copies, side)) AS met"))
    )
    matches_expr = f"filter(met, other -> bit_count(one.id ^ other.id) <= {radius} AND one.side != other.side)"
    matches = candidates.filter("size(met) > 1").selectExpr(
        f"inline(transform(met, one -> struct(one.id, {matches_expr} AS near)))"
    )
    matches = (
        matches.filter("size(near) > 0")
        .groupBy("id")
        .agg(
            expr(
                "array_distinct(transform(flatten(collect_list(near)), it -> (it.class_id, it.copies, it.id))) AS near"
            )
        )
    )

    class_stats = shuffle_join(classes, matches, "id", "left").selectExpr(
        "id AS fingerprint",
        "class_id AS doc_id",
        "copies - 1 + coalesce(aggregate(near.copies, 0L, (n, more) -> n + more), 0) AS n_near",
        "coalesce(sort_array(near.class_id), array()) AS near_classes",
    )
    joined = materialize(
        shuffle_join(distinct_rows, class_stats, ["doc_id", "fingerprint"], "left")
    )
    with_class_stats = with_group_aggregates(
        joined,
        "fingerprint",
        "doc_id",
        class_id=("min", "doc_id"),
        n_near=("max", "n_near"),
    )
    return with_class_stats.select(
        "doc_id", "fingerprint", "class_id", "n_near", "near_classes"
    )
