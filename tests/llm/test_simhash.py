import random
import re
from collections import Counter

import pytest
import xxhash

from playtally.llm.simhash import (
    fingerprint_texts,
    find_similar_fingerprints,
    table_masks,
)
from playtally.operators.tables import create_metrics_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import (
    LARGE_SCALE_CONF,
    override_spark_conf,
    get_query_plan,
    collect_rows,
)

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_simhash(text: str | None) -> int:
    votes = [0] * 64
    for word, count in Counter(words((text or "").lower())).items():
        length = min(len(word), 15)
        term = xxhash.xxh64_intdigest(word.encode(), 42) & ~15 | length
        term_hash = xxhash.xxh64_intdigest(term.to_bytes(8, "little"), 42)
        votes = [
            vote + (1 if term_hash >> bit & 1 else -1) * length * min(count, 3)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_without_python_udfs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a b b",
        "x" * 100 + " tie",
        generate_text(1, 300, 50),
        generate_text(2, 300_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None, *range(1, len(texts))])
    )
    fingerprints = fingerprint_texts(docs.union(docs))
    assert dict(collect_rows(fingerprints)) == {
        doc_id or None: compute_reference_simhash(text)
        for doc_id, text in enumerate(texts)
    }
    assert not re.search(
        "Python|Pandas|Arrow",
        get_query_plan(fingerprints)
        + get_query_plan(find_similar_fingerprints(fingerprints)),
    )


def test_hamming_distance_separates_near_duplicates_from_unrelated_texts(spark):
    text = generate_text(1, 2000)
    fingerprints = dict(
        collect_rows(
            fingerprint_texts(
                documents(
                    spark,
                    [
                        text,
                        apply_random_edits(text, 2, 4),
                        generate_text(3, 2000, 10**6),
                    ],
                )
            )
        )
    )
    assert (
        hamming_distance(fingerprints[0], fingerprints[1]) <= 3
        and 20 < hamming_distance(fingerprints[0], fingerprints[2]) < 44
    )


@pytest.mark.parametrize(
    "radius, n_fingerprints",
    [(0, 10), (3, 10), (3, 10**8), (3, 10**11), (6, 10**9), (0, 10**30)],
)
def test_bit_flips_within_radius_preserve_at_least_one_table_key(
    radius, n_fingerprints
):
    masks = table_masks(radius, n_fingerprints)
    rng = random.Random(0)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize("radius, settings", [(3, {}), (5, LARGE_SCALE_CONF)])
def test_similarity_search_matches_brute_force(spark, radius, settings):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(8)] + [0] * 4
    fingerprints = [
        to_signed_int64(
            rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), i % 5))
        )
        for i in range(400)
    ]
    df = create_metrics_table(
        spark,
        [*enumerate(fingerprints), (0, fingerprints[0]), (None, 1), (999, None)],
        FINGERPRINT_SCHEMA,
    )
    with override_spark_conf(spark, settings):
        result = sorted(
            collect_rows(
                find_similar_fingerprints(with_conflicting_columns(df), radius)
            )
        )

    def compute_expected_row(doc_id: int, fingerprint: int) -> tuple:
        neighbours = [
            other
            for other in fingerprints
            if hamming_distance(fingerprint, other) <= radius
        ]
        neighbour_class_ids = (
            sorted({fingerprints.index(other) for other in neighbours} - {doc_id})
            if fingerprints.index(fingerprint) == doc_id
            else None
        )
        return (
            doc_id,
            fingerprint,
            fingerprints.index(fingerprint),
            len(neighbours) - 1,
            neighbour_class_ids,
        )

    assert result == [compute_expected_row(*row) for row in enumerate(fingerprints)]


def test_handles_empty_input(spark):
    assert (
        find_similar_fingerprints(fingerprint_texts(documents(spark, []))).collect()
        == []
    )
