import math

import numpy as np
import pytest

from playtally.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from playtally.llm.embeddings import link_embeddings
from playtally.llm.queries import similar_embeddings
from playtally.operators.tables import create_metrics_table
from playtally.sources.tables import read_table
from tests.llm.corpora import find_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    orthogonal = np.random.default_rng(seed).normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def cluster_by_brute_force(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], i == component_ids[i])
        for i in range(len(vectors))
    ]


def test_hadamard_transform_applies_normalized_hadamard_matrix():
    matrix = hadamard_transform(np.eye(16))
    assert np.allclose(matrix @ matrix.T, np.eye(16)) and np.allclose(
        np.abs(matrix), 0.25
    )


def test_multi_probe_lsh_needs_fewer_hash_tables():
    assert (
        CrossPolytopeLSH(24, 8, 0).tables_needed(64, 0.95, 0.9)
        < CrossPolytopeLSH(24, 1, 0).tables_needed(64, 0.95, 0.9) / 2
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    base = normalize_vectors(np.random.default_rng(0).normal(size=(6000, 50)))
    vectors = np.vstack(
        [
            base,
            3 * make_vectors_at_cosine(base[:3000], 0.95 + 1e-9, 1),
            make_vectors_at_cosine(base[3000:], 0.95 - 1e-9, 2),
        ]
    )
    result = (
        link_embeddings(
            create_metrics_table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
        )
        .toPandas()
        .set_index("vec_id")
    )
    n_links = result.n_links.sort_index().to_numpy()
    assert (
        n_links[:3000].mean() > 0.98
        and n_links[3000:6000].sum() == 0
        and n_links.max() == 1
    )


def test_hot_bucket_split_across_tiles_matches_brute_force(spark, as_if_huge):
    base = normalize_vectors(np.random.default_rng(0).normal(size=(100, 24)))
    dense_cluster = make_vectors_at_cosine(np.repeat(base[:1], 90, axis=0), 0.975, 1)
    vectors = np.vstack(
        [base, dense_cluster, dense_cluster[:10], np.repeat(base[1:2], 60, axis=0)]
    )
    assert_same_rows(
        link_embeddings(
            create_metrics_table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
        ),
        cluster_by_brute_force(vectors),
    )


def test_handles_edge_case_vectors_and_ids(spark):
    isolated_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [2.0],
    ]
    similar_vectors = [[1.0, 2.0], [1e300, 2e300], [1e-310, 2e-310], [1.0, 2.1]]
    rows = [
        *enumerate(
            [*isolated_vectors, *similar_vectors, [1.0, 2.0, 0.0], [-1.0, -2.0]]
        ),
        (None, [1.0, 2.0]),
        (10, [1.0, 2.0]),
    ]
    result = link_embeddings(
        with_conflicting_columns(create_metrics_table(spark, rows, VECTOR_SCHEMA))
    )
    assert_same_rows(
        result,
        [(i, 3, 10, i == 10) if 10 <= i < 14 else (i, 0, i, True) for i in range(16)],
    )


def test_handles_empty_input(spark):
    assert (
        link_embeddings(create_metrics_table(spark, [], VECTOR_SCHEMA)).collect() == []
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        link_embeddings(create_metrics_table(spark, [], VECTOR_SCHEMA), threshold=1.5)


def test_similar_embeddings_query_matches_brute_force(spark, large_crawl):
    embedding_rows = sorted(
        collect_rows(
            read_table(spark, large_crawl, "embeddings").select("vec_id", "embedding")
        )
    )
    assert_same_rows(
        similar_embeddings(spark, large_crawl),
        cluster_by_brute_force(np.array([vector for _, vector in embedding_rows])),
    )
