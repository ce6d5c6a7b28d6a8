"""Cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each vector is randomly rotated and hashed to the nearest signed axis. The next-nearest axes give
the multi-probe buckets most likely to contain its neighbours.
"""

import math
from dataclasses import dataclass

import numpy as np

ROTATION_ROUNDS = 3
# Number of random pairs, exactly at the similarity threshold, hashed to estimate the required table count.
TRIAL_PAIRS = 2_000


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The row count must be a power of two."""
    for _ in range(len(matrix).bit_length() - 1):
        matrix = np.concatenate(
            [matrix[0::2] + matrix[1::2], matrix[0::2] - matrix[1::2]]
        )
    return matrix * len(matrix) ** -0.5


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH with ``2 ** n_bits`` buckets per hash table and ``n_probes`` probes per vector."""

    n_bits: int
    n_probes: int
    seed: int

    def probes(self, vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return each vector's probe sequence: its primary bucket, followed by the next-best buckets."""
        n_vectors, dim = vectors.shape
        matrix = np.zeros(
            (max(2 ** math.ceil(math.log2(dim)), 16), n_vectors), np.float32
        )
        matrix[:dim] = vectors.T
        rng = np.random.default_rng([self.seed, table_index])
        buckets = np.zeros((n_vectors, 1), np.int64)
        costs = np.zeros((n_vectors, 1), np.float32)
        bits_per_hash = len(matrix).bit_length()
        for bits_used in range(0, self.n_bits, bits_per_hash):
            for signs in rng.choice(
                np.float32([-1, 1]), (ROTATION_ROUNDS, len(matrix), 1)
            ):
                matrix = hadamard_transform(matrix * signs)
            n_bits = min(bits_per_hash, self.n_bits - bits_used)
            rotated = np.ascontiguousarray(matrix[: 2 ** (n_bits - 1)].T)
            scores = np.concatenate([rotated, -rotated], axis=1)
            axes = np.argsort(-scores, axis=1)[:, : self.n_probes]
            scores = np.take_along_axis(scores, axes, axis=1)
            buckets = (buckets[:, :, None] << n_bits | axes[:, None, :]).reshape(
                n_vectors, -1
            )
            costs = (
                costs[:, :, None] + (scores[:, :1] - scores)[:, None, :] ** 2
            ).reshape(n_vectors, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            buckets = np.take_along_axis(buckets, best, axis=1)
            costs = np.take_along_axis(costs, best, axis=1)
        return buckets

    def tables_needed(self, dim: int, cosine: float, recall: float) -> int:
        """Estimate the number of hash tables needed to reach ``recall`` for pairs with this cosine similarity."""
        left, normal = np.random.default_rng(self.seed).normal(
            size=(2, TRIAL_PAIRS, max(dim, 2))
        )
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        normal -= left * (left * normal).sum(axis=1, keepdims=True)
        right = cosine * left + math.sqrt(1 - cosine**2) * normal / np.linalg.norm(
            normal, axis=1, keepdims=True
        )
        n_tables = 0
        while len(left) > (1 - recall) * TRIAL_PAIRS:
            left_probes = self.probes(left, n_tables)
            right_probes = self.probes(right, n_tables)
            missed = ~(
                (left_probes == right_probes[:, :1])
                | (right_probes == left_probes[:, :1])
            ).any(axis=1)
            left = left[missed]
            right = right[missed]
            n_tables = n_tables + 1
        return n_tables
