"""Task-level ALS routines that solve one block of ratings as batches of small ridge regressions.

An id with n ratings gets the vector x that minimises ``reg * n * |x|^2`` plus its squared errors.
All vectors that one task sends to one block are shuffled as a single row, a *message*, with each
vector serialised as raw bytes. This is several times cheaper than one row and array per vector.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtally.functions.vectors import from_matrix

# A popular product's vector is replicated to every block, so limit the number of copies per batch.
COPIES_PER_STEP = 200_000


def build_factor_messages(factors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield messages that route each vector to the blocks listed in its ``readers`` column."""
    matrix = factors["features"].flatten().to_numpy().reshape(len(factors), -1)
    vector_bytes = pa.array(
        matrix.view(f"V{matrix[0].nbytes}").ravel().tolist(), pa.binary()
    )
    source_rows = pc.list_parent_indices(factors["readers"]).to_numpy()
    destinations = np.stack(
        [
            factors["readers"].flatten().to_numpy(),
            factors["model"].to_numpy()[source_rows],
        ]
    )
    by_destination = np.lexsort(destinations)
    for batch_start in range(0, len(source_rows), COPIES_PER_STEP):
        batch_indices = by_destination[batch_start : batch_start + COPIES_PER_STEP]
        starts = np.flatnonzero(
            np.diff(destinations[:, batch_indices], prepend=-1).any(axis=0)
        )
        offsets = np.append(starts, len(batch_indices)).astype(np.int32)
        blocks, models = destinations[:, batch_indices[starts]]
        yield pa.record_batch(
            {
                "block": blocks,
                "model": models,
                "ids": pa.ListArray.from_arrays(
                    offsets, factors["id"].take(source_rows[batch_indices])
                ),
                "vectors": pa.ListArray.from_arrays(
                    offsets, vector_bytes.take(source_rows[batch_indices])
                ),
            }
        )


def solve_from_sums(
    sums: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and squared errors from each id's summed outer products of (partner vector, rating)."""
    gram = sums[:, :-1, :-1]
    rhs = sums[:, :-1, -1]
    sum_squares = sums[:, -1, -1]
    ridge = penalties[:, None, None] * np.eye(gram.shape[-1])
    vectors = np.linalg.solve(gram + ridge, rhs[..., None])[..., 0]
    errors = sum_squares - (vectors * (rhs + penalties[:, None] * vectors)).sum(axis=1)
    return vectors, np.maximum(errors, 0)


def solve_from_rows(rows: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and squared errors for ids with the same number of (partner vector, rating) rows.

    Most ids have fewer ratings than the rank. These use the dual problem, which has one unknown
    per rating and is therefore smaller.
    """
    n_ids, n_ratings, width = rows.shape
    if n_ratings >= width:
        return solve_from_sums(rows.mT @ rows, np.full(n_ids, penalty))
    partner_vectors = rows[..., :-1]
    ratings = rows[..., -1:]
    duals = np.linalg.solve(
        partner_vectors @ partner_vectors.mT + penalty * np.eye(n_ratings), ratings
    )
    return (duals.mT @ partner_vectors)[:, 0], penalty**2 * np.square(duals).sum(
        axis=(1, 2)
    )


class Block:
    """The ratings of one block and model, grouped by id and joined to the other side's (partner) vectors."""

    def __init__(self, block: pa.Table, messages: pa.Table, dtype: type[np.floating]):
        ratings = pa.RecordBatch.from_struct_array(
            block["ratings"].combine_chunks().flatten()
        )
        ids = ratings["id"].dictionary_encode()
        self._codes = ids.indices.to_numpy().astype(np.int64)
        self._counts = np.bincount(self._codes)
        self._starts = np.cumsum(self._counts) - self._counts
        model = pa.repeat(block["model"][0], len(self._counts))
        self._identity = {
            "model": model,
            "id": ids.dictionary,
            "n_ratings": self._counts,
        }

        partner_ids = pc.list_flatten(messages["ids"])
        vector_bytes = b"".join(pc.list_flatten(messages["vectors"]).to_numpy())
        self._vectors = np.frombuffer(vector_bytes, dtype).reshape(len(partner_ids), -1)

        by_id = np.argsort(self._codes)
        self._partners = pc.index_in(ratings["partner"], partner_ids).to_numpy()[by_id]
        self._ratings = ratings["rating"].to_numpy()[by_id]
        self._partner_blocks = ratings["partner_block"].to_numpy()

    def _rows(self, id_codes: np.ndarray, n_ratings: int) -> np.ndarray:
        """Return double-precision (partner vector, rating) rows for ids that each have ``n_ratings`` ratings."""
        positions = self._starts[id_codes, None] + np.arange(n_ratings)
        return np.concatenate(
            [self._vectors[self._partners[positions]], self._ratings[positions, None]],
            axis=-1,
        )

    def _readers(self) -> pa.Array:
        """Return, for each id, the other side's blocks that need its vector."""
        pairs = np.sort(self._codes << 32 | self._partner_blocks)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        offsets = np.searchsorted(pairs >> 32, np.arange(len(self._counts) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pairs.astype(np.int32)
        )

    def solved(self, reg: float) -> pa.RecordBatch:
        """Solve for each id's vector and return it with the same dtype as the partner vectors."""
        vectors = np.empty(
            (len(self._counts), self._vectors.shape[1]), self._vectors.dtype
        )
        errors = np.empty(len(self._counts))
        for n_ratings in np.unique(self._counts):
            id_codes = np.flatnonzero(self._counts == n_ratings)
            vectors[id_codes], errors[id_codes] = solve_from_rows(
                self._rows(id_codes, n_ratings), reg * n_ratings
            )
        solution = {
            "features": from_matrix(vectors),
            "squared_error": errors,
            "readers": self._readers(),
        }
        return pa.record_batch(self._identity | solution)

    def summed(self) -> pa.RecordBatch:
        """Return partial sums for :func:`solve_from_sums`, for ids whose ratings span several blocks."""
        rows_per_id = (
            self._rows(np.array([i]), n_ratings)[0]
            for i, n_ratings in enumerate(self._counts)
        )
        sums = np.stack([(rows.T @ rows).ravel() for rows in rows_per_id])
        return pa.record_batch(self._identity | {"sums": from_matrix(sums)})
