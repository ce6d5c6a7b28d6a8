"""Approximate top-k product search: each user is scored only against their top-ranked cells (product clusters).

Each catalogue shard is clustered in its own task, so the number of cells grows with the catalogue.
Each tile then runs an exact search on a sample of its users to calibrate how many cells must be probed
to reach the target recall. The less clustered the vectors are, the more probes are needed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playtally.functions.vectors import to_matrix
from playtally.models.recommender import Recommender
from playtally.models.top_products import FOUND_COLUMNS, ProductSearch

CLUSTERING_STEPS = 4
# Each tile runs an exact search on TRIAL_FACTOR * sqrt(n_users) of its users.
TRIAL_FACTOR = 2
# Number of scores held in memory per batch.
SCORES_PER_STEP = 2**23


def _cluster(products: pa.Table) -> pa.Table:
    """Cluster a shard into about sqrt(n_products) cells with k-means and return one row per cell."""
    products = products.sort_by("product_index")
    vectors = to_matrix(products["features"])
    scaled = (vectors / (np.abs(vectors).max() or 1)).astype(np.float32)
    centroids = np.random.default_rng(0).permutation(scaled)[: math.isqrt(len(scaled))]
    for _ in range(CLUSTERING_STEPS):
        blocks, half_sq_norms = (
            np.split(scaled, range(4096, len(scaled), 4096)),
            np.square(centroids).sum(axis=1) / 2,
        )
        assignments = np.concatenate(
            [(block @ centroids.T - half_sq_norms).argmax(axis=1) for block in blocks]
        )
        order = np.argsort(assignments, kind="stable")
        _, starts, sizes = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        centroids = np.add.reduceat(scaled[order], starts) / sizes[:, None].astype(
            np.float32
        )

    def group_by_cell(column: str) -> pa.Array:
        return pa.ListArray.from_arrays(
            [*starts.tolist(), len(order)],
            products[column].take(order).combine_chunks(),
        )

    matrices = [matrix.tobytes() for matrix in np.split(vectors[order], starts[1:])]
    list_columns = {
        name: group_by_cell(name) for name in ("product_id", "product_index")
    }
    return pa.table(
        {"shard": products["shard"][: len(starts)], "matrix": matrices, **list_columns}
    )


@dataclass(frozen=True)
class _Cells:
    """Inverted file (IVF) index of one shard's products, stored contiguously by cell."""

    products: pa.Table
    cell_of: np.ndarray
    starts: np.ndarray
    matrices: list[np.ndarray]
    centres: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Cells":
        rows = rows.take(pc.sort_indices(pc.list_element(rows["product_index"], 0)))
        sizes = pc.list_value_length(rows["product_index"]).to_numpy()
        matrices = [
            np.frombuffer(data).reshape(size, -1)
            for data, size in zip(rows["matrix"].to_pylist(), sizes)
        ]
        # Estimate the maximum deviation of a cell's products from its centroid along any one direction.
        radii = np.sqrt(
            2 * np.log(sizes) * [matrix.var(axis=0).mean() for matrix in matrices]
        )
        products = pa.table(
            {
                name: pc.list_flatten(rows[name])
                for name in ("product_id", "product_index")
            }
        )
        centroids = np.array([matrix.mean(axis=0) for matrix in matrices])
        assignments = np.repeat(np.arange(len(sizes)), sizes)
        return cls(
            products,
            assignments,
            np.append(0, sizes.cumsum()),
            matrices,
            centroids,
            radii,
        )

    def depths(self, users: pa.Table) -> np.ndarray:
        """Rank the cells for each user by estimated maximum score, with 0 for the best cell."""
        vectors = to_matrix(users["features"])
        cell_scores = vectors @ self.centres.T + np.outer(
            np.linalg.norm(vectors, axis=1), self.reach
        )
        cell_ranks = np.empty(cell_scores.shape, np.int32)
        np.put_along_axis(
            cell_ranks,
            np.argsort(-cell_scores, axis=1),
            np.arange(len(self.centres)),
            axis=1,
        )
        return cell_ranks

    def best(
        self, users: pa.Table, probe_mask: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return (user, product, score, rank) arrays of each user's top ``k`` unreviewed products in probed cells."""
        vectors = to_matrix(users["features"])
        indexes = self.products["product_index"]
        reviewed = pc.index_in(pc.list_flatten(users["reviewed"]), indexes)
        reviewers = (
            pc.list_parent_indices(users["reviewed"])
            .filter(reviewed.is_valid())
            .to_numpy()
        )
        reviewed = reviewed.drop_null().to_numpy()
        reviewed_cells = np.where(
            probe_mask[reviewers, self.cell_of[reviewed]], self.cell_of[reviewed], -1
        )

        scored_cells = []
        max_scores = np.full((len(users), max(len(self.matrices), k)), -np.inf)
        for cell, matrix in enumerate(self.matrices):
            cell_users = np.flatnonzero(probe_mask[:, cell])
            excluded = reviewed_cells == cell
            scores = matrix @ vectors[cell_users].T
            scores[
                reviewed[excluded] - self.starts[cell],
                np.searchsorted(cell_users, reviewers[excluded]),
            ] = -np.inf
            max_scores[cell_users, cell] = scores.max(axis=0)
            scored_cells.append((cell_users, scores))

        # At least k products reach the k-th highest per-cell maximum, so lower scores can be pruned.
        thresholds = np.maximum(
            np.partition(max_scores, -k)[:, -k], np.finfo(np.float64).min
        )
        candidates = []
        for cell, (cell_users, scores) in enumerate(scored_cells):
            eligible = np.flatnonzero(
                max_scores[cell_users, cell] >= thresholds[cell_users]
            )
            rows, cols = np.nonzero(
                scores[:, eligible] >= thresholds[cell_users[eligible]]
            )
            candidates.append(
                (
                    cell_users[eligible[cols]],
                    self.starts[cell] + rows,
                    scores[rows, eligible[cols]],
                )
            )
        user_pos, product_pos, scores = map(np.concatenate, zip(*candidates))
        order = np.lexsort((indexes.to_numpy()[product_pos], -scores, user_pos))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            user_pos[order], user_pos[order]
        )
        order = order[ranks <= k]
        return user_pos[order], product_pos[order], scores[order], ranks[ranks <= k]


def _probe_tile(
    users: pa.Table, cell_rows: pa.Table, k: int, recall: float
) -> pa.Table:
    cells, users, results = _Cells.of(cell_rows), users.sort_by("username"), []
    n_cells = len(cells.matrices)
    sizes = np.diff(cells.starts)

    def search_batch(batch_pos: np.ndarray, n_probes: int) -> np.ndarray:
        """Append these users' top products to ``results`` and return the rank of each product's cell for its user."""
        batch = users.take(batch_pos)
        cell_ranks = cells.depths(batch)
        user_pos, product_pos, scores, ranks = cells.best(
            batch, cell_ranks < n_probes, k
        )
        needs_more_probes = (np.bincount(user_pos, minlength=len(batch)) < k) & (
            n_probes < n_cells
        )
        columns = {
            "username": batch["username"].take(user_pos),
            "place": ranks.astype(np.int32),
            "product_id": cells.products["product_id"].take(product_pos),
            "product_index": cells.products["product_index"].take(product_pos),
            "score": scores,
            "n_scored": ((cell_ranks < n_probes) @ sizes)[user_pos],
        }
        results.append(pa.table(columns).filter(~needs_more_probes[user_pos]))
        if needs_more_probes.any():
            search_batch(batch_pos[needs_more_probes], 2 * n_probes)
        return cell_ranks[user_pos, cells.cell_of[product_pos]]

    sample, remaining = np.split(
        np.random.default_rng(0).permutation(len(users)),
        [TRIAL_FACTOR * math.isqrt(len(users))],
    )
    n_probes = 1 + math.ceil(
        np.quantile(np.append(search_batch(sample, n_cells), 0), recall)
    )
    batch_size = max(SCORES_PER_STEP // (n_probes * int(sizes.max()) + n_cells), 16)
    for start in range(0, len(remaining), batch_size):
        search_batch(remaining[start : start + batch_size], n_probes)
    return pa.concat_tables(results).combine_chunks()


def probed_scores(search: ProductSearch, k: int, recall: float) -> DataFrame:
    """Approximate :meth:`ProductSearch.scores`. ``n_scored`` counts the products scored per user and shard."""
    cells = (
        search.sharded_products()
        .groupBy("shard")
        .applyInArrow(
            _cluster,
            "shard long, matrix binary, product_id array<string>, product_index array<long>",
        )
    )
    schema = f"{FOUND_COLUMNS}, n_scored long"
    return search.in_tiles(
        cells,
        lambda users, cell_rows: _probe_tile(users, cell_rows, k, recall),
        schema,
        k,
    )


def approx_top_products(
    model: Recommender, reviews: DataFrame, k: int = 10, recall: float = 0.97
) -> DataFrame:
    """Approximate :func:`playtally.models.top_products.top_products` at roughly the given ``recall``.

    Users with too few unreviewed candidates are retried with more probes, so every list has its full length.
    """
    search = ProductSearch.of(model, reviews)
    return search.in_hours(probed_scores(search, k, recall))
