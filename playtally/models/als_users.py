"""Task-level ALS routines that process user blocks against broadcast product factors.

A product's normal equations are the summed outer products of its (user vector, rating) rows. A task
pre-aggregates that sum for popular products, and sends raw rows for rare ones, where they are smaller.
Messages are grouped by ``lane``, the reduce-side bucket in which an id is solved.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtally.functions.vectors import from_matrix
from playtally.models.als_blocks import solve_from_rows, solve_from_sums

MESSAGE_SCHEMA = "lane int, places binary, sums binary, vectors binary, ratings binary"
# Limits the partial sums buffered per task. A product past this cutoff has under 1 / MAX_SUMMED_IDS of the ratings.
MAX_SUMMED_IDS = 8192
# Ratings solved per batch, sized so that their vectors stay in the CPU cache.
_STEP_RATINGS = 2048


def _iter_runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Iterate over the (value, start, end) of each run of equal values."""
    starts = np.flatnonzero(np.diff(values, prepend=values[:1] - 1))
    return zip(
        values[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(values)]
    )


def _to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class Roster:
    """An index of (``model``, ``id``, ``n_ratings``) rows. All tasks refer to an id by its row index (``place``)."""

    table: pa.Table
    spans: Mapping[int, slice]

    @classmethod
    def of(cls, table: pa.Table) -> "Roster":
        table = table.sort_by(
            [("model", "ascending"), ("n_ratings", "descending"), ("id", "ascending")]
        )
        return cls(
            table,
            {
                model: slice(start, end)
                for model, start, end in _iter_runs(table["model"].to_numpy())
            },
        )

    def __len__(self) -> int:
        return len(self.table)

    @property
    def counts(self) -> np.ndarray:
        return self.table["n_ratings"].to_numpy()

    def places(self, models: pa.ChunkedArray, ids: pa.ChunkedArray) -> np.ndarray:
        """Return the row index of each (model, id), or -1 if it is not found."""
        models = models.to_numpy()
        indices = np.full(len(ids), -1)
        for model, span in self.spans.items():
            if len(rows := np.flatnonzero(models == model)):
                local_indices = pc.index_in(
                    ids.take(rows), self.table["id"][span].combine_chunks()
                )
                indices[rows] = (
                    pc.add(local_indices, span.start).fill_null(-1).to_numpy()
                )
        return indices

    def vector_table(self, vectors: np.ndarray, errors: np.ndarray) -> pa.Table:
        return self.table.append_column("features", from_matrix(vectors)).append_column(
            "squared_error", [errors]
        )

    def worth_summing(self, n_tasks: int, vectors: np.ndarray) -> np.ndarray:
        """Flag ids whose raw rows would take more bytes than a partial sum from each task handling their model."""
        width = vectors.shape[1] + 1
        counts = self.counts
        is_summed = np.full(len(self), False)
        rows_per_sum = 4 * width * (width + 1) / (vectors[0].nbytes + 16)
        for span in self.spans.values():
            n_model_tasks = max(n_tasks * counts[span].sum() / counts.sum(), 1)
            is_summed[span][:MAX_SUMMED_IDS] = (
                counts[span][:MAX_SUMMED_IDS] > n_model_tasks * rows_per_sum
            )
        return is_summed


@dataclass(frozen=True)
class FixedFactors:
    """The product and hot-user factors held fixed while solving users, in :class:`Roster` order."""

    products: np.ndarray
    hot_users: np.ndarray
    reg: float


class UserBlock:
    """One block of a model's ratings, grouped by user, with users sorted by ascending rating count."""

    COLUMNS = (
        "_task int, _block long, model int, ids binary, users binary, ratings binary"
    )

    def __init__(self, row: pa.RecordBatch):
        self._row = row
        self._counts, self._hot_places = (
            column.to_numpy() for column in self._table("users").columns
        )
        self.products, self.ratings = (
            column.to_numpy() for column in self._table("ratings").columns
        )

    @staticmethod
    def packed(rows: pa.Table, products: Roster, hot_users: Roster) -> pa.Table:
        """Serialise a block's (``model``, ``user``, ``product``, ``rating``) rows into one row of :attr:`COLUMNS`."""
        users = rows["user"].combine_chunks().dictionary_encode()
        codes = users.indices.to_numpy()
        counts = np.bincount(codes)
        by_count = np.argsort(counts, kind="stable")
        by_user = np.argsort(counts[codes] << 32 | codes)
        ids = users.dictionary.take(by_count)
        product_idx = products.places(rows["model"], rows["product"])
        tables = {
            "ids": {"id": ids},
            "users": {
                "n_ratings": counts[by_count].astype(np.int32),
                "hot_place": hot_users.places(rows["model"][: len(ids)], ids).astype(
                    np.int32
                ),
            },
            "ratings": {
                "place": product_idx[by_user].astype(np.int32),
                "rating": rows["rating"].to_numpy()[by_user],
            },
        }
        keys = {name: rows[name][:1] for name in ("_task", "_block", "model")}
        return pa.table(
            keys
            | {name: [_to_bytes(pa.table(columns))] for name, columns in tables.items()}
        )

    @classmethod
    def each(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["UserBlock"]:
        for batch in batches:
            for i in range(len(batch)):
                yield cls(batch.slice(i, 1))

    def _table(self, column: str) -> pa.Table:
        return pa.ipc.open_stream(self._row[column][0].as_buffer()).read_all()

    def raters(self) -> np.ndarray:
        """Return each rating's user as a row index into :meth:`vectors`."""
        return np.repeat(np.arange(len(self._counts)), self._counts)

    def places(self, pairs: pa.Table, hot_users: Roster) -> np.ndarray:
        """Return each user's row index into :meth:`vectors` followed by all hot-user vectors, or -1 if not found."""
        local_indices = (
            pc.index_in(pairs["user"], self._table("ids")["id"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        hot_indices = hot_users.places(pairs["model"], pairs["user"])
        return np.where(hot_indices < 0, local_indices, len(self._counts) + hot_indices)

    def _solved(self, fixed: FixedFactors) -> tuple[np.ndarray, np.ndarray]:
        rank = fixed.products.shape[1]
        errors = np.empty(len(self._counts))
        vectors = np.empty((len(self._counts), rank), fixed.products.dtype)
        ends = np.cumsum(self._counts)
        for n_ratings, start, end in _iter_runs(self._counts):
            for low, high in pairwise(
                [*range(start, end, max(_STEP_RATINGS // n_ratings, 1)), end]
            ):
                span = slice(ends[low] - n_ratings, ends[high - 1])
                rows = np.concatenate(
                    [
                        fixed.products.take(self.products[span], 0),
                        self.ratings[span, None],
                    ],
                    axis=1,
                )
                solution = solve_from_rows(
                    rows.reshape(-1, n_ratings, rank + 1), fixed.reg * n_ratings
                )
                vectors[low:high], errors[low:high] = solution
        return vectors, errors

    def vectors(self, fixed: FixedFactors) -> np.ndarray:
        """Solve for each user's vector and return it with the same dtype as the product vectors."""
        (vectors, _), is_hot = self._solved(fixed), self._hot_places >= 0
        vectors[is_hot] = fixed.hot_users[self._hot_places[is_hot]]
        return vectors

    def vector_table(self, fixed: FixedFactors) -> pa.Table:
        """Return this block's solved factor table, excluding hot users, whose ratings span several blocks."""
        model = pa.repeat(self._row["model"][0], len(self._counts))
        counts = self._counts.astype(np.int64)
        id_columns = {
            "model": model,
            "id": self._table("ids")["id"],
            "n_ratings": counts,
        }
        vectors, errors = self._solved(fixed)
        solution = {"features": from_matrix(vectors), "squared_error": errors}
        return pa.table(id_columns | solution).filter(self._hot_places < 0)


def _partition_messages(n_lanes: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Partition the columns by lane and serialise them as raw bytes, one message per lane."""
    lanes = columns["places"] % n_lanes
    order = np.argsort(lanes)
    rows_by_lane = {
        lane: order[start:end] for lane, start, end in _iter_runs(lanes[order])
    }
    messages = {"lane": pa.array(list(rows_by_lane), pa.int32())}
    for name in ("places", "sums", "vectors", "ratings"):
        values = [
            columns[name][rows].tobytes() if name in columns else None
            for rows in rows_by_lane.values()
        ]
        messages[name] = pa.array(values, pa.binary())
    return pa.record_batch(messages)


def build_equation_messages(
    chunks: Iterable[tuple], is_summed: np.ndarray, n_lanes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial normal equations for the ids of a :class:`Roster`, partitioned by lane.

    Each chunk is a tuple of (id index per rating, partner vectors, partner vector index per rating, ratings).
    """
    sums = {}

    def flush() -> pa.RecordBatch:
        messages = _partition_messages(
            n_lanes, places=np.array(list(sums)), sums=np.stack(list(sums.values()))
        )
        sums.clear()
        return messages

    for indices, vectors, partner_idx, ratings in chunks:
        indices = indices.astype(np.int64)
        width = vectors.shape[1] + 1
        if len(rare := np.flatnonzero(~is_summed[indices])):
            yield _partition_messages(
                n_lanes,
                places=indices[rare],
                vectors=vectors[partner_idx[rare]],
                ratings=ratings[rare],
            )
        popular = np.flatnonzero(is_summed[indices])
        order = np.sort(indices[popular] << 32 | popular).astype(np.int32)
        partner_idx = partner_idx[order]
        ratings = ratings[order, None]
        tril_indices = np.flatnonzero(np.tri(width))
        for index, start, end in _iter_runs(indices[order]):
            rows = np.concatenate(
                [vectors.take(partner_idx[start:end], 0), ratings[start:end]], axis=1
            )
            if index not in sums and len(sums) == MAX_SUMMED_IDS:
                yield flush()
            sums[index] = (rows.T @ rows).take(tril_indices) + sums.get(index, 0)
    if sums:
        yield flush()


def solve_equation_messages(
    messages: pa.Table, penalties: np.ndarray, rank: int, vector_dtype: np.dtype
) -> pa.Table:
    """Solve one lane's normal equations and return each id's ``place``, ``features`` and ``squared_error``."""

    def decode(kind: str, column: str, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(
            b"".join(messages[column].filter(messages[kind].is_valid()).to_numpy()),
            dtype,
        )

    def iter_solutions() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        tril_rows, tril_cols = np.tril_indices(rank + 1)
        indices, codes = np.unique(
            decode("sums", "places", np.int64), return_inverse=True
        )
        totals = np.zeros((len(indices), len(tril_rows)))
        sums = np.empty((len(indices), rank + 1, rank + 1))
        for code, partial_sum in zip(
            codes, decode("sums", "sums", np.float64).reshape(-1, len(tril_rows))
        ):
            totals[code] += partial_sum
        sums[:, tril_rows, tril_cols] = sums[:, tril_cols, tril_rows] = totals
        yield indices, *solve_from_sums(sums, penalties[indices])

        raw_indices = decode("ratings", "places", np.int64)
        ratings = decode("ratings", "ratings", np.float64)
        vectors = decode("ratings", "vectors", vector_dtype).reshape(-1, rank)
        order = np.argsort(raw_indices)
        indices, starts, counts = np.unique(
            raw_indices[order], return_index=True, return_counts=True
        )
        for n_ratings in np.unique(counts):
            group = np.flatnonzero(counts == n_ratings)
            positions = order[starts[group, None] + np.arange(n_ratings)]
            rows = np.concatenate(
                [vectors[positions], ratings[positions, None]], axis=-1
            )
            yield indices[group], *solve_from_rows(rows, penalties[indices[group[0]]])

    indices, vectors, errors = map(np.concatenate, zip(*iter_solutions()))
    return pa.table(
        {"place": indices, "features": from_matrix(vectors), "squared_error": errors}
    )
