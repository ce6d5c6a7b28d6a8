"""Alternating least squares that keeps user factors local to their task.

This requires product factors that are small enough to broadcast. The ratings are partitioned once,
by user. In each iteration a task solves its users and immediately adds their ratings to the products'
normal equations, so shuffle size scales with the number of products and tasks rather than ratings.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from playtally.functions.vectors import from_matrix
from playtally.models.als_factors import Factors, random_features
from playtally.models.als_users import (
    MESSAGE_SCHEMA,
    FixedFactors,
    Roster,
    UserBlock,
    build_equation_messages,
    solve_equation_messages,
)
from playtally.operators.joins import Lookup, cogroup_blocks, shuffle_join
from playtally.operators.tables import union_with_labels
from playtally.scratch import materialize
from playtally.session import rows_per_task, task_slots

# Both are multiples of rows_per_task. Each task shuffles its own partial sums per product, so use few, large tasks.
BLOCK_SHARES = 3
TASK_SHARES = 200
_BATCH_ROWS = 10_000
_BUCKETS_PER_SHARE = 8

MessageFn = Callable[[Iterable[pa.RecordBatch], int], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class ResidentFactors(Factors):
    """Factors plus broadcasts of the last user step's inputs and of the resulting product vectors."""

    fixed: Broadcast
    solved: Broadcast
    users_where: Callable[[str], DataFrame]
    layout: "ResidentUsers"

    def of_models(self, condition: str) -> Factors:
        return Factors(self.users_where(condition), self.products.filter(condition))


def _find_hot_users(ratings: DataFrame, n_ratings: int, threshold: int) -> Roster:
    """Return the users with more than ``threshold`` ratings.

    A hot user's hash bucket also exceeds the threshold, so counting buckets first keeps most users out of the shuffle.
    """
    bucket_expr = f"pmod(xxhash64(model, user), {math.ceil(_BUCKETS_PER_SHARE * n_ratings / threshold)})"
    bucketed = ratings.select(
        "model", F.col("user").alias("id"), expr(f"{bucket_expr} AS bucket")
    )
    hot_buckets = bucketed.groupBy("bucket").count().filter(f"count > {threshold}")
    candidates = bucketed.join(F.broadcast(hot_buckets), "bucket", "semi").groupBy(
        "model", "id"
    )
    return Roster.of(
        candidates.agg(expr("count(*) AS n_ratings"))
        .filter(f"n_ratings > {threshold}")
        .toArrow()
    )


def _flag_hot_users(df: DataFrame, hot_users: Roster) -> DataFrame:
    if not len(hot_users):
        return df.withColumn("_is_hot", lit(False))
    hot_df = df.sparkSession.createDataFrame(hot_users.table).selectExpr(
        "model", "id AS user", "true AS _is_hot"
    )
    return df.join(F.broadcast(hot_df), ["model", "user"], "left")


def _assign_blocks(
    df: DataFrame, block_counts: Mapping[int, int], n_tasks: int
) -> DataFrame:
    """Add ``_block`` and ``_task`` by hashing the user. Rows with ``_is_hot`` are salted across their model's blocks.

    ``block_counts`` maps each model to its number of blocks. Tasks get consecutive blocks, so each handles few models.
    """

    def lookup_sql(values: Iterable[int], default: int) -> str:
        return f"coalesce(map({', '.join(f'{model}, {n}L' for model, n in zip(block_counts, values))})[model], {default})"

    offsets = np.cumsum([0, *block_counts.values()])
    key = "if(_is_hot, xxhash64(user, product, rating, spark_partition_id()), xxhash64(user))"
    df = df.withColumn(
        "_block",
        expr(
            f"{lookup_sql(offsets, 0)} + pmod({key}, {lookup_sql(block_counts.values(), 1)})"
        ),
    )
    return df.withColumn(
        "_task", expr(f"int(_block * {n_tasks} DIV {offsets[-1]})")
    ).drop("_is_hot")


@dataclass(frozen=True)
class ResidentUsers:
    """Ratings packed into ``blocks`` by user. The few hot users that span blocks are solved first and broadcast."""

    catalogue: DataFrame
    products: Broadcast
    hot_users: Broadcast
    blocks: DataFrame
    hot_ratings: DataFrame | None
    block_counts: Mapping[int, int]
    n_tasks: int
    user_type: str
    n_ratings: int
    reg: float

    @classmethod
    def of(cls, ratings: DataFrame, catalogue: Lookup, reg: float) -> "ResidentUsers":
        """Partition (``model``, ``user``, ``product``, ``rating``) rows, given each product's ``n_ratings``."""
        spark = ratings.sparkSession
        products = Roster.of(catalogue.table.toArrow())
        task_rows = rows_per_task(spark)
        slots = task_slots(spark)
        n_ratings = int(products.counts.sum())
        n_tasks = min(
            math.ceil(4 * n_ratings / task_rows),
            math.ceil(n_ratings / task_rows / TASK_SHARES / slots) * slots,
        )
        block_rows = min(
            BLOCK_SHARES * task_rows, n_ratings / n_tasks / min(len(products.spans), 3)
        )
        n_blocks = {
            model: math.ceil(products.counts[span].sum() / block_rows)
            for model, span in products.spans.items()
        }

        products_bc, hot_bc = map(
            spark.sparkContext.broadcast,
            (products, _find_hot_users(ratings, n_ratings, task_rows)),
        )
        flagged = _flag_hot_users(ratings, hot_bc.value)
        hot_ratings = None
        if len(hot_bc.value):
            hot_ratings = materialize(flagged.filter("_is_hot").select(ratings.columns))

        def pack(rows: pa.Table) -> pa.Table:
            return UserBlock.packed(rows, products_bc.value, hot_bc.value)

        partitioned = _assign_blocks(flagged, n_blocks, n_tasks).repartitionById(
            n_tasks, "_task"
        )
        blocks = materialize(
            partitioned.groupBy("_task", "_block").applyInArrow(pack, UserBlock.COLUMNS)
        )
        user_type = dict(ratings.dtypes)["user"]
        return cls(
            catalogue.table,
            products_bc,
            hot_bc,
            blocks,
            hot_ratings,
            n_blocks,
            n_tasks,
            user_type,
            n_ratings,
            reg,
        )

    def random_products(self, rank: int, seed: int) -> DataFrame:
        return self.catalogue.withColumn("features", random_features(rank, seed))

    def given_products(self, vectors: DataFrame) -> DataFrame:
        return shuffle_join(self.catalogue, vectors.select("id", "features"), "id")

    def _solve(
        self,
        source: DataFrame,
        id_index: Broadcast,
        n_lanes: int,
        message_fn: MessageFn,
        template: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Solve the equations sent by all tasks and return the vectors and squared errors in ``id_index`` order."""
        reg = self.reg
        rank = template.shape[1]
        dtype = template.dtype

        def solve_lane(lane_messages: pa.Table) -> pa.Table:
            return solve_equation_messages(
                lane_messages, reg * id_index.value.counts, rank, dtype
            )

        messages = source.mapInArrow(
            lambda batches: message_fn(batches, n_lanes), MESSAGE_SCHEMA
        )
        by_lane = messages.repartitionById(min(n_lanes, self.n_tasks), "lane").groupBy(
            "lane"
        )
        solved = by_lane.applyInArrow(
            solve_lane, "place long, features array<double>, squared_error double"
        )
        solved = solved.toArrow().sort_by("place")
        return (
            _to_matrix(solved["features"]).astype(dtype),
            solved["squared_error"].to_numpy(),
        )

    def _fixed(self, product_vectors: np.ndarray) -> tuple[Broadcast, np.ndarray]:
        """Solve the hot users. Return a broadcast of product and hot-user factors, and the hot users' squared errors."""
        products = self.products
        hot_users = self.hot_users
        broadcast = self.blocks.sparkSession.sparkContext.broadcast
        fixed = broadcast(FixedFactors(product_vectors, product_vectors[:0], self.reg))
        if self.hot_ratings is None:
            return fixed, np.empty(0)

        def build_messages(
            batches: Iterable[pa.RecordBatch], n_lanes: int
        ) -> Iterator[pa.RecordBatch]:
            def iter_chunks() -> Iterator[tuple]:
                for batch in batches:
                    user_indices = hot_users.value.places(batch["model"], batch["user"])
                    product_indices = products.value.places(
                        batch["model"], batch["product"]
                    )
                    yield user_indices, fixed.value.products, product_indices, batch[
                        "rating"
                    ].to_numpy()

            return build_equation_messages(
                iter_chunks(), np.full(len(hot_users.value), True), n_lanes
            )

        n_lanes = min(len(hot_users.value), self.n_tasks)
        hot_vectors, errors = self._solve(
            self.hot_ratings, hot_users, n_lanes, build_messages, product_vectors
        )
        return broadcast(replace(fixed.value, hot_users=hot_vectors)), errors

    def sweep(self, products: DataFrame, n_iterations: int = 1) -> ResidentFactors:
        """Run ALS from the given product factors. Each iteration solves all users, then all products."""
        if n_iterations < 1:
            raise ValueError("there must be at least one sweep")
        spark = products.sparkSession
        product_index = self.products.value
        initial = products.select("model", "id", "features").toArrow()
        _, order = np.unique(
            product_index.places(initial["model"], initial["id"]), return_index=True
        )
        vectors = _to_matrix(initial["features"])[order]
        if len(vectors) != len(product_index):
            raise ValueError("every rated product needs a vector to start from")
        is_summed = product_index.worth_summing(self.n_tasks, vectors)
        n_lanes = max(
            self.n_tasks,
            math.ceil(product_index.counts[~is_summed].sum() / rows_per_task(spark)),
        )
        for _ in range(n_iterations):
            fixed, hot_errors = self._fixed(vectors)
            message_fn = partial(_build_product_messages, fixed, is_summed)
            vectors, errors = self._solve(
                self.blocks.drop("ids"), self.products, n_lanes, message_fn, vectors
            )

        def solve_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in UserBlock.each(batches):
                yield from block.vector_table(fixed.value).to_batches(_BATCH_ROWS)

        def get_user_factors(condition: str) -> DataFrame:
            columns = f"model int, id {self.user_type}, n_ratings long, features {dict(products.dtypes)['features']}"
            blocks = self.blocks.filter(condition)
            if len(self.block_counts) > 1:
                # Each model occupies few partitions. Repartition its ratings, which are far smaller than its factors.
                blocks = blocks.repartitionById(
                    self.n_tasks, expr(f"int(_block % {self.n_tasks})")
                )
            user_factors = blocks.mapInArrow(
                solve_users, f"{columns}, squared_error double"
            )
            if self.hot_ratings is None:
                return user_factors
            hot_factors = self.hot_users.value.vector_table(
                fixed.value.hot_users, hot_errors
            )
            return user_factors.union(
                spark.createDataFrame(hot_factors).filter(condition)
            )

        product_factors = spark.createDataFrame(
            product_index.vector_table(vectors, errors)
        )
        solved = spark.sparkContext.broadcast(vectors)
        return ResidentFactors(
            get_user_factors("true"),
            product_factors,
            fixed,
            solved,
            get_user_factors,
            self,
        )

    def scores(
        self, pairs: DataFrame, label_col: str, fits: Mapping[int, ResidentFactors]
    ) -> DataFrame:
        """Score each (``model``, ``user``, ``product``, ``rating``) row once per fit, labelled in ``label_col``.

        The pairs are shuffled to their users' blocks, which moves far less data than one vector per pair.
        """
        scored = materialize(self._scored(pairs, fits.values()))
        score_cols = {
            key: expr(f"if(_known, _scores[{i}], NULL) AS score")
            for i, key in enumerate(fits)
        }
        return union_with_labels(
            label_col,
            {
                key: scored.select(*pairs.columns, col)
                for key, col in score_cols.items()
            },
        )

    def can_place(self, pairs: DataFrame) -> bool:
        """Check if ids alone determine the block. Requires one model and matching id types, so that hashes agree."""
        id_types = {
            ("user", self.user_type),
            ("product", dict(self.catalogue.dtypes)["id"]),
        }
        return len(self.block_counts) == 1 and id_types <= set(pairs.dtypes)

    def known_pairs(self, pairs: DataFrame, fit: ResidentFactors) -> DataFrame:
        """Score each distinct (``user``, ``product``) pair that has both vectors. Requires :meth:`can_place`.

        However often a user appears, their block receives at most one pair for them per catalogue product.
        """
        catalogue = self.catalogue.selectExpr("model", "id AS product")
        matched_pairs = pairs.select("user", "product").join(
            F.broadcast(catalogue), "product"
        )
        unique_pairs = (
            matched_pairs.filter(F.col("user").isNotNull())
            .distinct()
            .withColumn("rating", lit(0.0))
        )
        return (
            self._scored(unique_pairs, [fit])
            .filter("_known")
            .select("user", "product", expr("_scores[0] AS score"))
        )

    def _scored(self, pairs: DataFrame, fits: Iterable[ResidentFactors]) -> DataFrame:
        products = self.products
        hot_users = self.hot_users
        broadcasts = [(fit.fixed, fit.solved) for fit in fits]

        def score_block(rows: pa.Table, packed: pa.Table) -> pa.Table:
            block = next(UserBlock.each(packed.to_batches()), None)
            user_idx = (
                block.places(rows, hot_users.value) if block else np.full(len(rows), -1)
            )
            product_idx = products.value.places(rows["model"], rows["product"])
            is_known = (user_idx >= 0) & (product_idx >= 0)
            scores = np.zeros((len(rows), len(broadcasts)))
            for i, (fixed, solved) in enumerate(broadcasts if is_known.any() else []):
                vectors = np.concatenate(
                    [block.vectors(fixed.value), fixed.value.hot_users]
                )[user_idx[is_known]]
                scores[is_known, i] = np.einsum(
                    "ij,ij->i",
                    vectors,
                    solved.value[product_idx[is_known]],
                    dtype=np.float64,
                )
            return rows.append_column("_known", pa.array(is_known)).append_column(
                "_scores", from_matrix(scores)
            )

        assigned = _assign_blocks(
            _flag_hot_users(pairs, hot_users.value), self.block_counts, self.n_tasks
        )
        schema = assigned.selectExpr(
            "*", "NULL::boolean AS _known", "NULL::array<double> AS _scores"
        ).schema
        return cogroup_blocks(
            assigned, self.blocks, self.n_tasks, "_task", "_block"
        ).applyInArrow(score_block, schema)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _build_product_messages(
    fixed: Broadcast,
    is_summed: np.ndarray,
    batches: Iterable[pa.RecordBatch],
    n_lanes: int,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        (block.products, block.vectors(fixed.value), block.raters(), block.ratings)
        for block in UserBlock.each(batches)
    )
    return build_equation_messages(chunks, is_summed, n_lanes)
