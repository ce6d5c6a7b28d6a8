"""Alternating least squares: user and product factors whose dot products approximate the ratings.

MLlib's ``ALS`` solves the same problem, but it has no warm start, supports only 32-bit ids, and
sends all ratings of an id to one task. Here the ratings are partitioned into blocks of bounded
size, once by user and once by product, and each half-iteration is one cogroup of each block with
the factors that its ratings reference. A hot id that does not fit in one block is salted across
several, and its partial normal equations are summed before solving.

This shuffles about one vector per rating per iteration, so :func:`partition_ratings` uses it only
when the catalogue is too large to broadcast, and otherwise uses :mod:`playtally.models.als_resident`.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
)

from playtally.functions.vectors import from_matrix, to_matrix
from playtally.models.als_blocks import Block, build_factor_messages, solve_from_sums
from playtally.models.als_factors import Factors, random_features
from playtally.models.als_resident import ResidentUsers
from playtally.operators.joins import Lookup, cogroup_blocks, shuffle_join
from playtally.operators.skew import FrequentKeys
from playtally.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)
from playtally.session import (
    broadcast_bytes,
    parallel_map,
    run_in_parallel,
    rows_per_task,
    num_shuffle_partitions,
    task_slots,
)

RANK = 50
REGULARIZATION = 0.1
N_ITERATIONS = 5
# Iterations between checkpoints. Bounds the query plan depth and the recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 5

BlockFn = Callable[[Block], Iterable[pa.RecordBatch]]


def _readers(ratings: DataFrame, n_tasks: int) -> DataFrame:
    """Return each id with the blocks that need its vector. Each list has at most one entry per block."""
    routes = ratings.select("model", "id", "partner_block").distinct()
    # The data is small but the downstream work is heavy, so set the partition count explicitly.
    by_id = routes.repartition(n_tasks, "model", "id").groupBy("model", "id")
    return by_id.agg(collect_list("partner_block").alias("readers"))


def _message_schema(source_df: DataFrame) -> str:
    return f"block int, model int, ids array<{dict(source_df.dtypes)['id']}>, vectors array<binary>"


@dataclass(frozen=True)
class Inbox:
    """One side's factors, packed into messages for the other side's blocks."""

    parcels: DataFrame
    vector_type: str

    @classmethod
    def of(cls, vectors: DataFrame) -> "Inbox":
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from build_factor_messages(batch)

        messages = vectors.select("model", "id", "features", "readers").mapInArrow(
            pack, _message_schema(vectors)
        )
        return cls(messages, dict(vectors.dtypes)["features"])


@dataclass(frozen=True)
class Side:
    """The ratings partitioned by either user or product.

    ``ratings`` has this side's ``id`` and the other side's id as ``partner``, each with its block.
    ``blocks`` has one row per block and model. Block size is bounded, because the number of blocks
    grows with the ratings and no id has more than one task's worth of them in a block. The salted
    ratings of any hot ids are stored separately in ``hot_blocks``. The blocks are distributed over
    ``n_tasks`` tasks, each of which solves one block at a time.

    Factor tables have the columns ``model``, ``id``, ``features`` and ``readers`` (the destination
    blocks); solved ones also have ``n_ratings`` and ``squared_error``.
    """

    ratings: DataFrame
    blocks: DataFrame
    n_tasks: int
    reg: float
    hot_blocks: DataFrame | None = None
    hot_readers: DataFrame | None = None

    @classmethod
    def of(
        cls, ratings: DataFrame, n_tasks: int, reg: float, has_hot_ids: bool
    ) -> "Side":
        def pack_blocks(df: DataFrame) -> DataFrame:
            ratings_agg = expr(
                "collect_list(struct(id, partner, partner_block, rating)) AS ratings"
            )
            return materialize(
                df.repartitionById(n_tasks, "block")
                .groupBy("block", "model")
                .agg(ratings_agg)
            )

        hot_ratings = ratings.filter("is_hot")
        hot_tables = (
            (pack_blocks(hot_ratings), materialize(_readers(hot_ratings, n_tasks)))
            if has_hot_ids
            else ()
        )
        return cls(
            ratings,
            pack_blocks(ratings.filter("NOT is_hot")),
            n_tasks,
            reg,
            *hot_tables,
        )

    def random_vectors(self, rank: int, seed: int) -> DataFrame:
        """Initialise the factors with :func:`random_features`."""
        return _readers(self.ratings, self.n_tasks).withColumn(
            "features", random_features(rank, seed)
        )

    def given_vectors(self, vectors: DataFrame) -> DataFrame:
        """Initialise the factors from an (``id``, ``features``) table, which must cover every id of this side."""
        return shuffle_join(_readers(self.ratings, self.n_tasks), vectors, "id")

    def solve(self, inbox: Inbox) -> DataFrame:
        """Solve for each id's vector with the other side's factors fixed, matching their precision."""
        reg = self.reg
        schema = f"{self._id_columns}, features {inbox.vector_type}, squared_error double, readers array<int>"
        solved = self._per_block(
            self.blocks, inbox, lambda block: [block.solved(reg)], schema
        )
        return (
            solved
            if self.hot_blocks is None
            else solved.unionByName(self._solve_hot(inbox))
        )

    def solve_and_send(self, inbox: Inbox) -> Inbox:
        """Compute ``Inbox.of(self.solve(inbox))`` without converting the vectors to intermediate rows."""
        reg = self.reg
        schema = _message_schema(self.ratings)
        messages = self._per_block(
            self.blocks,
            inbox,
            lambda block: build_factor_messages(block.solved(reg)),
            schema,
        )
        if self.hot_blocks is not None:
            messages = messages.union(Inbox.of(self._solve_hot(inbox)).parcels)
        return Inbox(messages, inbox.vector_type)

    @property
    def _id_columns(self) -> str:
        return f"model int, id {dict(self.ratings.dtypes)['id']}, n_ratings long"

    def _per_block(
        self, blocks: DataFrame, inbox: Inbox, block_fn: BlockFn, schema: str
    ) -> DataFrame:
        dtype = np.float32 if inbox.vector_type == "array<float>" else np.float64

        def process_block(block: pa.Table, messages: pa.Table) -> pa.Table:
            return (
                pa.Table.from_batches(block_fn(Block(block, messages, dtype)))
                if block.num_rows
                else pa.table({})
            )

        return cogroup_blocks(
            blocks, inbox.parcels, self.n_tasks, "block", "model"
        ).applyInArrow(process_block, schema)

    def _solve_hot(self, inbox: Inbox) -> DataFrame:
        """Solve hot ids, summing their partial equations element-wise so that even one id's sum is distributed."""
        reg = self.reg

        @arrow_udf("struct<features: array<double>, squared_error: double>")
        def solve_equations(sums: pa.Array, n_ratings: pa.Array) -> pa.Array:
            width = math.isqrt(len(sums[0]))
            vectors, errors = solve_from_sums(
                to_matrix(sums).reshape(-1, width, width), reg * n_ratings.to_numpy()
            )
            return pa.StructArray.from_arrays(
                [from_matrix(vectors), pa.array(errors)], ["features", "squared_error"]
            )

        schema = f"{self._id_columns}, sums array<double>"
        partial_sums = self._per_block(
            self.hot_blocks, inbox, lambda block: [block.summed()], schema
        )
        totals = (
            partial_sums.selectExpr(
                "model", "id", "n_ratings", "posexplode(sums) AS (place, entry)"
            )
            .groupBy("model", "id", "place")
            .agg(expr("sum(n_ratings) AS n_ratings"), expr("sum(entry) AS entry"))
            .groupBy("model", "id", "n_ratings")
            .agg(expr("sort_array(collect_list(struct(place, entry))).entry AS sums"))
        )
        solved = totals.withColumn(
            "solved", solve_equations("sums", "n_ratings")
        ).selectExpr(
            "model",
            "id",
            "n_ratings",
            f"solved.features::{inbox.vector_type} AS features",
            "solved.squared_error",
        )
        return shuffle_join(solved, self.hot_readers, ["model", "id"])


def _cast_ratings(ratings: DataFrame, reg: float) -> DataFrame:
    if reg <= 0:
        raise ValueError("the regularisation must be positive")
    model_expr = "int(model)" if "model" in ratings.columns else "0"
    return ratings.selectExpr(
        f"{model_expr} AS model", "user", "product", "double(rating)"
    )


@dataclass(frozen=True)
class RatingBlocks:
    users: Side
    products: Side
    n_ratings: int

    @classmethod
    def of(cls, ratings: DataFrame, reg: float = REGULARIZATION) -> "RatingBlocks":
        """Partition (``user``, ``product``, ``rating``) rows, which must have no nulls. Duplicate pairs are kept.

        An optional integer ``model`` column trains several independent models in the same Spark jobs.
        """
        spark = ratings.sparkSession
        sides = ("user", "product")
        with_row_ids = _cast_ratings(ratings, reg).withColumn(
            "row", monotonically_increasing_id()
        )
        ratings, metrics = materialize_with_metrics(with_row_ids, n_ratings="count(*)")
        n_waves = math.ceil(
            metrics["n_ratings"] / rows_per_task(spark) / task_slots(spark)
        )
        n_blocks = max(n_waves, 1) * task_slots(spark)
        n_tasks = min(n_blocks, num_shuffle_partitions(spark))

        frequent_keys = parallel_map(
            spark, sides, lambda side: FrequentKeys.of(ratings, ["model", side])
        )
        # Salt hot users randomly. Salt hot products by user block, so that each user block
        # sends its vectors to only one salt bucket of the product.
        for side, salt_expr in (
            ("user", "xxhash64(row)"),
            ("product", "bigint(user_block)"),
        ):
            block_expr = f"int(pmod(hash({side}) + pmod({salt_expr}, {side}_pieces), {n_blocks}))"
            ratings = frequent_keys[side].with_pieces(
                ratings, f"{side}_pieces", max_pieces=n_blocks
            )
            ratings = ratings.withColumn(f"{side}_block", expr(block_expr))

        def build_side(side: str, other_side: str) -> Side:
            side_ratings = ratings.selectExpr(
                "model",
                f"{side}_block AS block",
                f"{side} AS id",
                f"{other_side} AS partner",
                f"{other_side}_block AS partner_block",
                "rating",
                f"{side}_pieces > 1 AS is_hot",
            )
            return Side.of(
                side_ratings, n_tasks, reg, has_hot_ids=frequent_keys[side].any_hot
            )

        users, products = run_in_parallel(
            spark,
            lambda: build_side("user", "product"),
            lambda: build_side("product", "user"),
        )
        return cls(users, products, metrics["n_ratings"])

    def random_products(self, rank: int, seed: int) -> DataFrame:
        return self.products.random_vectors(rank, seed)

    def given_products(self, vectors: DataFrame) -> DataFrame:
        return self.products.given_vectors(vectors)

    def sweep(self, products: DataFrame, n_iterations: int = 1) -> Factors:
        """Run ALS from the given product factors. Each iteration solves all users, then all products."""
        if n_iterations < 1:
            raise ValueError("there must be at least one sweep")
        # Hot ids read the messages a second time, so without checkpoints the plan would double at every step.
        has_hot_ids = (
            self.users.hot_blocks is not None or self.products.hot_blocks is not None
        )
        checkpoint_interval = 1 if has_hot_ids else CHECKPOINT_INTERVAL
        inbox = Inbox.of(products)
        for iteration in range(1, n_iterations):
            inbox = self.users.solve_and_send(inbox)
            if iteration % checkpoint_interval:
                inbox = self.products.solve_and_send(inbox)
            else:
                inbox = Inbox.of(materialize(self.products.solve(inbox)))
        users = materialize(self.users.solve(inbox))
        return Factors(users, materialize(self.products.solve(Inbox.of(users))))


def partition_ratings(
    ratings: DataFrame, rank: int = RANK, reg: float = REGULARIZATION
) -> RatingBlocks | ResidentUsers:
    """Partition ratings (see :meth:`RatingBlocks.of`), choosing the layout by the catalogue's measured size."""
    ratings = materialize_as_parquet(_cast_ratings(ratings, reg))
    product_counts = ratings.groupBy("model", col("product").alias("id")).agg(
        expr("count(*) AS n_ratings")
    )
    catalogue = Lookup.of(product_counts, "model", "id")
    if (
        0
        < catalogue.n_bytes + 8 * rank * catalogue.n_rows
        <= broadcast_bytes(ratings.sparkSession)
    ):
        return ResidentUsers.of(ratings, catalogue, reg)
    return RatingBlocks.of(ratings, reg)


def fit_als(
    ratings: DataFrame,
    rank: int = RANK,
    reg: float = REGULARIZATION,
    sweeps: int = N_ITERATIONS,
    seed: int = 0,
) -> Factors:
    """Fit ALS to (``user``, ``product``, ``rating``) rows with random initialisation."""
    blocks = partition_ratings(ratings, rank, reg)
    return blocks.sweep(blocks.random_products(rank, seed), sweeps)
