"""Tune the number of ALS iterations by cross-validation."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playtally.functions.vectors import dot_product
from playtally.models.als import RANK, REGULARIZATION, Factors, partition_ratings
from playtally.models.als_resident import ResidentFactors, ResidentUsers
from playtally.operators.joins import Lookup
from playtally.operators.metrics import regression_error
from playtally.operators.splits import N_FOLDS
from playtally.operators.tables import union_with_labels
from playtally.scratch import materialize
from playtally.session import parallel_map

ITERATION_GRID = (5, 10, 15)


@dataclass(frozen=True)
class CrossValidation:
    """``scores`` has one row per rating and iteration count (``sweeps``), with its held-out ``score``."""

    scores: DataFrame
    mean_rmse: Mapping[int, float | None]
    best_sweeps: int
    best_factors: Factors


def score_pairs(pairs: DataFrame, factors: Factors) -> DataFrame:
    """Add ``score``, the dot product of each row's ``user`` and ``product`` vectors; null if either is missing.

    An optional ``model`` column selects the model for each row.
    """
    model_cols = ["model"] if "model" in pairs.columns else []
    if (
        not model_cols
        and isinstance(factors, ResidentFactors)
        and factors.layout.can_place(pairs)
    ):
        scores = factors.layout.known_pairs(pairs, factors).withColumnRenamed(
            "score", "_score"
        )
        return (
            Lookup.of(scores, "user", "product")
            .join(pairs)
            .select(*pairs.columns, col("_score").alias("score"))
        )

    def build_lookup(side: str) -> Lookup:
        df = factors.users if side == "user" else factors.products
        return Lookup.of(
            df.selectExpr(*model_cols, f"id AS {side}", f"features AS _{side}_vector"),
            *model_cols,
            side,
        )

    lookups = parallel_map(pairs.sparkSession, ("user", "product"), build_lookup)
    joined = lookups["product"].join(lookups["user"].join(pairs))
    return joined.select(
        *pairs.columns, dot_product("_user_vector", "_product_vector").alias("score")
    )


def cross_validate(
    ratings: DataFrame,
    grid: Sequence[int] = ITERATION_GRID,
    n_folds: int = N_FOLDS,
    rank: int = RANK,
    reg: float = REGULARIZATION,
    seed: int = 0,
) -> CrossValidation:
    """Find the iteration count with the lowest mean held-out RMSE, and refit on all ratings.

    ``ratings`` needs a ``fold`` column. A shorter run is a prefix of a longer one, so each model is
    trained once and snapshotted at every grid value. The refit runs in the same jobs, as an extra
    model with no held-out fold. The default grid takes 15 iterations instead of over a hundred.
    """
    grid = sorted(set(grid))
    training = ratings.withColumn(
        "model", expr(f"explode(sequence(0, {n_folds:d}))")
    ).filter("model != fold")
    blocks = partition_ratings(training, rank, reg)
    products = blocks.random_products(rank, seed)
    snapshots = {}
    for n_completed, n_iter in pairwise([0, *grid]):
        snapshots[n_iter] = blocks.sweep(products, n_iter - n_completed)
        products = snapshots[n_iter].products

    held_out = ratings.withColumn("model", col("fold"))

    def score_held_out(n_iter: int) -> DataFrame:
        return materialize(
            score_pairs(
                held_out, snapshots[n_iter].of_models(f"model < {n_folds}")
            ).drop("model")
        )

    if isinstance(blocks, ResidentUsers):
        scores = blocks.scores(held_out, "sweeps", snapshots).drop("model")
    else:
        scores = union_with_labels(
            "sweeps", parallel_map(ratings.sparkSession, grid, score_held_out)
        )
    fold_metrics = scores.groupBy("sweeps", "fold").agg(
        *regression_error("rating", "score")
    )
    mean_rmse = dict.fromkeys(grid) | dict(
        fold_metrics.groupBy("sweeps").avg("rmse").collect()
    )
    best_n_iter = min(
        grid,
        key=lambda n_iter: math.inf if mean_rmse[n_iter] is None else mean_rmse[n_iter],
    )
    return CrossValidation(
        scores,
        mean_rmse,
        best_n_iter,
        snapshots[best_n_iter].of_models(f"model = {n_folds}"),
    )
