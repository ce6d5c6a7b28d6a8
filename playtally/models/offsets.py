"""Baseline recommender: the global mean rating plus an offset (bias) per user and per product.

Unlike matrix factorisation, it can score unseen (cold-start) ids.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playtally.errors import NoTrainingRowsError
from playtally.models.als import REGULARIZATION
from playtally.operators.joins import Lookup
from playtally.scratch import materialize, materialize_with_metrics

# Number of iterations between checkpoints.
CHECKPOINT_INTERVAL = 3


@dataclass(frozen=True)
class OffsetModel:
    mean: float
    users: Lookup
    products: Lookup

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_offset``, ``product_offset`` and the resulting ``score``. Unseen and null ids get offset 0."""
        offsets = self.products.join(self.users.join(pairs)).fillna(
            0.0, ["user_offset", "product_offset"]
        )
        return offsets.withColumn(
            "score", expr(f"{self.mean!r}D + user_offset + product_offset")
        )


def fit_offsets(
    ratings: DataFrame, reg: float = REGULARIZATION, n_iterations: int = 10
) -> OffsetModel:
    """Fit offsets to (``username``, ``product_id``, ``rating``) rows, alternating between users and products.

    Each offset is the mean residual given the other side's offsets, divided by ``1 + reg`` for regularisation.
    """
    pairs = ratings.groupBy("username", "product_id").agg(
        expr("count(*) AS n"), expr("sum(rating) AS total")
    )
    pairs, metrics = materialize_with_metrics(pairs, mean="sum(total) / sum(n)")
    if (mean := metrics["mean"]) is None:
        raise NoTrainingRowsError("offsets need at least one rating")

    def compute_offsets(
        df: DataFrame, key: str, output_col: str, other_offset: str
    ) -> DataFrame:
        residual_sum = f"sum(total - n * ({mean!r}D + {other_offset}))"
        return df.groupBy(key).agg(
            expr(f"{residual_sum} / ({1 + reg!r}D * sum(n)) AS {output_col}")
        )

    # The first iteration measures both offset tables. Their sizes never change, so the join strategies are reused.
    users = Lookup.of(
        compute_offsets(pairs, "username", "user_offset", "0"), "username"
    )
    join_users = users.joiner(pairs, "inner")
    products = Lookup.of(
        compute_offsets(
            join_users(users.table), "product_id", "product_offset", "user_offset"
        ),
        "product_id",
    )
    join_products = products.joiner(pairs, "inner")

    user_offsets = users.table
    product_offsets = products.table
    for iteration in range(2, n_iterations + 1):
        user_offsets = compute_offsets(
            join_products(product_offsets), "username", "user_offset", "product_offset"
        )
        if (n_iterations - iteration) % CHECKPOINT_INTERVAL == 0:
            user_offsets = materialize(user_offsets)
        product_offsets = compute_offsets(
            join_users(user_offsets), "product_id", "product_offset", "user_offset"
        )
    return OffsetModel(
        mean, users.with_table(user_offsets), Lookup.of(product_offsets, "product_id")
    )
