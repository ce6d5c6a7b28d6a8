"""ALS factor tables and their random initialisation."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Factors:
    """Fitted user and product factor tables. The product factors were solved last."""

    users: DataFrame
    products: DataFrame

    def of_models(self, condition: str) -> "Factors":
        """Filter both factor tables by a SQL condition on ``model``."""
        return Factors(self.users.filter(condition), self.products.filter(condition))


def random_features(rank: int, seed: int) -> Column:
    """Return an initial vector determined by ``id`` and seed. It is positive, like log hours, with norm near 1."""
    uniform = f"shiftrightunsigned(xxhash64({seed:d}, id, i), 11) / {2.0**53!r}D"
    return expr(
        f"transform(sequence(1, {rank:d}), i -> float({uniform} * {math.sqrt(3 / rank)}D))"
    )
