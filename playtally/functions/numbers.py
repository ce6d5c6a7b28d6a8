"""Log transforms for hours played, and reproducible random numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    rand,
    shiftrightunsigned,
    when,
    xxhash64,
)


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def is_finite(column: Column | str) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(_to_column(column).cast("double")) < math.inf


def log_target(hours: Column | str) -> Column:
    """Return ``log2(hours + 1)``, which compresses the long tail of play times."""
    return log2(_to_column(hours) + 1)


def clamp_score(score: Column | str) -> Column:
    """Clamp negative scores to zero, preserving nulls."""
    score = _to_column(score)
    return when(score < 0, 0.0).otherwise(score)


def inverse_log_target(score: Column | str) -> Column:
    """Convert a log-scale score back to non-negative hours."""
    return F.pow(2.0, clamp_score(score)) - 1


def uniform_draw(salt: str, seed: int, key: Column | str | None) -> Column:
    """Return a uniform random number in [0, 1).

    If a key is given, the value is deterministic per key and stable across repartitioning and task
    retries. The salt keeps operations that share a seed, such as a sample and a split, independent.
    """
    hash_input = rand(seed) if key is None else _to_column(key)
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), hash_input), 11) / float(
        2**53
    )


def random_choice(n_choices: int, salt: str, seed: int, key: str | None) -> Column:
    """Return a uniform random integer from 0 to ``n_choices - 1``."""
    return floor(uniform_draw(salt, seed, key) * n_choices).cast("int")
