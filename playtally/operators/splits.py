"""Slicing, sampling and splitting based on row values, independent of partitioning and row order."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from playtally.functions.dates import year_prefix
from playtally.functions.numbers import random_choice, uniform_draw
from playtally.operators.quantiles import Distribution, to_exact_fraction

TRAIN_SHARE = 0.8
LAST_EARLY_YEAR = 2014
N_FOLDS = 3
SEED = 42


def _first_rows_predicate(
    key_distribution: Distribution, order_by: str, n_rows: int
) -> Column:
    """Build a filter for the first ``n_rows`` rows as a single key comparison, allowing predicate pushdown."""
    n_rows = min(n_rows, key_distribution.n_values)
    return (
        col(order_by) <= key_distribution.at_ranks([n_rows - 1])[0]
        if n_rows
        else lit(False)
    )


def head_rows(df: DataFrame, n_rows: int, order_by: str = "row_id") -> DataFrame:
    """Return the first ``n_rows`` rows by a unique numeric key, or all rows if ``n_rows`` is zero or less."""
    return (
        df
        if n_rows <= 0
        else df.filter(
            _first_rows_predicate(Distribution.of(df, order_by), order_by, n_rows)
        )
    )


def _with_subset(df: DataFrame, is_train: Column) -> DataFrame:
    return df.withColumn("subset", when(is_train, "train").otherwise("dev"))


@dataclass(frozen=True)
class OrderedCut:
    """The boundary of an ordered train/dev split. It can be computed on a narrow table and applied to a wide one."""

    is_train: Column
    n_train: int
    n_dev: int

    @classmethod
    def find(
        cls, df: DataFrame, order_by: str = "row_id", train_share: float = TRAIN_SHARE
    ) -> "OrderedCut":
        key_distribution = Distribution.of(df, order_by)
        n_train = math.floor(to_exact_fraction(train_share) * key_distribution.n_values)
        return cls(
            _first_rows_predicate(key_distribution, order_by, n_train),
            n_train,
            key_distribution.n_values - n_train,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        return _with_subset(df, self.is_train)


def ordered_split(
    df: DataFrame, order_by: str = "row_id", train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Add ``subset``: 'train' for the first rows by a unique numeric key, 'dev' for the rest."""
    return OrderedCut.find(df, order_by, train_share).apply(df)


def year_split(
    df: DataFrame, date_column: str = "date", last_early_year: int = LAST_EARLY_YEAR
) -> DataFrame:
    """Add ``review_year`` and ``period``: 'early', 'late', or 'undated' if the date has no year prefix."""
    period_sql = f"if(review_year IS NULL, 'undated', if(review_year <= {last_early_year:d}, 'early', 'late'))"
    return df.withColumn("review_year", year_prefix(date_column)).withColumn(
        "period", expr(period_sql)
    )


def sample_rows(
    df: DataFrame, fraction: float = 0.05, seed: int = SEED, key: str | None = "row_id"
) -> DataFrame:
    """Sample each row with probability ``fraction``, without replacement."""
    return (
        df
        if to_exact_fraction(fraction) == 1
        else df.filter(uniform_draw("sample", seed, key) < fraction)
    )


def random_split(
    df: DataFrame,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    key: str | None = "row_id",
) -> DataFrame:
    """Add ``subset``, randomly assigning each row to 'train' or 'dev'."""
    return _with_subset(df, uniform_draw("split", seed, key) < train_share)


def random_fold(
    n_folds: int = N_FOLDS, seed: int = SEED, key: str | None = "row_id"
) -> Column:
    """Assign a random cross-validation fold, independent of sampling and the train/dev split."""
    return random_choice(n_folds, "fold", seed, key)
