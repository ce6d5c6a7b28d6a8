"""Exact and approximate percentiles, with outlier trimming and class labels based on them.

Spark's exact ``percentile`` collects all distinct values of a group in one task. The exact
operators here avoid that, regardless of cardinality.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx, when

from playtally.errors import NoTrainingRowsError
from playtally.functions.numbers import is_finite
from playtally.functions.strings import quote_identifier
from playtally.operators.ranking import add_running_total

# Cells per natural-log unit in the initial histogram. Covers all doubles with under 400,000 cells.
CELLS_PER_LOG_UNIT = 256
# Each refinement pass splits the unresolved cells into about this many cells in total.
CELLS_PER_PASS = 16_384
# Quantiles closer together than this are merged into one bin edge.
MIN_BIN_WIDTH = 1e-8
# Number of packed values that a task processes per chunk.
_VALUES_PER_STEP = 2**21


def to_exact_fraction(share: float | Fraction) -> Fraction:
    """Convert ``share`` to a fraction without floating-point error, so that 0.8 of 5 rows is exactly 4."""
    if not 0 <= share <= 1:
        raise ValueError(f"{share} is not between 0 and 1")
    return Fraction(str(share))


class _HistogramCell(NamedTuple):
    low: float
    high: float
    n_values: int


def _histogram(values: DataFrame, cell_sql: str) -> list[_HistogramCell]:
    by_cell = values.selectExpr("value", f"{cell_sql} AS cell").groupBy("cell")
    table = (
        by_cell.agg(expr("min(value)"), expr("max(value)"), expr("count(*)"))
        .toArrow()
        .drop_null()
    )
    return sorted(
        map(_HistogramCell, *(column.to_pylist() for column in table.columns[1:]))
    )


def _literal(value: float) -> str:
    return f"({value!r}{'L' if isinstance(value, int) else 'D'})"


class Distribution:
    """Exact order statistics of a column's finite values, computed without sorting or shuffling them.

    Backed by a histogram of bounded size. A cell that contains a requested rank is refined by
    further aggregation passes until it holds a single distinct value.
    """

    def __init__(self, values: DataFrame, cells: list[_HistogramCell]):
        self._values = values
        self._cells = cells
        self._refining = Lock()
        self.n_values = sum(cell.n_values for cell in cells)

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Distribution":
        exact_type = "bigint" if dict(df.dtypes)[column] == "bigint" else "double"
        values = df.selectExpr(
            f"cast({quote_identifier(column)} AS {exact_type}) AS value"
        ).filter(is_finite("value"))
        return cls(
            values,
            _histogram(
                values,
                f"floor(sign(value) * log1p(abs(double(value))) * {CELLS_PER_LOG_UNIT})",
            ),
        )

    def at_ranks(self, ranks: Sequence[int], slack: int = 0) -> list[float]:
        """Return the values at the given zero-based ranks, or at most ``slack`` ranks lower."""
        with self._refining:
            while True:
                cumulative_counts = list(
                    accumulate(cell.n_values for cell in self._cells)
                )
                target_cells = [
                    self._cells[bisect_right(cumulative_counts, rank)] for rank in ranks
                ]
                unresolved = {
                    cell
                    for cell in target_cells
                    if cell.low < cell.high and cell.n_values > slack
                }
                if not unresolved:
                    return [cell.low for cell in target_cells]
                self._refine(unresolved)

    def _refine(self, cells: set[_HistogramCell]) -> None:
        subcells = self._finer(cells, max(CELLS_PER_PASS // len(cells), 256))
        self._cells = sorted(
            [cell for cell in self._cells if cell not in cells] + subcells
        )

    def _finer(
        self, cells: set[_HistogramCell], n_subcells: int
    ) -> list[_HistogramCell]:
        lows, highs = (
            f"array({', '.join(map(_literal, bounds))})"
            for bounds in list(zip(*sorted(cells)))[:2]
        )
        range_filter = (
            f"value BETWEEN {_literal(min(cells).low)} AND {_literal(max(cells).high)}"
        )
        # Binary search for each value's cell. A CASE over hundreds of cells is too large for the JVM to compile.
        indexed_df = self._values.filter(range_filter).selectExpr("value", "0 AS place")
        for bit in reversed(range((len(cells) - 1).bit_length())):
            probe = f"place + {1 << bit}"
            indexed_df = indexed_df.selectExpr(
                "value", f"if(value >= get({lows}, {probe}), {probe}, place) AS place"
            )
        indexed_df = indexed_df.selectExpr(
            "*", f"{lows}[place] AS low", f"{highs}[place] AS high"
        )
        subcell_sql = f"floor((value - low) / (high - low) * {n_subcells})"
        return _histogram(
            indexed_df,
            f"if(value <= high, place * {n_subcells + 1}L + {subcell_sql}, NULL)",
        )

    def percentiles(self, shares: Sequence[float | Fraction]) -> list[float]:
        """Return the linearly interpolated values at positions ``share * (n - 1)``."""
        if not self.n_values:
            raise NoTrainingRowsError("a percentile needs at least one value")
        positions = [to_exact_fraction(share) * (self.n_values - 1) for share in shares]
        bounds = self.at_ranks(
            [
                round_fn(position)
                for position in positions
                for round_fn in (math.floor, math.ceil)
            ]
        )
        return [
            low + (high - low) * float(position % 1)
            for position, low, high in zip(positions, bounds[::2], bounds[1::2])
        ]

    def percentile(self, share: float | Fraction) -> float:
        return self.percentiles([share])[0]

    def cut_points(self, n_bins: int) -> list[float]:
        """Return the lower edge of every bin except the first.

        Uses the distinct values if there are at most ``n_bins`` of them, otherwise approximate quantiles.
        """
        with self._refining:
            while len(self._cells) <= n_bins and (
                unresolved := {cell for cell in self._cells if cell.low < cell.high}
            ):
                self._refine(unresolved)
        if len(self._cells) <= n_bins:
            return [cell.low for cell in self._cells[1:]]
        ranks = [self.n_values * i // n_bins for i in range(n_bins)]
        return sorted(set(self.at_ranks(ranks, slack=self.n_values // n_bins)))[1:]

    def trimmed(self, share: float | Fraction) -> "Distribution":
        """Return the distribution of the values at or below the given percentile."""
        threshold = self.percentile(share)
        return type(self)(
            self._values, [cell for cell in self._cells if cell.high <= threshold]
        )


def _packed_histogram(
    packed_df: DataFrame, assign_cells: Callable[[np.ndarray], np.ndarray]
) -> list[_HistogramCell]:
    """Build a histogram of packed float32 values.

    ``assign_cells`` maps sorted values to cell IDs and returns NaN for values to exclude.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unpacked = np.frombuffer(
                b"".join(batch[0].drop_null().to_pylist()), np.float32
            )
            for offset in range(0, len(unpacked), _VALUES_PER_STEP):
                chunk = unpacked[offset : offset + _VALUES_PER_STEP]
                values = np.sort(chunk[np.isfinite(chunk)]).astype(np.float64)
                cell_ids = assign_cells(values)
                values = values[~np.isnan(cell_ids)]
                cell_ids = cell_ids[~np.isnan(cell_ids)]
                starts = np.flatnonzero(np.diff(cell_ids, prepend=-np.inf))
                sizes = np.diff(starts, append=len(cell_ids))
                bounds = {"low": values[starts], "high": values[starts + sizes - 1]}
                yield pa.record_batch(
                    {
                        "cell": cell_ids[starts].astype(np.int64),
                        **bounds,
                        "n_values": sizes,
                    }
                )

    partial_histograms = packed_df.mapInArrow(
        aggregate_batches, "cell long, low double, high double, n_values long"
    )
    table = (
        partial_histograms.groupBy("cell")
        .agg(F.min("low"), F.max("high"), F.sum("n_values"))
        .toArrow()
    )
    return sorted(
        map(_HistogramCell, *(column.to_pylist() for column in table.columns[1:]))
    )


class PackedDistribution(Distribution):
    """A :class:`Distribution` over a binary column of packed float32 values, without exploding them into rows."""

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "PackedDistribution":
        def assign_cells(values: np.ndarray) -> np.ndarray:
            return np.floor(
                np.sign(values) * np.log1p(np.abs(values)) * CELLS_PER_LOG_UNIT
            )

        packed_df = df.selectExpr(quote_identifier(column))
        return cls(packed_df, _packed_histogram(packed_df, assign_cells))

    def _finer(
        self, cells: set[_HistogramCell], n_subcells: int
    ) -> list[_HistogramCell]:
        lows, highs, _ = map(np.array, zip(*sorted(cells)))

        def assign_cells(values: np.ndarray) -> np.ndarray:
            cell_indices = np.searchsorted(lows, values, side="right") - 1
            low = lows[cell_indices]
            high = highs[cell_indices]
            subcell_ids = cell_indices * (n_subcells + 1) + np.floor(
                (values - low) / (high - low) * n_subcells
            )
            return np.where((low <= values) & (values <= high), subcell_ids, np.nan)

        return _packed_histogram(self._values, assign_cells)


def exact_percentile(
    df: DataFrame, column: str, shares: Sequence[float]
) -> list[float]:
    """Return linearly interpolated percentiles of a column's finite values."""
    return Distribution.of(df, column).percentiles(shares)


def trim_outliers(
    df: DataFrame, column: str = "hours", share: float = 0.9
) -> DataFrame:
    """Keep rows at or below an exact percentile and add it as ``threshold``. Only the upper tail is trimmed."""
    try:
        (threshold,) = exact_percentile(df, column, [share])
    except NoTrainingRowsError:
        threshold = None
    return df.withColumn("threshold", lit(threshold).cast("double")).filter(
        col(column) <= col("threshold")
    )


def sketched_quantiles(
    column: str, shares: Sequence[float], error: float = 0.01
) -> Column:
    """Build an approximate quantile aggregate, suitable for many groups or columns at once.

    It yields an array of observed values with a relative rank error of at most ``error``. The sketch
    uses a tenth of that tolerance to leave room for merging many partial sketches.
    """
    return percentile_approx(
        when(is_finite(column), col(column)), list(shares), math.ceil(10 / error)
    )


def approx_quantile(
    df: DataFrame, column: str, shares: Sequence[float], error: float = 0.01
) -> list[float | None]:
    """Return quantiles as observed finite values within a relative rank error of ``error``.

    Each quantile is None if there are no finite values. Usually takes one pass. Unlike a sketch,
    the result is independent of partitioning and row order.
    """
    distribution = Distribution.of(df, column)
    n_values = distribution.n_values
    if not n_values:
        return [None] * len(shares)
    ranks = [
        max(math.ceil(to_exact_fraction(share) * n_values) - 1, 0) for share in shares
    ]
    return distribution.at_ranks(ranks, slack=math.floor(error * n_values / 2))


def trim_outliers_approx(
    df: DataFrame,
    column: str = "hours",
    share: float = 0.9,
    error: float = 0.01,
    mark_only: bool = False,
) -> DataFrame:
    """Trim outliers like :func:`trim_outliers`, using an approximate threshold.

    With ``mark_only``, return all rows with a ``kept`` flag instead of filtering them.
    """
    with_threshold = df.withColumn(
        "threshold", lit(approx_quantile(df, column, [share], error)[0]).cast("double")
    )
    is_inlier = col(column) <= col("threshold")
    return (
        with_threshold.withColumn("kept", is_inlier)
        if mark_only
        else with_threshold.filter(is_inlier)
    )


@dataclass(frozen=True)
class Bins:
    """Ordered bins for a numeric column. A value on an edge belongs to the upper bin."""

    edges: Sequence[float]

    def label(self, column: str = "hours") -> Column:
        return expr(
            " + ".join(
                [
                    "0",
                    *(
                        f"int({quote_identifier(column)} >= {_literal(edge)})"
                        for edge in self.edges
                    ),
                ]
            )
        )


def quantile_bins(distribution: Distribution, n_bins: int = 2) -> Bins:
    """Build equal-frequency bins, merging zero-width bins caused by ties."""
    if n_bins < 2:
        raise ValueError("there must be at least two bins")
    quantiles = distribution.percentiles(
        [Fraction(i, n_bins) for i in range(n_bins + 1)]
    )
    upper_bounds = [
        upper for lower, upper in pairwise(quantiles) if upper - lower > MIN_BIN_WIDTH
    ]
    return Bins(upper_bounds[:-1])


def describe_groups(
    counts: DataFrame, keys: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact count, mean, sample standard deviation, min, max and named percentiles per group.

    ``counts`` has one row per group and distinct finite ``value``, with its frequency ``n``.
    """
    group_aggregates = {"n_values": ("sum", "n"), "total": ("sum", "n * value")}
    cumulative_df = add_running_total(
        counts, keys, "value", "n_up_to", "n", group_aggregates
    )

    def build_percentile_sql(share: Fraction) -> str:
        scaled_rank = f"(n_values - 1) * {share.numerator}"
        low, high = (
            f"min(value) FILTER (WHERE n_up_to > {scaled_rank} DIV {share.denominator} + {i})"
            for i in (0, 1)
        )
        return f"{low} + coalesce({high} - {low}, 0) * ({scaled_rank} % {share.denominator} / {share.denominator})"

    return cumulative_df.groupBy(*keys, "n_values").agg(
        expr("max(total) / n_values AS mean"),
        expr(
            "sqrt(try_divide(sum(n * pow(value - total / n_values, 2)), n_values - 1)) AS std"
        ),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        *(
            expr(f"{build_percentile_sql(to_exact_fraction(share))} AS {name}")
            for name, share in percentiles.items()
        ),
    )
