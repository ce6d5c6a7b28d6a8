"""Row numbers and running totals that avoid moving a whole table or a large group into one task."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, monotonically_increasing_id, struct

from playtally.functions.strings import quote_identifier
from playtally.operators.joins import Lookup
from playtally.operators.skew import FrequentKeys
from playtally.scratch import materialize
from playtally.session import num_shuffle_partitions

# monotonically_increasing_id stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers ordered by a unique key.

    Range partitions are sorted and numbered in parallel; only their row counts are collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_place, {_POSITION_BITS}))"
    row_counts = dict(sorted_df.groupBy(expr(partition_id)).count().collect())
    partition_starts = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    offsets = ", ".join(
        f"{first_row - (i << _POSITION_BITS)}L"
        for i, first_row in enumerate(partition_starts)
    )
    return sorted_df.withColumn(
        output_col, expr(f"_place + array({offsets})[{partition_id}]")
    ).drop("_place")


def _with_range_buckets(df: DataFrame, column: str) -> DataFrame:
    """Add ``_band``, which splits a numeric column into roughly equal-frequency buckets, one per task."""
    n_buckets = max(num_shuffle_partitions(df.sparkSession), 2)
    bounds = df.approxQuantile(
        column, [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    splits = sorted({-math.inf, 0.0, *bounds, math.inf})
    return Bucketizer(splits=splits, inputCol=column, outputCol="_band").transform(df)


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    output_col: str,
    weight: str = "1",
    overall: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Add the running sum of ``weight`` per group, ordered by a numeric column that is unique within the group.

    A group too large for one task is split into range buckets on that column. The window runs within
    each bucket, and a second window over the bucket totals supplies the sum of the preceding buckets.
    ``overall`` adds group-level aggregate columns, each given as a (function, SQL argument) pair where
    the function is ``sum``, ``min`` or ``max``. Null is treated as a regular key value.
    """
    overall = overall or {}
    keys_sql = ", ".join(map(quote_identifier, keys))

    def build_window_exprs(partition_by: str) -> dict[str, str]:
        running_sum = f"sum({weight}) OVER (PARTITION BY {partition_by} ORDER BY {quote_identifier(order_by)} ROWS UNBOUNDED PRECEDING)"
        window = f"OVER (PARTITION BY {partition_by})"
        return {output_col: running_sum} | {
            column: f"{agg}({arg}) {window}" for column, (agg, arg) in overall.items()
        }

    frequent_keys = FrequentKeys.of(df, keys)
    if not frequent_keys.any_hot:
        return df.selectExpr(
            "*",
            *(
                f"{sql} AS {column}"
                for column, sql in build_window_exprs(keys_sql).items()
            ),
        )

    bucketed_df = _with_range_buckets(
        frequent_keys.with_pieces(df, "_pieces", max_pieces=2), order_by
    ).selectExpr(
        "* EXCEPT (_pieces, _band)",
        "if(_pieces > 1, _band, NULL) AS _band",
        f"struct({keys_sql}) AS _group",
    )
    bucket_totals = (
        bucketed_df.filter("_band IS NOT NULL")
        .groupBy("_group", "_band")
        .agg(
            expr(f"sum({weight}) AS _weight"),
            *(
                expr(f"{agg}({arg}) AS {column}")
                for column, (agg, arg) in overall.items()
            ),
        )
    )
    bucket_offsets = bucket_totals.selectExpr(
        "_group",
        "_band",
        "sum(_weight) OVER (PARTITION BY _group ORDER BY _band) - _weight AS _before",
        *(
            f"{agg}({column}) OVER (PARTITION BY _group) AS _{column}"
            for column, (agg, _) in overall.items()
        ),
    )
    bucket_exprs = build_window_exprs(f"{keys_sql}, _band")
    return (
        Lookup.of(bucket_offsets, "_group", "_band")
        .join(bucketed_df)
        .selectExpr(
            *map(quote_identifier, df.columns),
            f"coalesce(_before, 0) + {bucket_exprs[output_col]} AS {output_col}",
            *(
                f"coalesce(_{column}, {bucket_exprs[column]}) AS {column}"
                for column in overall
            ),
        )
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with nulls ordered first.

    Map-side aggregation reduces hot keys before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")
