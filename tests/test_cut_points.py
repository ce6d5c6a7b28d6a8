"""Tests for computing hundreds of order statistics in a single call."""

import numpy as np

from playtally.operators import quantiles


def test_order_statistics_are_exact_without_a_sql_branch_per_rank(spark, monkeypatch):
    def histogram_with_sql_length_check(
        values, bucket_sql, original_histogram=quantiles._histogram
    ):
        assert len(bucket_sql) < 200
        return original_histogram(values, bucket_sql)

    monkeypatch.setattr(quantiles, "_histogram", histogram_with_sql_length_check)
    df = spark.range(20_000, numPartitions=2).selectExpr("hash(id) / 1e9D AS x")
    ranks = list(range(0, 20_000, 97))
    assert (
        quantiles.Distribution.of(df, "x").at_ranks(ranks)
        == np.sort(df.toPandas().x)[ranks].tolist()
    )
