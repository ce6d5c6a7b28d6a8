"""Test scoring user-product pairs co-located with their user factor blocks."""

from playtally.models.als import Factors, fit_als
from playtally.models.als_tuning import score_pairs
from playtally.session import BROADCAST_BYTES, ROWS_PER_TASK
from tests.support import (
    assert_same_rows,
    override_spark_conf,
    collect_rows,
    measure_shuffle_bytes,
)


def test_pairs_are_scored_without_shuffling_user_vectors(spark):
    ratings = spark.range(12_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, -1, id) AS user", "id % 7 AS product", "id % 11 / 2 AS rating"
    )
    pairs = spark.range(900, numPartitions=2).selectExpr(
        "nullif(id % 300 - 1, 5) AS user", "nullif(id % 10, 9) AS product"
    )
    with override_spark_conf(spark, {ROWS_PER_TASK: "3000"}):
        factors = fit_als(ratings, sweeps=1)
        scored_rows = []
    with override_spark_conf(spark, {BROADCAST_BYTES: "10000"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: scored_rows.extend(collect_rows(score_pairs(pairs, factors)))
        )
    vector_bytes = 8000 * 200
    assert shuffle_bytes < vector_bytes / 10
    assert_same_rows(
        scored_rows, score_pairs(pairs, Factors(factors.users, factors.products))
    )
    assert_same_rows(
        scored_rows,
        score_pairs(pairs.selectExpr("int(user) AS user", "product"), factors),
    )
