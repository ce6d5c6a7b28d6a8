"""Tests for detecting hot users, whose rating counts exceed the per-task limit."""

from playtally.models.als_resident import _find_hot_users
from tests.support import measure_shuffle_bytes


def test_hot_user_counts_are_exact_without_shuffling_other_users(spark):
    user_sql = "CASE WHEN id < 1001 THEN 'over' WHEN id < 2001 THEN 'at the limit' ELSE md5(string(id)) END AS user"
    ratings = spark.range(100_000, numPartitions=2).selectExpr("0 AS model", user_sql)
    hot_users = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: hot_users.extend(
                _find_hot_users(ratings, 100_000, 1000).table.to_pylist()
            ),
        )
        < 100_000
    )
    assert hot_users == [{"model": 0, "id": "over", "n_ratings": 1001}]
