"""Tests for validating and solving user factor vectors in batches."""

import math

from playtally.functions.vectors import is_valid_vector
from playtally.models.als_tuning import cross_validate
from playtally.operators.tables import create_metrics_table
from playtally.session import ROWS_PER_TASK, task_slots
from tests.support import override_spark_conf


def test_only_vectors_of_finite_numbers_are_valid(spark):
    vectors = [
        [1.0, -2.0],
        None,
        [],
        [1.0],
        [None, None],
        *([1.0, invalid] for invalid in (None, math.nan, math.inf, -math.inf)),
    ]
    for element_type in ("float", "double"):
        result_df = create_metrics_table(
            spark, zip(vectors), f"vector array<{element_type}>"
        ).select(is_valid_vector("vector", 2))
        assert [is_valid for (is_valid,) in result_df.collect()] == [True] + [False] * 8


def test_refitted_user_factors_have_one_partition_per_task_slot(spark):
    ratings = spark.range(3000, numPartitions=2).selectExpr(
        "id AS user", "id % 5 AS product", "1 AS rating", "id % 3 AS fold"
    )
    with override_spark_conf(spark, {ROWS_PER_TASK: "200"}):
        user_factors = cross_validate(ratings, grid=[1], rank=2).best_factors.users
    partition_ids = user_factors.selectExpr("spark_partition_id()").collect()
    assert len(partition_ids) == 3000 and len(set(partition_ids)) == task_slots(spark)
