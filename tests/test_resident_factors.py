"""Test ALS with broadcast product factors against ALS with cogrouped user and product blocks."""

import numpy as np
import pytest

from playtally.models import als_users
from playtally.models.als import fit_als
from playtally.models.als_tuning import cross_validate
from playtally.session import BROADCAST_BYTES, ROWS_PER_TASK
from tests.support import override_spark_conf, measure_shuffle_bytes

N_RATINGS = 60_000


def generate_skewed_ratings(spark, n_rows):
    """Generate three ratings per user, plus one hot user, across a few popular products and many rare ones."""
    return spark.range(n_rows, numPartitions=2).selectExpr(
        "id AS row_id",
        "if(id % 4 = 0, -1, id DIV 4) AS user",
        "string(pmod(hash(id), if(id % 100 = 1, 200, 6))) AS product",
        "pmod(hash(id, 1), 1000) / 100 AS rating",
        "pmod(hash(id, 2), 3) AS fold",
    )


def test_broadcast_and_cogroup_scores_and_factors_match_with_hot_user(spark):
    def run_cv(spark_conf):
        with override_spark_conf(spark, spark_conf):
            cv_result = cross_validate(
                generate_skewed_ratings(spark, 3000), grid=[2], rank=4
            )
        factor_dfs = (cv_result.best_factors.users, cv_result.best_factors.products)
        return cv_result.scores.toPandas().sort_values("row_id"), *(
            df.toPandas().sort_values("id") for df in factor_dfs
        )

    (scores, *factors), (expected_scores, *expected_factors) = run_cv(
        {ROWS_PER_TASK: "300"}
    ), run_cv({BROADCAST_BYTES: "0"})
    assert scores.score.isna().any()
    np.testing.assert_allclose(scores.score, expected_scores.score, atol=1e-6)
    for actual, expected in zip(factors, expected_factors):
        assert (
            actual[["id", "n_ratings"]].values.tolist()
            == expected[["id", "n_ratings"]].values.tolist()
        )
        np.testing.assert_allclose(
            np.stack(actual.features), np.stack(expected.features), atol=1e-6
        )
        np.testing.assert_allclose(
            actual.squared_error, expected.squared_error, rtol=1e-6
        )


@pytest.mark.parametrize(
    "train",
    [
        lambda ratings: fit_als(ratings, sweeps=4),
        lambda ratings: cross_validate(ratings, grid=[1, 2]),
    ],
)
def test_total_shuffle_size_is_less_than_one_vector_per_rating(spark, train):
    assert (
        measure_shuffle_bytes(
            spark, lambda: train(generate_skewed_ratings(spark, N_RATINGS))
        )
        < 200 * N_RATINGS
    )


def test_partial_sums_are_emitted_in_batches_when_id_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(als_users, "MAX_SUMMED_IDS", 2)
    chunk = (np.arange(10) % 5, np.ones((1, 1)), np.zeros(10, int), np.ones(10))
    messages = list(
        als_users.build_equation_messages([chunk, chunk], np.full(5, True), n_lanes=1)
    )
    partial_sums = [
        np.frombuffer(message["sums"][0].as_py()).reshape(-1, 3) for message in messages
    ]
    assert max(map(len, partial_sums)) == 2 and np.concatenate(partial_sums).sum(
        axis=0
    ).tolist() == [20, 20, 20]
