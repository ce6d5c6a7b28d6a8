"""Test resuming a warm start that publishes user factors only on the final sweep."""

import pytest

from playtally.plans import refreshing
from playtally.sources.publication import load_published
from tests.support import assert_same_rows, make_review, create_reviews_df


def test_resuming_interrupted_warm_start_publishes_user_factors(
    spark, tmp_path, monkeypatch
):
    raw_df = create_reviews_df(
        spark,
        [
            make_review(i, username=f"u{i % 7}", product_id=str(i % 3), hours=1.0 + i)
            for i in range(30)
        ],
    )
    initial_factors = spark.range(3).selectExpr(
        "string(id) AS id", "array(1D, id / 2) AS features"
    )
    baseline_root = str(tmp_path / "whole")
    interrupted_root = str(tmp_path / "stopped")

    def publish_then_interrupt(*args, publish=refreshing.publish):
        publish(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refreshing, "publish", publish_then_interrupt)
        refreshing.warm_start(
            raw_df, initial_factors, interrupted_root, sweeps=2, interim_users=False
        )
    assert "user_factors" not in load_published(spark, interrupted_root).tables

    resumed = refreshing.warm_start(
        raw_df, initial_factors, interrupted_root, sweeps=1, interim_users=False
    )
    assert_same_rows(
        resumed, refreshing.warm_start(raw_df, initial_factors, baseline_root, sweeps=1)
    )
    user_factors = (
        load_published(spark, root).tables["user_factors"]
        for root in (interrupted_root, baseline_root)
    )
    assert_same_rows(
        *(df.selectExpr("id", "posexplode(features)") for df in user_factors)
    )
