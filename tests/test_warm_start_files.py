"""Tests for the tables published during an ALS warm start."""

from playtally.plans import refreshing
from playtally.queries.recommendation import als_warm_start


def test_publishes_product_factors_every_iteration_and_user_factors_once(
    spark, odd, monkeypatch
):
    published_tables = []

    def publish_spy(spark, root, publication, original_publish=refreshing.publish):
        published_tables.append(set(publication.tables))
        original_publish(spark, root, publication)

    monkeypatch.setattr(refreshing, "publish", publish_spy)
    assert als_warm_start(spark, odd).count() == 5
    assert ["product_factors" in tables for tables in published_tables] == [True] * 5
    assert ["user_factors" in tables for tables in published_tables] == [False] * 4 + [
        True
    ]
