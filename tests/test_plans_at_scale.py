"""Test the physical plan properties that jobs need to scale to very large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from playtally.models.als import RatingBlocks
from playtally.models.features import FeatureRecipe
from playtally.operators.joins import Lookup
from playtally.operators.ranking import add_running_total
from playtally.operators.terms import fit_vocabulary, normalized_term_counts
from playtally.plans.holdout import Corpus
from playtally.plans.periods import DatedCorpus
from playtally.queries import catalog, splits, text
from playtally.session import BROADCAST_BYTES, ROWS_PER_TASK
from tests.support import override_spark_conf, get_query_plan

N_ROWS = 60_000


def compute_largest_group_share(df, group_expr) -> float:
    return (
        max(
            n
            for _, n in df.withColumn("group", group_expr)
            .groupBy("group")
            .count()
            .collect()
        )
        / N_ROWS
    )


@pytest.fixture(params=["'hot'", "NULL"])
def skewed(request, spark):
    """Yield a DataFrame where a third of the rows share one key, with the session set to 32 shuffle partitions."""
    spark_conf = {
        ROWS_PER_TASK: "500",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_spark_conf(spark, spark_conf):
        df = spark.range(0, N_ROWS, numPartitions=16)
        yield df.selectExpr(
            "id", f"if(id % 3 = 0, {request.param}, string(id % 5000)) AS key"
        )


def test_cleaning_uses_column_pruning_and_predicate_pushdown(spark, crawl):
    plan = get_query_plan(splits.year_split(spark, crawl))
    assert (
        "ReadSchema: struct<row_id:bigint,hours:double,early_access:boolean,text:string,date:string>"
        in plan
    )
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    for condition in (
        "IsNotNull(text)",
        "IsNotNull(early_access)",
        "GreaterThanOrEqual(hours,0.0)",
    ):
        assert condition in pushed_filters
    assert "Exchange" not in plan and "Python" not in plan


def test_training_split_filter_is_pushed_down(spark, crawl):
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(row_id,",
        get_query_plan(text.term_statistics(spark, crawl)),
    )


@pytest.mark.parametrize("query", [text.review_tokens, text.term_statistics])
def test_text_queries_use_single_arrow_udf_evaluation(spark, crawl, query):
    assert re.findall(
        r"^\(\d+\) (\w+EvalPython)", get_query_plan(query(spark, crawl)), re.MULTILINE
    ) == ["ArrowEvalPython"]


def test_tfidf_broadcasts_vocabulary_but_not_documents(spark, crawl):
    plan = get_query_plan(text.tfidf_vectors(spark, crawl))
    broadcasts = re.findall(r"\) BroadcastExchange\nInput (.*)", plan)
    assert broadcasts and not any("row_id" in columns for columns in broadcasts)


@pytest.mark.parametrize("kind", [Corpus, DatedCorpus])
def test_hours_scan_prunes_terms_and_term_counts_avoid_shuffle(spark, crawl, kind):
    documents = kind.of(catalog.reviews(spark, crawl), FeatureRecipe(())).documents
    assert "ReadSchema: struct<hours:double>" in get_query_plan(
        documents.groupBy("hours").count()
    )
    plan = get_query_plan(normalized_term_counts(documents, fit_vocabulary(documents)))
    assert (
        "Exchange" not in plan
        and len(re.findall(r"^\(\d+\) Scan", plan, re.MULTILINE)) == 1
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    df = spark.range(100)
    lookup = Lookup.of(df.selectExpr("id", "repeat('x', 1000) AS wide"), "id")
    assert 100_000 < lookup.n_bytes < 110_000
    assert "BroadcastHashJoin" in get_query_plan(lookup.join(df))
    with override_spark_conf(spark, {BROADCAST_BYTES: "100000"}):
        assert "Broadcast" not in get_query_plan(lookup.join(df))


@pytest.mark.parametrize("broadcast_limit", ["1000", "-1"], ids=["split", "salted"])
def test_large_lookup_join_avoids_partition_skew(spark, skewed, broadcast_limit):
    with override_spark_conf(spark, {BROADCAST_BYTES: broadcast_limit}):
        joined = Lookup.of(
            skewed.groupBy("key").agg(F.max("id").alias("last")), "key"
        ).join(skewed)
    assert compute_largest_group_share(joined, spark_partition_id()) < 0.1


def test_running_totals_avoid_partition_skew(skewed):
    numbered = add_running_total(skewed, ["key"], "id", "place").filter("place > 0")
    assert compute_largest_group_share(numbered, spark_partition_id()) < 0.1


def test_rating_blocks_are_balanced_with_hot_user_and_product(skewed):
    blocks = RatingBlocks.of(
        skewed.fillna("hot").selectExpr(
            "key AS user", "left(key, 3) AS product", "1 AS rating"
        )
    )
    for side in (blocks.users, blocks.products):
        assert compute_largest_group_share(side.ratings, col("block")) < 0.05
