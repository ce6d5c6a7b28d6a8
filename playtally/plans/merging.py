"""Merge-on-read snapshot of cleaned reviews that supports incremental upserts.

The snapshot consists of a large ``base`` table and a small ``winners`` table of the latest upserts.
Each row has an ``origin``: 'kept' rows come from the initial load and use their row id as
``source_id``; 'updated' and 'inserted' rows use their delivery id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playtally.operators.cleaning import IS_INTERACTION, clean_table
from playtally.operators.joins import Lookup, shuffle_join
from playtally.operators.ranking import latest_per_key
from playtally.schema import REVIEW_COLUMNS
from playtally.sources.publication import Publication, load_published, publish

MERGE_KEYS = ["username", "product_id"]
_RECENCY = "struct(fetched_at, source_id)"


def _apply_upserts(base: DataFrame, winners: DataFrame) -> DataFrame:
    return (
        Lookup.of(winners.select(MERGE_KEYS), *MERGE_KEYS)
        .join(base, "anti")
        .select(base.columns)
        .unionByName(winners)
    )


def _publish_base(base: DataFrame, root: str) -> None:
    publish(
        base.sparkSession, root, Publication({"base": base, "winners": base.limit(0)})
    )


def create_snapshot(raw: DataFrame, root: str) -> DataFrame:
    """Clean the raw reviews, publish them as the initial snapshot, and return it."""
    provenance = [
        "'kept' AS origin",
        "row_id AS source_id",
        "NULL::timestamp AS fetched_at",
    ]
    _publish_base(clean_table(raw).selectExpr(*provenance, *REVIEW_COLUMNS), root)
    return load_published(raw.sparkSession, root).tables["base"]


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read the snapshot with all upserts applied."""
    return _apply_upserts(**load_published(spark, root).tables)


def upsert_deliveries(
    feed: DataFrame, root: str, compaction_ratio: float = 0.25
) -> DataFrame:
    """Upsert the latest clean delivery for each (user, product) pair, and return the new snapshot.

    New deliveries are deduplicated against earlier ones, so feeds can be replayed or merged out of
    order. Only the base table's key and provenance columns are read; it is compacted once the upserts
    exceed ``compaction_ratio`` of its row count. The new snapshot is published atomically.
    """
    spark = feed.sparkSession
    tables = load_published(spark, root).tables
    base = tables["base"]
    previous_upserts = tables["winners"].drop("origin")
    incoming = (
        clean_table(feed)
        .filter(IS_INTERACTION)
        .withColumnRenamed("delivery_id", "source_id")
    )
    deliveries = previous_upserts.union(incoming.select(previous_upserts.columns))
    latest = Lookup.of(
        latest_per_key(deliveries, MERGE_KEYS, ["fetched_at", "source_id"]), *MERGE_KEYS
    )

    base_matches = (
        latest.with_table(latest.table.select(MERGE_KEYS))
        .join(base, "semi")
        .groupBy(*MERGE_KEYS)
        .agg(
            expr("bool_or(origin != 'inserted') AS was_loaded"),
            expr(f"max({_RECENCY}) FILTER (WHERE origin != 'kept') AS merged"),
        )
    )
    upserts = shuffle_join(latest.table, base_matches, MERGE_KEYS, "left").filter(
        f"merged IS NULL OR merged < {_RECENCY}"
    )
    upserts = upserts.withColumn(
        "origin", expr("if(was_loaded, 'updated', 'inserted')")
    ).select(base.columns)
    if latest.n_rows > compaction_ratio * base.count():
        _publish_base(_apply_upserts(base, upserts), root)
    else:
        publish(spark, root, Publication({"winners": upserts}), carry=["base"])
    return read_snapshot(spark, root)
