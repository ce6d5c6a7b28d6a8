"""Schemas and column definitions for reviews."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REVIEW_SCHEMA = StructType(
    [
        StructField("username", StringType()),
        StructField("product_id", StringType()),
        StructField("hours", DoubleType()),
        StructField("early_access", BooleanType()),
        StructField("text", StringType()),
        StructField("date", StringType()),
        StructField("products", LongType()),
        StructField("page", LongType()),
        StructField("page_order", LongType()),
        StructField("found_funny", LongType()),
    ]
)
REVIEW_COLUMNS = tuple(REVIEW_SCHEMA.names)
REVIEW_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in REVIEW_SCHEMA
)

# Cleaning drops reviews that are missing any of these values, since no model can use them.
REQUIRED_COLUMNS = ("hours", "early_access", "text")

# Maps each entity type to its ID column.
ID_COLUMNS = {"user": "username", "product": "product_id"}

# Schema of a live feed record: delivery metadata followed by the review fields.
FEED_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("fetched_at", TimestampType()),
        *REVIEW_SCHEMA,
    ]
)


def review_fields(*names: str) -> StructType:
    """Return the review schema pruned to the named fields, so that parsers skip the rest."""
    return StructType([REVIEW_SCHEMA[name] for name in names])
