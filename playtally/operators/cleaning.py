"""Clean and validate raw reviews for modelling. Columns not covered by a rule pass through."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from playtally.errors import MissingColumnsError
from playtally.functions.strings import (
    is_floating,
    is_text,
    missing_sql,
    quote_identifier,
    stripped_sql,
)
from playtally.operators.splits import head_rows
from playtally.schema import REQUIRED_COLUMNS

# Predicates for hours that can be log-transformed and reviews that can be used to train a recommender.
HAS_VALID_HOURS = "hours >= 0 AND hours < double('inf')"
IS_INTERACTION = "username IS NOT NULL AND product_id IS NOT NULL"


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace from every string column."""
    return df.withColumns(
        {
            field.name: expr(stripped_sql(field.name))
            for field in df.schema
            if is_text(field)
        }
    )


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null, so that missing values have a single representation."""
    string_exprs = {
        field.name: f"nullif({quote_identifier(field.name)}, '')"
        for field in df.schema
        if is_text(field)
    }
    float_exprs = {
        field.name: f"if(isnan({quote_identifier(field.name)}), NULL, {quote_identifier(field.name)})"
        for field in df.schema
        if is_floating(field)
    }
    return df.withColumns(
        {name: expr(sql) for name, sql in (string_exprs | float_exprs).items()}
    )


def normalize_values(df: DataFrame) -> DataFrame:
    """Trim strings and convert missing values to null, without dropping rows."""
    return blank_to_null(trim_strings(df))


def missing_columns(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> list[str]:
    """Return the required columns that are missing from ``df``."""
    return [name for name in required if name not in df.columns]


def require_columns(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` if a required column is missing."""
    if missing := missing_columns(df, required):
        raise MissingColumnsError(missing)
    return df


def is_complete(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return a predicate that is true when no required value is null, NaN or blank."""
    schema = require_columns(df, required).schema
    return expr(
        " AND ".join(
            ["true", *(f"NOT {missing_sql(schema[name])}" for name in required)]
        )
    )


def drop_incomplete(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows missing a required value. Duplicates and rows missing only optional values are kept."""
    return df.filter(is_complete(df, required))


def clean_table(
    df: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    limit: int = -1,
    order_by: str = "row_id",
) -> DataFrame:
    """Drop incomplete rows and normalise values. If set, ``limit`` selects the first raw rows before cleaning.

    The filter runs before normalisation, so it is pushed down to the file scan and only retained rows are trimmed.
    """
    return normalize_values(drop_incomplete(head_rows(df, limit, order_by), required))


def filter_valid_reviews(raw_df: DataFrame) -> DataFrame:
    """Return cleaned reviews with finite, non-negative hours."""
    return clean_table(require_columns(raw_df).filter(HAS_VALID_HOURS))


def filter_interactions(raw_df: DataFrame) -> DataFrame:
    """Return valid reviews that have both a username and a product id."""
    return filter_valid_reviews(raw_df).filter(IS_INTERACTION)


def select_model_columns(
    df: DataFrame, features: Sequence[str], label: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the keys, features and label (as ``target``); raise an error listing any missing columns."""
    require_columns(df, [*keys, *features, label])
    return df.selectExpr(
        *map(quote_identifier, [*keys, *features]),
        f"{quote_identifier(label)} AS target",
    )
