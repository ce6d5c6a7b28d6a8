"""Extract years from free-form review dates and UTC dates from fetch timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from playtally.functions.strings import quote_identifier


def year_prefix(column: str) -> Column:
    """Parse the first four characters as a year, returning null unless all four are ASCII digits."""
    return expr(
        f"try_cast(regexp_substr({quote_identifier(column)}, '^[0-9]{{4}}') AS int)"
    )


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return expr(
        f"date_from_unix_date(cast(floor(unix_seconds({quote_identifier(column)}) / 86400) AS int))"
    )
