"""SQL expressions for trimming whitespace and detecting missing values.

These expressions are built for every column of a table, so they use SQL strings, which need one
JVM call per column rather than a dozen.
"""

from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

# Unicode White_Space plus the separators U+001C to U+001F. Spark's built-in trim removes only U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_WHITESPACE_LITERAL = f"'{WHITESPACE}'"
_WHITESPACE_LAST_BYTES = (
    f"X'{bytes(sorted({char.encode()[-1] for char in WHITESPACE})).hex()}'"
)


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (FloatType, DoubleType))


def _starts_with_space_sql(column: str) -> str:
    """Build a SQL predicate that is true if the value starts with whitespace or is empty."""
    return f"contains({_WHITESPACE_LITERAL}, left({column}, 1))"


def stripped_sql(name: str) -> str:
    """Build a SQL expression that trims leading and trailing whitespace.

    Both ``btrim`` and finding the last character scan the whole string, so ``btrim`` runs only if
    the first character is whitespace or the last byte could end a whitespace character.
    """
    column = quote_identifier(name)
    padded = f"{_starts_with_space_sql(column)} OR contains({_WHITESPACE_LAST_BYTES}, substr(binary({column}), -1))"
    return f"if({padded}, btrim({column}, {_WHITESPACE_LITERAL}), {column})"


def missing_sql(field: StructField) -> str:
    """Build a SQL predicate that is true if the raw value is null, NaN or blank."""
    column = quote_identifier(field.name)
    if is_text(field):
        return f"({column} IS NULL OR {_starts_with_space_sql(column)} AND btrim({column}, {_WHITESPACE_LITERAL}) = '')"
    if is_floating(field):
        return f"({column} IS NULL OR isnan({column}))"
    return f"({column} IS NULL)"
