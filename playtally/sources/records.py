"""Parse raw files with one Python literal or JSON object per line into typed DataFrames."""

import re
import warnings
from collections import Counter
from collections.abc import Iterator
from itertools import chain, count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from playtally.functions.strings import quote_identifier, string_literal
from playtally.scratch import materialize_with_metrics
from playtally.sources import decoding
from playtally.sources.lines import number_lines, read_lines

# Files with more distinct keys than this probably use data values as keys.
MAX_INFERRED_COLUMNS = 1000
# Metadata columns that readers add alongside the record fields.
READER_COLUMNS = (
    "file_name",
    "line_no",
    "line",
    "good",
    "absent_keys",
    "unknown_keys",
    "row_id",
)

KINDS = (*decoding.VALUE_KINDS.values(), "other")
_CONVERSION_ISSUES = ("too_wide", "too_fine")
_COLUMN_TYPES = {
    column_type.simpleString(): column_type for column_type in decoding.CONVERTERS
}

_KEY_DETAILS = [
    StructField("absent_keys", ArrayType(StringType())),
    StructField("unknown_keys", MapType(StringType(), StringType())),
]


def _decode_utf8_lines(lines: pa.Array) -> Iterator[str]:
    """Decode lines as UTF-8. Null or undecodable lines become empty strings, which every format rejects."""
    for raw_bytes in lines.cast(pa.binary()).fill_null(b"").to_numpy(False):
        try:
            yield raw_bytes.decode()
        except UnicodeDecodeError:
            yield ""


def _decode_all(batch: pa.RecordBatch, decoder: decoding.Decoder) -> list[dict | None]:
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", SyntaxWarning)
        records = list(map(decoder, _decode_utf8_lines(batch["line"])))
    return [
        record if not record or "".join(record).isascii() else _sanitize_keys(record)
        for record in records
    ]


def _sanitize_keys(record: dict) -> dict:
    return {decoding.as_string(key): value for key, value in record.items()}


def record_keys(schema: StructType) -> dict[str, str]:
    """Map each data column to its source record key. The two differ only if the key was unusable as a column name."""
    return {
        field.name: field.metadata.get("key", field.name)
        for field in schema
        if field.name not in READER_COLUMNS
    }


def parse_records(
    lines: DataFrame,
    decoder: decoding.Decoder,
    schema: StructType,
    key_details: bool = False,
) -> DataFrame:
    """Parse a batch or streaming DataFrame of lines, adding the ``good`` flag and the schema's columns.

    A value of the wrong type becomes null without invalidating its record. ``line`` is kept only for
    malformed records. With ``key_details``, ``absent_keys`` lists the schema keys missing from a record,
    and ``unknown_keys`` maps its extra keys to their JSON-encoded values.
    """
    unsupported = [
        field.name for field in schema if field.dataType not in decoding.CONVERTERS
    ]
    if unsupported:
        raise TypeError(
            f"columns must be string, double, bigint or boolean: {', '.join(unsupported)}"
        )
    inferred_text_columns = {
        field.name
        for field in schema
        if field.metadata.get("data_type") in ("string", "nested")
    }
    converters = {
        field.metadata.get("key", field.name): (
            field.name,
            (
                decoding.as_text
                if field.name in inferred_text_columns
                else decoding.CONVERTERS[field.dataType]
            ),
        )
        for field in schema
    }
    input_fields = [StructField(field.name, field.dataType) for field in lines.schema]
    output_schema = StructType(
        [
            *input_fields,
            StructField("good", BooleanType()),
            *schema,
            *(_KEY_DETAILS if key_details else []),
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def extract_unknown_keys(record: dict) -> dict[str, str]:
        return {
            key: decoding.as_json(record[key])
            for key in record
            if key not in converters
        }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = _decode_all(batch, decoder)
            is_valid = pa.array([record is not None for record in decoded], pa.bool_())
            records = [record or {} for record in decoded]
            columns = dict(zip(batch.column_names, batch.columns))
            columns.update(
                good=is_valid, line=pc.if_else(is_valid, None, batch["line"])
            )
            for key, (name, convert) in converters.items():
                columns[name] = [convert(record.get(key)) for record in records]
            if key_details:
                columns["absent_keys"] = [
                    [name for name in converters if name not in record]
                    for record in records
                ]
                columns["unknown_keys"] = [
                    list(extract_unknown_keys(record).items()) for record in records
                ]
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return lines.mapInArrow(parse_batches, output_schema).withColumn(
        "line", make_valid_utf8("line")
    )


def is_json_line(column: str) -> Column:
    """Return a boolean column that is true where the line is exactly one JSON value."""

    @arrow_udf("boolean")
    def validate(lines: pa.Array) -> pa.Array:
        return pa.array(map(decoding.is_json, _decode_utf8_lines(lines)), pa.bool_())

    return validate(column)


def _find_conversion_issues(value: object) -> list[str]:
    if type(value) is not int or abs(value) <= 2**53:
        return []
    return [
        issue
        for issue, convert in zip(
            _CONVERSION_ISSUES, (decoding.as_bigint, decoding.as_double)
        )
        if convert(value) != value
    ]


def profile_keys(lines: DataFrame, decoder: decoding.Decoder) -> DataFrame:
    """For each top-level key (``field``), count the records by value type and infer a column type.

    ``n_too_wide`` counts integers that overflow a bigint; ``n_too_fine`` counts those that lose precision as a double.
    """

    def count_value_kinds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                record for record in _decode_all(batch, decoder) if record is not None
            ]
            counts = Counter(
                (key, decoding.kind_of(value))
                for record in records
                for key, value in record.items()
            )
            counts.update(
                (key, issue)
                for record in records
                for key, value in record.items()
                for issue in _find_conversion_issues(value)
            )
            counts[None, "record"] = len(records)
            fields = pa.array([key for key, _ in counts], pa.string())
            yield pa.record_batch(
                {
                    "field": fields,
                    "kind": [kind for _, kind in counts],
                    "n": list(counts.values()),
                }
            )

    partial_counts = lines.select("line").mapInArrow(
        count_value_kinds, "field string, kind string, n long"
    )
    agg_exprs = [
        expr(f"sum(if(kind = '{kind}', n, 0)) AS n_{kind}")
        for kind in (*KINDS, *_CONVERSION_ISSUES, "record")
    ]
    counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("field").agg(*agg_exprs),
        records="coalesce(sum(n_record), 0)",
    )
    non_null_count_sql = " + ".join(f"n_{kind}" for kind in KINDS if kind != "null")
    return counts.where("field IS NOT NULL").selectExpr(
        "field",
        f"{metrics['records']} - n_null - ({non_null_count_sql}) AS n_absent",
        *(f"n_{kind}" for kind in (*KINDS, *_CONVERSION_ISSUES)),
        f"""CASE {non_null_count_sql}
              WHEN 0 THEN 'string'
              WHEN n_boolean THEN 'boolean'
              WHEN n_integer THEN 'bigint'
              WHEN n_integer + n_float THEN 'double'
              WHEN n_other THEN 'nested'
              ELSE 'string'
            END AS inferred_type""",
    )


def infer_schema(
    lines: DataFrame,
    decoder: decoding.Decoder,
    declared_schema: StructType | None = None,
    max_columns: int = MAX_INFERRED_COLUMNS,
) -> StructType:
    """Extend ``declared_schema`` with a column for every undeclared key, using a type that fits all its values.

    Keys with mixed or nested values become string columns, with non-string values encoded as JSON. Keys that
    are invalid column names or collide case-insensitively get a sanitized, unique name such as ``ID_2``.
    Each inferred column's metadata stores its source ``key`` and its ``data_type``.
    """
    fields = list(declared_schema or [])
    undeclared_keys = profile_keys(lines, decoder).where(
        ~col("field").isin([field.name for field in fields])
    )
    profiles = undeclared_keys.take(max_columns + 1)
    if len(profiles) > max_columns:
        raise ValueError(
            f"the records have more than {max_columns} distinct keys; declare a schema or allow more"
        )
    used_names = {
        name.lower()
        for name in (*READER_COLUMNS, *lines.columns, *(field.name for field in fields))
    }
    for profile in sorted(profiles, key=lambda row: (row.n_absent, row.field)):
        base_name = re.sub(
            r"^(?![A-Za-z])", "key_", re.sub(r"\W", "_", profile.field, flags=re.ASCII)
        )
        name = next(
            name
            for name in chain([base_name], (f"{base_name}_{i}" for i in count(2)))
            if name.lower() not in used_names
        )
        used_names.add(name.lower())
        is_lossy = {"bigint": profile.n_too_wide, "double": profile.n_too_fine}.get(
            profile.inferred_type
        )
        data_type = "string" if is_lossy else profile.inferred_type
        column_type = _COLUMN_TYPES.get(data_type, StringType())
        fields.append(
            StructField(
                name,
                column_type,
                metadata={"key": profile.field, "data_type": data_type},
            )
        )
    return StructType(fields)


def _read_records(
    spark: SparkSession,
    path: str,
    decoder: decoding.Decoder,
    schema: StructType | None,
    max_columns: int,
) -> DataFrame:
    lines = read_lines(spark, path)
    resolved_schema = (
        infer_schema(lines, decoder, max_columns=max_columns)
        if schema is None
        else schema
    )
    return number_lines(
        parse_records(lines, decoder, resolved_schema, key_details=schema is not None)
    )


def read_literal_records(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    max_columns: int = MAX_INFERRED_COLUMNS,
) -> DataFrame:
    """Read plain or gzipped Python dict literals with file name and line number. Infer the schema if omitted."""
    return _read_records(spark, path, decoding.literal_record, schema, max_columns)


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    max_columns: int = MAX_INFERRED_COLUMNS,
) -> DataFrame:
    """Read plain or gzipped JSON Lines with file name and line number. Infer the schema if omitted."""
    return _read_records(spark, path, decoding.json_record, schema, max_columns)


def unpivot_records(records: DataFrame) -> DataFrame:
    """Unpivot inferred columns to one row per non-null value, stored in the matching ``as_<type>`` column."""

    def build_cell_sql(key: str, data_type: str, value: str) -> str:
        storage_type = "string" if data_type == "nested" else data_type
        sql_types = ("boolean", "bigint", "double", "string")
        values_sql = ", ".join(
            f"{value if sql_type == storage_type else 'NULL'}::{sql_type} AS as_{sql_type}"
            for sql_type in sql_types
        )
        return f"if({value} IS NULL, NULL, struct({string_literal(key)} AS field, '{data_type}' AS data_type, {values_sql}))"

    cell_exprs = [
        build_cell_sql(**field.metadata, value=quote_identifier(field.name))
        for field in records.schema
        if field.metadata
    ]
    non_null_cells_sql = f"array_compact(array({', '.join(cell_exprs) or build_cell_sql('', 'string', 'NULL')}))"
    return records.selectExpr("file_name", "line_no", f"inline({non_null_cells_sql})")


def write_json_lines(df: DataFrame, folder: str) -> DataFrame:
    """Write JSON Lines to a new directory, keeping null fields, and return a DataFrame backed by the written files."""
    df.write.json(folder, ignoreNullFields=False)
    return df.sparkSession.read.json(folder, df.schema, mode="FAILFAST")
