"""Ingest review dump files into tables, quality reports, clean snapshots and gzip archives."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from playtally.functions.strings import missing_sql
from playtally.operators.cleaning import (
    clean_table,
    is_complete,
    missing_columns,
    require_columns,
)
from playtally.operators.joins import Lookup, shuffle_join
from playtally.operators.profiling import (
    TABLE_METRICS,
    present_counts,
    quality_report,
    render_quality_report,
)
from playtally.operators.ranking import add_row_numbers
from playtally.operators.splits import head_rows
from playtally.operators.tables import union_with_labels
from playtally.schema import (
    REQUIRED_COLUMNS,
    REVIEW_COLUMNS,
    REVIEW_SCHEMA,
    review_fields,
)
from playtally.scratch import materialize
from playtally.sources.decoding import literal_record
from playtally.sources.files import write_text
from playtally.sources.lines import (
    CheckedFiles,
    count_lines,
    number_lines,
    read_lines,
    write_line_files,
)
from playtally.sources.publication import (
    Publication,
    load_published,
    materialize_once,
    publish,
    publish_files,
    publish_table,
    published_folder,
    table_folder,
)
from playtally.sources.records import (
    infer_schema,
    is_json_line,
    parse_records,
    read_literal_records,
    record_keys,
)

# Raw reviews: a table with a unique, ordered ``row_id``, or a path to dump files.
ReviewSource = DataFrame | str

SOURCE_POSITION = ("file_name", "line_no")
# Row ids derived from dumps store the line number in the low bits and the file index in the high bits.
_LINE_BITS = 40


def _select_quarantined(records: DataFrame) -> DataFrame:
    return records.filter("NOT good").select(*SOURCE_POSITION, "line")


def publish_records(records: DataFrame, output: str) -> Mapping[str, DataFrame]:
    """Publish parsed lines under ``output`` as the tables ``reviews`` and ``quarantine``, and return both.

    Each line is written to exactly one table, with its file name and line number to record source order.
    """
    reviews = records.filter("good").drop("line", "good", "absent_keys")
    publish(
        records.sparkSession,
        output,
        Publication({"reviews": reviews, "quarantine": _select_quarantined(records)}),
    )
    return load_published(records.sparkSession, output).tables


def ingest_dumps(
    spark: SparkSession, dumps: str, output: str, infer: bool = False
) -> Mapping[str, DataFrame]:
    """Parse dump files and publish them with :func:`publish_records`.

    Keys outside the review schema are preserved in ``unknown_keys``. If ``infer`` is set,
    the schema is inferred and every key becomes a column.
    """
    return publish_records(
        read_literal_records(spark, dumps, None if infer else REVIEW_SCHEMA), output
    )


def _load_dumps(
    spark: SparkSession, dumps: str, output: str, all_keys: bool = False
) -> DataFrame:
    lines = read_lines(spark, dumps)
    schema = (
        infer_schema(lines, literal_record, REVIEW_SCHEMA)
        if all_keys
        else REVIEW_SCHEMA
    )
    records = number_lines(parse_records(lines, literal_record, schema))
    publish_table(_select_quarantined(records), f"{output}/quarantine")
    return records.filter("good").select(*SOURCE_POSITION, *schema.names)


def with_source_row_id(reviews: DataFrame) -> DataFrame:
    """Replace ``file_name`` and ``line_no`` with a ``row_id`` that preserves their sort order."""
    files = add_row_numbers(
        reviews.select("file_name").distinct(), ["file_name"], "file_no", start=0
    )
    numbered = Lookup.of(files, "file_name").join(reviews, "inner")
    return numbered.selectExpr(
        f"file_no * {2**_LINE_BITS} + line_no AS row_id", *REVIEW_COLUMNS
    )


def load_reviews(spark: SparkSession, source: ReviewSource, output: str) -> DataFrame:
    """Load raw reviews from a source. Malformed dump lines are written to ``output/quarantine``."""
    return (
        with_source_row_id(_load_dumps(spark, source, output))
        if isinstance(source, str)
        else source
    )


def write_quality_report(
    raw: DataFrame, output: str, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Write ``output/quality_report.txt`` in place of an older one, and return the report's rows."""
    report = materialize(quality_report(raw, required))
    text = render_quality_report(
        report, dict(raw.dtypes), missing_columns(raw, required)
    )
    write_text(raw.sparkSession, f"{output}/quality_report.txt", text)
    return report


def clean_and_count(
    raw: DataFrame, output: str, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """The clean table. The numbers of rows before and after cleaning go to ``output/row_counts.json``."""
    counts = raw.agg(
        count("*").alias("before"), count_if(is_complete(raw, required)).alias("after")
    ).first()
    write_text(
        raw.sparkSession, f"{output}/row_counts.json", json.dumps(counts.asDict())
    )
    return clean_table(raw, required)


def clean_head_slice(raw: DataFrame, n_rows: int) -> DataFrame:
    """Add ``slice_position`` to the first ``n_rows`` raw rows (all rows if ``n_rows <= 0``), then clean them."""
    return clean_table(
        add_row_numbers(
            head_rows(require_columns(raw), n_rows), ["row_id"], "slice_position"
        )
    )


def build_clean_snapshot(
    spark: SparkSession,
    source: ReviewSource,
    output: str,
    refresh: bool = False,
    file_format: str = "json",
) -> DataFrame:
    """Return the cleaned reviews from the JSON Lines or Parquet snapshot at ``output/snapshot``.

    The source is read, profiled and cleaned only if no committed snapshot exists or ``refresh`` is set.
    The snapshot is written last, so its commit implies that the quarantine table and report are complete.
    """
    from_dumps = isinstance(source, str)

    def build_snapshot() -> DataFrame:
        raw = _load_dumps(spark, source, output) if from_dumps else source
        write_quality_report(raw.drop(*SOURCE_POSITION) if from_dumps else raw, output)
        return clean_table(raw)

    return materialize_once(
        spark, f"{output}/snapshot", build_snapshot, file_format, refresh
    )


def snapshot_all_keys(spark: SparkSession, dumps: str, output: str) -> DataFrame:
    """Profile, clean and snapshot dump files, keeping the review columns and any additional keys.

    Returns (stage, metric, column_name, value): the report's row counts, plus the non-missing count
    for each key in the raw records and in the reloaded ``output/snapshot``.
    """
    raw = _load_dumps(spark, dumps, output, all_keys=True)
    report = write_quality_report(raw.drop(*SOURCE_POSITION), output)
    snapshot = publish_table(clean_table(raw), f"{output}/snapshot", "json")
    keys = record_keys(raw.schema)
    row_counts = report.filter(
        col("metric").isin(*TABLE_METRICS) & (col("metric") != "rows")
    )
    key_counts = union_with_labels(
        "stage",
        {"before": present_counts(raw, keys), "after": present_counts(snapshot, keys)},
    )
    return row_counts.withColumn("value", col("value").cast("long")).unionByName(
        key_counts
    )


def check_required_columns(
    lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """For each dump file and required column, count the records that have the key and those with a value.

    A file is rejected if any required key is absent from all of its records.
    """
    schema = review_fields(*required)
    records = parse_records(
        lines.select("file_name", "line"), literal_record, schema, key_details=True
    )
    checks_sql = ", ".join(
        f"""struct('{field.name}' AS column_name,
                   count_if(NOT array_contains(absent_keys, '{field.name}')) AS n_with_key,
                   count_if(NOT {missing_sql(field)}) AS n_present)"""
        for field in schema
    )
    file_stats = records.groupBy("file_name").agg(
        expr("count_if(good) AS n_records"), expr(f"array({checks_sql}) AS checks")
    )
    accepted_sql = "array_min(checks.n_with_key) > 0 AS file_accepted"
    column_stats = file_stats.selectExpr(
        "file_name", "n_records", "inline(checks)", accepted_sql
    )
    return column_stats.withColumn("absent", expr("n_with_key = 0"))


def compress_json_lines(spark: SparkSession, source: str, archive: str) -> DataFrame:
    """Gzip each file whose lines are all valid JSON, and return a status row for every input file.

    All lines are validated before writing, so a rejected file leaves no partial output. The new files
    replace the previous version under ``archive``, which stays current if the job is interrupted.
    ``n_written`` is counted by reading the archive back.
    """
    files = CheckedFiles.of(spark, source, is_json_line("line"))
    publish_files(
        spark,
        archive,
        lambda folder: write_line_files(
            files.accepted, folder, "place", "gzip", files.in_order
        ),
    )
    written_counts = count_lines(spark, published_folder(spark, archive), "n_written")
    return shuffle_join(files.verdicts, written_counts, "file_name", "left").fillna(
        0, "n_written"
    )


def archive_table(table: DataFrame, export_path: str, archive: str) -> DataFrame:
    """Publish a table as JSON Lines under ``export_path``, archive those files, and return the archived rows."""
    spark = table.sparkSession
    publish_table(table, export_path, "json")
    compress_json_lines(spark, table_folder(spark, export_path), archive)
    return spark.read.json(
        published_folder(spark, archive),
        table.schema,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
