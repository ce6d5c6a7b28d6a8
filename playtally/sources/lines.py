"""Read and write text files as DataFrames with one row per line.

A logical file is either a single file or a ``file_name=NAME`` partition directory of ordered part
files. This module writes the partitioned form so that large files can be written and read in
parallel; concatenating the parts, gzipped or not, yields the single file. ``file_name`` is relative
to the input directory, so files with the same name in different subdirectories do not collide.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from playtally.operators.joins import Lookup
from playtally.scratch import materialize, materialize_with_metrics
from playtally.session import task_slots
from playtally.sources.listing import InputPath

_COMPRESSED_OR_PARTITIONED = re.compile(
    r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$|/file_name=[^/]+/[^/]+$",
    re.IGNORECASE,
)


def _url_decode_sql(sql: str) -> str:
    return f"url_decode(replace({sql}, '+', '%2B'))"


def _with_file_name(lines: DataFrame) -> DataFrame:
    """Derive ``file_name`` from ``_path``. Spark escapes partition values twice: in the directory name and the URI."""
    parent_sql, name_sql = (
        f"regexp_extract(_path, '^(.*/)?file_name=([^/]+)/[^/]+$', {group})"
        for group in (1, 2)
    )
    partitioned_name_sql = (
        f"{_url_decode_sql(parent_sql)} || {_url_decode_sql(_url_decode_sql(name_sql))}"
    )
    return lines.selectExpr(
        f"if({name_sql} = '', {_url_decode_sql('_path')}, {partitioned_name_sql}) AS file_name",
        "*",
    )


def _relative_path_sql(source: InputPath) -> str:
    return f"regexp_extract(_metadata.file_path, '^[^/]*(?://[^/]*)?(?:/[^/]+){{{source.n_folders}}}/(.*)', 1) AS _path"


def write_line_files(
    lines: DataFrame,
    folder: str,
    order_by: str,
    compression: str = "none",
    in_order: bool = False,
) -> None:
    """Write the ``line`` column to a new directory, partitioned by ``file_name`` and sorted by ``order_by``.

    Set ``in_order`` to skip the shuffle when each file's lines are already ordered across partitions.
    """
    partitioned = lines if in_order else lines.repartitionByRange("file_name", order_by)
    ordered = partitioned.sortWithinPartitions("file_name", order_by)
    ordered.select("file_name", "line").write.partitionBy("file_name").text(
        folder, compression
    )


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    def scan(source: InputPath) -> DataFrame:
        lines = spark.read.text(source.path, recursiveFileLookup=True)
        return lines.selectExpr(
            "value AS line",
            _relative_path_sql(source),
            "_metadata.file_block_start AS _block",
        )

    source = InputPath.of(spark, path)
    raw_lines = scan(source)
    if staging_dir := source.readable_copies():
        raw_lines = raw_lines.union(scan(InputPath.of(spark, staging_dir)))
    return raw_lines.withColumn("_position", monotonically_increasing_id())


def _repartition_lines(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.repartition(
        max(raw_lines.rdd.getNumPartitions(), task_slots(raw_lines.sparkSession)),
        "_position",
    )


def _select_line_columns(raw_lines: DataFrame) -> DataFrame:
    segment_sql = "struct(length(_path), _path, _block) AS _segment"
    return _with_file_name(raw_lines).selectExpr(
        "file_name", "line", segment_sql, "_position"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as ``file_name``, ``line`` and the position columns :func:`number_lines` needs.

    Gzip files are not splittable, so the lines are repartitioned before any expensive
    processing.
    """
    return _select_line_columns(_repartition_lines(_scan_lines(spark, path)))


def count_lines(spark: SparkSession, path: str, count_column: str) -> DataFrame:
    """Count the lines per ``file_name`` under ``path`` without shuffling the lines themselves."""
    part_counts = _with_file_name(_scan_lines(spark, path).groupBy("_path").count())
    return part_counts.groupBy("file_name").agg(F.sum("count").alias(count_column))


def number_lines(lines: DataFrame) -> DataFrame:
    """Convert the positions from :func:`read_lines` into a 1-based ``line_no`` within each file.

    Positions are consecutive within an input split (segment), so one offset per segment is enough
    and the lines never need sorting. The result is materialized.
    """
    lines = materialize(lines)
    segments = lines.groupBy("file_name", "_segment").agg(
        expr("max(_position) AS last"), expr("count(*) AS n")
    )
    running_total_sql = "sum(n) OVER (PARTITION BY file_name ORDER BY _segment)"
    offsets = segments.selectExpr("_segment", f"{running_total_sql} - last AS _offset")
    numbered = (
        Lookup.of(offsets, "_segment")
        .join(lines, "inner")
        .withColumn("line_no", expr("_position + _offset"))
    )
    return numbered.drop("_segment", "_position", "_offset")


@dataclass(frozen=True)
class CheckedFiles:
    """Line validation results. ``verdicts`` has ``n_lines``, ``n_invalid`` and ``first_invalid_line`` per file.

    ``accepted`` has the lines of fully valid files, with ``place`` as the sort key. Plain files are splittable,
    so their lines are not repartitioned; pass ``in_order`` to :func:`write_line_files` to avoid a needless shuffle.
    """

    verdicts: DataFrame
    accepted: DataFrame
    in_order: bool

    @classmethod
    def of(cls, spark: SparkSession, path: str, is_valid: Column) -> "CheckedFiles":
        raw_lines = _scan_lines(spark, path)
        all_plain_files = not any(
            map(_COMPRESSED_OR_PARTITIONED.search, raw_lines.inputFiles())
        )
        lines = (
            raw_lines if all_plain_files else materialize(_repartition_lines(raw_lines))
        )
        segments = (
            lines.withColumn("valid", is_valid)
            .groupBy("_path", "_block")
            .agg(
                expr("count(*) AS n"),
                expr("count_if(NOT valid) AS n_invalid"),
                expr("min(_position) AS first"),
                expr("min(_position) FILTER (WHERE NOT valid) AS first_invalid"),
            )
        )
        file_window = (
            "OVER (PARTITION BY file_name ORDER BY length(_path), _path, _block)"
        )
        segments, metrics = materialize_with_metrics(
            _with_file_name(segments).selectExpr(
                "*",
                f"sum(n) {file_window} - n + first_invalid - first + 1 AS invalid_line",
                f"lag(first) {file_window} > first AS is_early",
            ),
            n_early="count_if(is_early)",
        )
        agg_exprs = (
            "sum(n) AS n_lines",
            "sum(n_invalid) AS n_invalid",
            "min(invalid_line) AS first_invalid_line",
        )
        file_stats = Lookup.of(
            segments.groupBy("file_name").agg(*map(expr, agg_exprs)), "file_name"
        )
        in_order = all_plain_files and not metrics["n_early"] and file_stats.is_small
        sort_key = "_position" if in_order else "struct(_segment, _position)"
        accepted = file_stats.join(_select_line_columns(lines), "inner").filter(
            "n_invalid = 0"
        )
        return cls(
            file_stats.table,
            accepted.selectExpr("file_name", "line", f"{sort_key} AS place"),
            in_order,
        )


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream ``file_name`` and ``line`` from files arriving in a directory. Hidden files are logged at startup."""
    source = InputPath.of(spark, folder)
    source.report_skipped(sorted(source.hidden()))
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    raw_lines = reader.text(folder, recursiveFileLookup=True).selectExpr(
        "value AS line", _relative_path_sql(source)
    )
    return _with_file_name(raw_lines.repartition(task_slots(spark))).drop("_path")
