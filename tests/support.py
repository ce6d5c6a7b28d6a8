"""Test helpers for comparing results and running SQL over a directory of Parquet tables."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from playtally.operators.tables import create_metrics_table
from playtally.queries.catalog import Query
from playtally.queries.catalog_sql import CLEAN, USABLE, build_query
from playtally.schema import REVIEW_COLUMNS, REVIEW_DDL
from playtally.session import BROADCAST_BYTES, ROWS_PER_TASK, parallel_map

# Forces the large-table code paths on small inputs: broadcasting is disabled and hot keys are split.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: "-1",
    ROWS_PER_TASK: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def make_review(row_id: int, **overrides) -> dict:
    """Build a complete review record from default values and the given overrides."""
    defaults = {
        "username": "ana",
        "product_id": "10",
        "hours": 1.0,
        "early_access": False,
        "text": "good game",
    }
    return {"row_id": row_id, **dict.fromkeys(REVIEW_COLUMNS), **defaults, **overrides}


def create_reviews_df(spark: SparkSession, reviews: Iterable[dict]) -> DataFrame:
    return create_metrics_table(
        spark, [row.values() for row in reviews], f"row_id bigint, {REVIEW_DDL}"
    )


def run_queries_concurrently(
    spark: SparkSession, **queries: tuple[Query, str]
) -> dict[str, pd.DataFrame]:
    """Run (query, folder) pairs concurrently and return their results by name.

    Queries on small tables spend most of their time waiting, so they benefit from concurrency.
    """

    def run_query(name: str) -> pd.DataFrame:
        query, folder = queries[name]
        return query(spark, folder).toPandas()

    return parallel_map(spark, queries, run_query)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the shuffle bytes written by its Spark jobs."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def query_clean_rows(folder: str, columns: str, condition: str = "true") -> list[tuple]:
    return run_sql(
        folder,
        build_query(
            CLEAN, f"SELECT {columns} FROM clean WHERE {condition} ORDER BY row_id"
        ),
    )[1]


def query_usable_rows(folder: str, condition: str = "true") -> pd.DataFrame:
    """Return the usable reviews with their subset, period and percentile thresholds, computed in DuckDB."""
    columns, rows = run_sql(
        folder,
        build_query(USABLE, f"FROM usable, cuts WHERE {condition} ORDER BY row_id"),
    )
    return pd.DataFrame(rows, columns=columns)


def _sort_key(row: Sequence) -> tuple:
    values = [
        str(value.timestamp()) if isinstance(value, datetime) else value
        for value in row
    ]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_keys, [value for value in values if isinstance(value, float)]


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[Sequence]:
    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    columns, expected = run_sql(folder, sql)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
