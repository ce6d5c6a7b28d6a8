"""Test dump ingestion jobs against a pure Python reference that parses the same lines."""

import ast
import gzip
import json
from collections import Counter
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from playtally.errors import MissingColumnsError
from playtally.plans import estimation, ingestion, merging, studies
from playtally.queries import catalog, streams
from playtally.queries import ingestion as queries
from playtally.queries.classification_sql import CROSS_PERIOD_EVALUATION
from playtally.queries.estimation_sql import ESTIMATE_HOURS
from playtally.queries.ingestion_sql import SNAPSHOT_UPSERT_FEED
from playtally.schema import REQUIRED_COLUMNS, REVIEW_SCHEMA
from playtally.sources.publication import load_table, published_folder
from tests import odd_tables
from tests.odd_tables import STOP_WORDS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_review,
    create_reviews_df,
    collect_rows,
    run_sql,
)


@pytest.fixture(params=["crawl", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_decoded_lines(folder, table="dump_lines", decode=ast.literal_eval):
    """Yield (file name, line number, record) for each line. The record is None for malformed lines."""
    lines = pq.read_table(f"{folder}/{table}.parquet").sort_by(
        [("file_name", "ascending"), ("line_id", "ascending")]
    )
    for name, rows in groupby(lines.to_pylist(), key=lambda row: row["file_name"]):
        for line_no, row in enumerate(rows, 1):
            try:
                value = decode(row["line"])
            except (SyntaxError, ValueError):
                value = None
            yield name, line_no, value if isinstance(value, dict) else None


def cast_record(record):
    accepted_types = {
        "string": [str, int],
        "double": [float, int],
        "long": [int],
        "boolean": [bool],
    }
    values = {}
    for field in REVIEW_SCHEMA:
        value = record.get(field.name)
        python_types = accepted_types[field.dataType.typeName()]
        values[field.name] = (
            python_types[0](value) if type(value) in python_types else None
        )
    return values


def normalize_record(record):
    return {
        name: value.strip() or None if isinstance(value, str) else value
        for name, value in cast_record(record).items()
    }


def read_clean_records(folder):
    records = (
        (name, line_no, normalize_record(record or {}))
        for name, line_no, record in read_decoded_lines(folder)
    )
    return [
        row
        for row in records
        if all(row[2][name] is not None for name in REQUIRED_COLUMNS)
    ]


def test_every_line_is_parsed_or_quarantined(spark, folder):
    lines = read_decoded_lines(folder)
    expected = [
        (name, line_no, record is not None, *cast_record(record or {}).values())
        for name, line_no, record in lines
    ]
    assert_same_rows(queries.ingest_review_dumps(spark, folder), expected)


def test_quarantine_preserves_malformed_lines_verbatim(spark, odd):
    quarantined = collect_rows(queries.quarantined_dump_lines(spark, odd))
    assert sorted(row[:2] for row in quarantined) == [
        line[:2] for line in read_decoded_lines(odd) if line[2] is None
    ]
    assert sorted(line for _, _, line in quarantined) == sorted(
        2 * odd_tables.MALFORMED_LITERALS
    )


def test_snapshot_contains_clean_records(spark, folder):
    expected = [
        (name, line_no, *record.values())
        for name, line_no, record in read_clean_records(folder)
    ]
    assert_same_rows(queries.build_clean_snapshot(spark, folder), expected)


def test_streaming_ingestion_accounts_for_every_line(spark, folder):
    line_counts = Counter(name for name, _, _ in read_decoded_lines(folder))
    malformed = Counter(
        name for name, _, record in read_decoded_lines(folder) if record is None
    )
    clean = Counter(name for name, _, _ in read_clean_records(folder))
    expected = [
        (name, n, malformed[name], n - malformed[name] - clean[name], clean[name])
        for name, n in line_counts.items()
    ]
    assert_same_rows(streams.stream_ingest_dumps(spark, folder), expected)


def test_checks_required_columns_per_file(spark, folder):
    expected = []
    for name, lines in groupby(read_decoded_lines(folder), key=lambda line: line[0]):
        records = [record for _, _, record in lines if record is not None]
        key_counts = {
            column: sum(column in record for record in records)
            for column in REQUIRED_COLUMNS
        }
        for column, n_with_key in key_counts.items():
            n_present = sum(
                normalize_record(record)[column] is not None for record in records
            )
            expected.append(
                (
                    name,
                    column,
                    len(records),
                    n_with_key,
                    n_present,
                    not n_with_key,
                    all(key_counts.values()),
                )
            )
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(queries.check_required_columns(spark, folder), expected)


def test_schema_discovery_counts_and_infers_types(spark, folder):
    sources = {
        "dump": read_decoded_lines(folder),
        "json": read_decoded_lines(
            folder, "scoring_lines", lambda line: json.loads(line, parse_constant=int)
        ),
    }
    type_mapping = {
        (bool,): "boolean",
        (int,): "bigint",
        (float,): "double",
        (int, float): "double",
        (list,): "nested",
    }
    expected = []
    for source, lines in sources.items():
        records = [record for _, _, record in lines if record is not None]
        for key in set().union(*records):
            observed_types = Counter(
                type(record[key]) for record in records if key in record
            )
            counts = {
                python_type: observed_types[python_type]
                for python_type in (bool, int, float, str, list)
            }
            column_type = type_mapping.get(
                tuple(python_type for python_type, n in counts.items() if n), "string"
            )
            n_absent = len(records) - observed_types.total()
            expected.append(
                (
                    source,
                    key,
                    n_absent,
                    observed_types[type(None)],
                    *counts.values(),
                    column_type,
                )
            )
    assert_same_rows(queries.discover_record_schema(spark, folder), expected)


def inferred_type(values) -> str:
    observed_types = frozenset(type(value) for value in values if value is not None)
    type_mapping = {
        (bool,): "boolean",
        (int,): "bigint",
        (float,): "double",
        (int, float): "double",
        (list,): "nested",
    }
    return {frozenset(key): name for key, name in type_mapping.items()}.get(
        observed_types, "string"
    )


def test_schema_inference_preserves_all_values(spark, folder):
    sources = {
        "dump": read_decoded_lines(folder),
        "json": read_decoded_lines(
            folder, "scoring_lines", lambda line: json.loads(line, parse_constant=int)
        ),
    }
    expected = []
    for source, lines in sources.items():
        cells = [
            (name, line_no, *cell)
            for name, line_no, record in lines
            for cell in (record or {}).items()
        ]
        types = {
            key: inferred_type(cell[3] for cell in cells if cell[2] == key)
            for key in {cell[2] for cell in cells}
        }
        for name, line_no, key, value in (
            cell for cell in cells if cell[3] is not None
        ):
            text = (
                value
                if isinstance(value, str)
                else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
            )
            typed_values = [
                value if types[key] == data_type else None
                for data_type in ("boolean", "bigint", "double")
            ]
            expected.append(
                (
                    source,
                    name,
                    line_no,
                    key,
                    types[key],
                    *typed_values,
                    text if typed_values == [None] * 3 else None,
                )
            )
    assert sorted(collect_rows(queries.read_inferred_dumps(spark, folder))) == sorted(
        expected
    )


def test_all_keys_snapshot_profile_includes_extra_columns(spark, folder):
    records = [
        record for _, _, record in read_decoded_lines(folder) if record is not None
    ]
    extra_columns = sorted(set().union(*records) - set(REVIEW_SCHEMA.names))
    raw = [
        cast_record(record) | {key: record.get(key) for key in extra_columns}
        for record in records
    ]

    def is_present(value) -> bool:
        return bool(value.strip()) if isinstance(value, str) else value is not None

    stages = {
        "before": raw,
        "after": [
            row
            for row in raw
            if all(is_present(row[name]) for name in REQUIRED_COLUMNS)
        ],
    }
    table_metrics = {
        "duplicate_rows": sum(n for n in Counter(map(repr, raw)).values() if n > 1),
        "repeated_user_rows": len(raw) - len({row["username"] for row in raw}),
        "rows_with_missing": sum(not all(map(is_present, row.values())) for row in raw),
        "columns_with_missing": sum(
            not all(is_present(row[key]) for row in raw) for key in raw[0]
        ),
        "rows_dropped": len(raw) - len(stages["after"]),
    }
    expected = [
        ("before", metric, "*", value) for metric, value in table_metrics.items()
    ]
    for stage, rows in stages.items():
        expected += [
            (stage, "present", key, sum(is_present(row[key]) for row in rows))
            for key in raw[0]
        ]
        expected.append((stage, "rows", "*", len(rows)))
    assert "badges" in extra_columns
    assert_same_rows(queries.snapshot_all_keys(spark, folder), expected)


def test_studies_from_dumps_match_sql_on_equivalent_table(spark, folder, tmp_path):
    tables = {
        "reviews": [
            {"row_id": i, **record}
            for i, (_, _, record) in enumerate(read_clean_records(folder))
        ],
        "stop_words": pq.read_table(f"{folder}/stop_words.parquet").to_pylist(),
    }
    expected = []
    metrics_by_query = {
        ESTIMATE_HOURS: studies.ESTIMATION_METRICS,
        CROSS_PERIOD_EVALUATION: studies.PERIOD_METRICS,
    }
    for sql, metrics in metrics_by_query.items():
        columns, rows = run_sql(odd_tables.write(tmp_path, tables), sql)
        for result in (dict(zip(columns, row)) for row in rows):
            expected += [
                (result.get("direction", "estimate"), name, float(result[name]))
                for name in metrics
            ]
    assert len(expected) == 17
    assert_same_rows(queries.studies_from_dumps(spark, folder), expected)


def test_studies_rerun_only_incomplete_stages(spark, odd, tmp_path):
    initial_rows = collect_rows(
        studies.run_studies(
            spark, catalog.dump_files(spark, odd), STOP_WORDS, str(tmp_path)
        )
    )
    assert "duplicate rows" in (tmp_path / "quality_report.txt").read_text()
    assert load_table(spark, f"{tmp_path}/quarantine").count() == 2 * len(
        odd_tables.MALFORMED_LITERALS
    )
    estimation_paths = set((tmp_path / "estimation").iterdir())
    for incomplete_stages in ([], ["metrics"], ["metrics", "cross_period"]):
        for stage in incomplete_stages:
            (tmp_path / stage / "manifests" / "1.json").unlink()
        assert_same_rows(
            studies.run_studies(
                spark, "/dumps/that/are/gone", STOP_WORDS, str(tmp_path)
            ),
            initial_rows,
        )
    assert set((tmp_path / "estimation").iterdir()) == estimation_paths


def test_rejected_file_is_not_archived(spark, tmp_path):
    source = tmp_path / "new"
    archive = tmp_path / "archive"
    source.mkdir()
    (source / "good.json").write_text('{"a": "é"}\nnull\nnull\n', encoding="utf-8")
    # The blank line and trailing comma are synthetic corruption for this test.
    (source / "bad.json").write_text('{}\n\n{"a": 1,}\n')
    totals = ingestion.compress_json_lines(spark, str(source), str(archive))
    assert_same_rows(totals, [("good.json", 3, 0, None, 3), ("bad.json", 3, 2, 2, 0)])
    (part_file,) = archive.rglob("part-*")
    assert (
        gzip.decompress(part_file.read_bytes()) == (source / "good.json").read_bytes()
    )


def test_archive_retry_after_interruption_leaves_no_duplicates(
    spark, tmp_path, monkeypatch
):
    archive = str(tmp_path / "archive")
    for name, text in {
        "old/gone.json": "1",
        "new/d1/r.json": "2",
        "new/d2/r.json": "{",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)

    def read_archive(folder: str) -> list[bytes]:
        return [
            gzip.decompress(part_file.read_bytes())
            for part_file in Path(folder).rglob("part-*")
        ]

    def write_then_interrupt(*args, write=ingestion.write_line_files, **kwargs):
        write(*args, **kwargs)
        raise InterruptedError

    ingestion.compress_json_lines(spark, f"{tmp_path}/old", archive)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingestion, "write_line_files", write_then_interrupt)
        ingestion.compress_json_lines(spark, f"{tmp_path}/new", archive)
    assert read_archive(published_folder(spark, archive)) == [b"1\n"]
    totals = ingestion.compress_json_lines(spark, f"{tmp_path}/new", archive)
    assert_same_rows(totals, [("d1/r.json", 1, 0, None, 1), ("d2/r.json", 1, 1, 1, 0)])
    assert read_archive(archive) == [b"2\n"]


def test_quality_report_lists_missing_columns_before_job_fails(spark, tmp_path):
    report = Path(tmp_path, "quality_report.txt")
    raw_df = create_reviews_df(spark, [make_review(1, hours=1234.5)])
    ingestion.write_quality_report(raw_df, str(tmp_path))
    assert "1,234.5" in report.read_text()
    with pytest.raises(MissingColumnsError, match="hours, text"):
        estimation.estimate_hours(
            spark, raw_df.drop("hours", "text"), STOP_WORDS, str(tmp_path)
        )
    assert "lacks: hours, text" in report.read_text()
    assert "1,234.5" not in report.read_text()


def test_cleaning_reports_row_counts(spark, tmp_path):
    ingestion.clean_and_count(
        create_reviews_df(spark, [make_review(1), make_review(2, text=" ")]),
        str(tmp_path),
    )
    assert json.loads((tmp_path / "row_counts.json").read_text()) == {
        "before": 2,
        "after": 1,
    }


@pytest.mark.parametrize("compaction_share", [0, 1])
def test_upsert_is_atomic_idempotent_and_order_independent(
    spark, odd, tmp_path, compaction_share
):
    feed = catalog.feed(spark, odd)
    root = str(tmp_path)
    initial_rows = collect_rows(
        merging.create_snapshot(catalog.reviews(spark, odd), root)
    )
    base_files = set(tmp_path.glob("*/base/part-*"))
    with pytest.raises(PySparkException, match="stopped"):
        merging.upsert_deliveries(
            feed.filter("delivery_id < 100 OR boolean(raise_error('stopped'))"), root
        )
    assert_same_rows(merging.read_snapshot(spark, root), initial_rows)
    for batch in (
        feed.filter("delivery_id >= 200"),
        feed.filter("delivery_id < 200"),
        feed,
    ):
        merged = merging.upsert_deliveries(batch, root, compaction_share)
    assert_matches_sql(merged.drop("fetched_at"), odd, SNAPSHOT_UPSERT_FEED)
    assert (set(tmp_path.glob("*/base/part-*")) == base_files) == bool(compaction_share)
