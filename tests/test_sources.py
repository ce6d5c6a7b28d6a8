"""Tests for file I/O, snapshots and publications. The malformed lines are synthetic test data."""

import gzip
import json
import math
from functools import partial

import pytest
from pyspark.errors import PySparkException

from playtally import scratch
from playtally.operators.tables import create_metrics_table
from playtally.schema import REVIEW_SCHEMA
from playtally.session import RETAINED_VERSIONS
from playtally.sources import files
from playtally.sources.lines import number_lines, read_lines, write_line_files
from playtally.sources.publication import (
    Publication,
    load_published,
    materialize_once,
    publish,
    publish_table,
    superseded_folders,
)
from playtally.sources.records import (
    is_json_line,
    read_json_lines,
    read_literal_records,
    record_keys,
    write_json_lines,
)
from tests.support import (
    assert_same_rows,
    override_spark_conf,
    make_review,
    create_reviews_df,
)


def read_numbered_lines(spark, path):
    return number_lines(read_lines(spark, str(path))).select(
        "file_name", "line_no", "line"
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [f"line {i}" if i % 9 else "" for i in range(3000)]
    (tmp_path / "plain+1 %.txt").write_text("\n".join(lines) + "\n")
    (tmp_path / "packed.gz").write_bytes(gzip.compress("\r\n".join(lines).encode()))
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        result_df = read_numbered_lines(spark, tmp_path)
    assert_same_rows(
        result_df,
        [
            (path.name, *line)
            for path in tmp_path.iterdir()
            for line in enumerate(lines, 1)
        ],
    )


def test_file_names_are_relative_paths_and_hidden_files_are_read_or_logged(
    spark, tmp_path, caplog
):
    names = ["d1/r.json", "d 2/r.json", "d1/deep/_late+1.json", "_late.json.gz"]
    for name in [*names, "_SUCCESS", "d1/.upload", "_temporary/part-0", "_old/r.json"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(name.encode()) if name.endswith(".gz") else name.encode()
        )
    assert_same_rows(
        read_numbered_lines(spark, tmp_path), [(name, 1, name) for name in names]
    )
    assert "not read: _old, d1/.upload" in caplog.text
    assert_same_rows(
        read_numbered_lines(spark, tmp_path / "d*" / "r.json"),
        [(name, 1, name) for name in names[:2]],
    )
    assert_same_rows(
        read_numbered_lines(spark, tmp_path / "d1" / "r.json"),
        [("r.json", 1, "d1/r.json")],
    )


def test_large_file_is_written_as_parts_that_concatenate_in_order(spark, tmp_path):
    expected = [
        (name, i + 1, str(i))
        for name, n_lines in (("big.gz", 800), ("a=b+c%2F", 100))
        for i in range(n_lines)
    ]
    lines_df = create_metrics_table(
        spark, expected, "file_name string, line_id long, line string"
    ).repartition(5)
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_line_files(lines_df, f"{tmp_path}/files", "line_id", "gzip")
    parts = [
        part.read_bytes()
        for part in sorted(tmp_path.glob("files/file_name=big.gz/part-*"))
    ]
    assert len(parts) > 4
    assert gzip.decompress(b"".join(parts)).split() == [b"%d" % i for i in range(800)]
    assert_same_rows(read_numbered_lines(spark, tmp_path / "files"), expected)


def test_invalid_utf8_line_is_flagged_as_malformed(spark, tmp_path):
    (tmp_path / "r.json").write_bytes(b'{"text": "caf\xe9"}\n{"text": "caf\xc3\xa9"}')
    records_df = read_json_lines(spark, str(tmp_path), REVIEW_SCHEMA).select(
        "good", "line", "text"
    )
    assert_same_rows(
        records_df, [(False, '{"text": "caf\ufffd"}', None), (True, None, "café")]
    )
    assert_same_rows(
        read_lines(spark, str(tmp_path)).select(is_json_line("line")),
        [(False,), (True,)],
    )


def test_literal_records_preserve_unknown_keys_and_malformed_lines(spark, tmp_path):
    lines = [
        r"{u'text': u' Caf\xe9 ', u'hours': 2, u'early_access': False, 'badges': [1, 'x']}",
        "{'hours': len('a')}",
    ]
    (tmp_path / "dump.json.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    valid, malformed = (
        read_literal_records(spark, str(tmp_path), REVIEW_SCHEMA)
        .orderBy("line_no")
        .collect()
    )
    assert (valid.text, valid.hours, valid.early_access, valid.found_funny) == (
        " Café ",
        2.0,
        False,
        None,
    )
    assert (valid.good, valid.line, valid.unknown_keys) == (
        True,
        None,
        {"badges": '[1,"x"]'},
    )
    assert (malformed.good, malformed.line, malformed.hours) == (False, lines[1], None)


def test_schema_inference_preserves_all_values(spark, tmp_path):
    records = [
        {
            "hours": 1.5,
            "id": 7,
            "share": 1,
            "fine": 0.5,
            "wide": 1,
            "tags": [1, {"é": None}],
        },
        {
            "hours": "many",
            "id": 8,
            "share": 2.5,
            "fine": 2**53 + 1,
            "wide": 2**63,
            "ID": True,
            "line": " ",
            "a.`b": 2,
            "": 3,
        },
    ]
    (tmp_path / "new.json").write_text("\n".join(map(json.dumps, records)))
    df = read_json_lines(spark, str(tmp_path)).orderBy("line_no")
    keys = record_keys(df.schema)
    first, second = (
        {key: row[name] for name, key in keys.items() if row[name] is not None}
        for row in df.collect()
    )
    assert first == {
        "hours": "1.5",
        "id": 7,
        "share": 1.0,
        "fine": "0.5",
        "wide": "1",
        "tags": '[1,{"é":null}]',
    }
    assert second == records[1] | {"fine": str(2**53 + 1), "wide": str(2**63)}
    with pytest.raises(ValueError, match="more than 9 distinct keys"):
        read_json_lines(spark, str(tmp_path), max_columns=9)


@pytest.mark.parametrize(
    "write", [write_json_lines, partial(publish_table, file_format="json")]
)
def test_json_lines_round_trip_with_explicit_nulls(spark, tmp_path, write):
    rows = [
        make_review(1, product_id="007", text='a\r\n"\\\N{LINE SEPARATOR}\U0001f600'),
        make_review(2**62, hours=-math.inf),
    ]
    reviews_df = create_reviews_df(spark, rows)
    assert_same_rows(write(reviews_df, f"{tmp_path}/rows"), reviews_df)
    written = [
        json.loads(line)
        for part in tmp_path.rglob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    assert [list(record) for record in written] == [reviews_df.columns] * 2


def test_table_is_rebuilt_only_when_incomplete_or_refresh_is_requested(spark, tmp_path):
    def materialize_and_count(df, **options):
        return materialize_once(spark, str(tmp_path), lambda: df, **options).count()

    with pytest.raises(PySparkException, match="stopped"):
        materialize_and_count(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert materialize_and_count(spark.range(1)) == 1
    assert materialize_and_count(spark.range(2)) == 1
    assert materialize_and_count(spark.range(3), refresh=True) == 3


def test_publish_deletes_only_its_own_older_versions(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("only copy")
    (tmp_path / "version-1-abc").mkdir()
    for row_count in (1, 2):
        assert publish_table(spark.range(row_count), str(tmp_path)).count() == row_count
    assert sorted(path.name[:10] for path in tmp_path.iterdir()) == [
        "manifests",
        "thesis.txt",
        "version-1-",
        "version-2-",
    ]
    assert superseded_folders(spark, str(tmp_path)) == ["version-1-abc"]
    assert (tmp_path / "thesis.txt").read_text() == "only copy"


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    root = str(tmp_path)
    failing_df = spark.range(3).selectExpr("id + int(raise_error('stopped')) AS id")
    with pytest.raises(FileNotFoundError):
        load_published(spark, root)
    publish(
        spark,
        root,
        Publication({"a": spark.range(1), "b": spark.range(1)}, {"edition": 1}),
    )
    with pytest.raises(PySparkException, match="stopped"):
        publish(
            spark,
            root,
            Publication({"a": spark.range(2), "b": failing_df}, {"edition": 2}),
        )
    first = load_published(spark, root)
    with override_spark_conf(spark, {RETAINED_VERSIONS: "2"}):
        publish(spark, root, Publication({"a": spark.range(3)}, {"edition": 3}))
    assert len(list(tmp_path.glob("version-*"))) == 2
    third = load_published(spark, root)
    assert (first.settings, first.tables["a"].count()) == ({"edition": 1}, 1)
    assert (third.settings, third.tables["a"].count()) == ({"edition": 3}, 3)


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text_atomic(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        files.write_text_atomic(spark, f"{tmp_path}/1.json", "second")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "first"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (scratch.scratch_folder(spark, "trial") for _ in range(2))
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in first
