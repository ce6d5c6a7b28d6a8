"""Tests for archiving uncompressed files without shuffling their lines."""

import gzip
import hashlib

from playtally.plans.ingestion import compress_json_lines
from tests.support import (
    assert_same_rows,
    override_spark_conf,
    collect_rows,
    measure_shuffle_bytes,
)


def test_preserves_order_and_line_numbers_across_input_splits(spark, tmp_path):
    source = tmp_path / "new"
    archive = tmp_path / "archive"
    file_stats = []
    source.mkdir()
    lines = [f'"{hashlib.sha512(str(i).encode()).hexdigest()}"\n' for i in range(5000)]
    (source / "good.json").write_text("".join(lines))
    # The unmatched braces are synthetic malformed records.
    (source / "bad.json").write_text(
        "".join([*lines[:3210], "{\n", *lines[3210:], "{\n"])
    )

    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: file_stats.extend(
                collect_rows(compress_json_lines(spark, str(source), str(archive)))
            ),
        )
    assert_same_rows(
        file_stats, [("good.json", 5000, 0, None, 5000), ("bad.json", 5002, 2, 3211, 0)]
    )
    part_files = sorted(archive.rglob("part-*"))
    assert len(part_files) > 5 and b"".join(
        gzip.decompress(path.read_bytes()) for path in part_files
    ).decode() == "".join(lines)
    assert 0 < shuffle_bytes < 50_000
