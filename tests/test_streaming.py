"""Streams that restart and replay a batch must write the same output as an uninterrupted run."""

import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from playtally.operators.cleaning import filter_valid_reviews
from playtally.operators.splits import ordered_split
from playtally.queries import catalog
from playtally.sources.lines import stream_lines
from playtally.streaming import intake, running
from tests.odd_tables import STOP_WORDS
from tests.support import assert_same_rows


def delete_last_checkpoint_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for path in list(commits_dir.iterdir()):
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def get_recommender_kwargs(spark, data_dir):
    return {"model": catalog.saved_recommender(spark, data_dir)}


def get_term_statistics_kwargs(spark, data_dir):
    train_df = ordered_split(
        filter_valid_reviews(catalog.reviews(spark, data_dir))
    ).filter("subset = 'train'")
    return {"initial": train_df, "stop_words": STOP_WORDS}


def test_incoming_dumps_are_ingested_exactly_once(spark, tmp_path):
    # The last line simulates a code injection attempt.
    lines = ["{'hours': 1, 'early_access': True, 'text': ' fun '}"] * 2 + [
        "{'hours': 1}",
        " {'text': exit()} ",
    ]
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    assert intake.read_ingested_lines(spark, str(output_dir)).isEmpty()
    for name in ("b.json.gz", "a.json.gz"):
        (input_dir / name).write_bytes(gzip.compress("\n".join(lines).encode()))
        intake.start_dump_ingestion(
            stream_lines(spark, str(input_dir), 1), str(output_dir)
        ).awaitTermination()
        delete_last_checkpoint_commit(output_dir)

    ingested_df = intake.read_ingested_lines(spark, str(output_dir))
    assert_same_rows(
        intake.count_dump_outcomes(ingested_df),
        [("a.json.gz", 4, 1, 1, 2), ("b.json.gz", 4, 1, 1, 2)],
    )
    expected = [
        ("clean", "fun", None),
        ("dropped", None, None),
        ("bad", None, lines[-1]),
    ]
    assert_same_rows(ingested_df.select("outcome", "text", "line").distinct(), expected)


def test_incremental_table_ignores_replayed_and_incomplete_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(running, "COMPACTION_INTERVAL", 3)
    table = running.IncrementalTable(
        spark, str(tmp_path), "n long", lambda df: df.agg(F.sum("n").alias("n"))
    )
    for batch_id in range(8):
        for _ in range(2):
            table.add(spark.range(1).selectExpr(f"{2**batch_id} AS n"), batch_id)
        assert table.read().first().n == 2 ** (batch_id + 1) - 1
    for marker in tmp_path.glob("changes-7-*/_SUCCESS"):
        marker.unlink()
    assert table.read().first().n == 127
    assert all("/state-6-" in path for path in table.read().inputFiles())
    assert {path.name.rpartition("-")[0] for path in tmp_path.iterdir()} == {
        "state-6",
        "changes-7",
    }
