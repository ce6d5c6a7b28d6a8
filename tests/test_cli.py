import pytest

from playtally.cli import main
from playtally.queries import catalog


@pytest.fixture
def run(spark, capsys):
    def run_job(*args) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_job


def test_report_head_option_limits_input_rows(run, odd, tmp_path):
    stdout = run(
        "report",
        "--table",
        f"{odd}/reviews.parquet",
        "--head",
        25,
        "--output",
        tmp_path,
    )
    assert "|before|rows|*|25.0|" in stdout.replace(" ", "")


def test_estimate_from_dumps_with_default_stop_words(run, spark, odd, tmp_path):
    assert "rmse_hours" in run(
        "estimate",
        "--dumps",
        catalog.dump_files(spark, odd),
        "--bins",
        3,
        "--output",
        tmp_path,
    )
    assert {"estimator", "quality_report.txt", "quarantine"} <= {
        path.name for path in tmp_path.iterdir()
    }


def test_train_recommender_and_score_clean_reviews(run, odd, tmp_path):
    assert "coverage" in run(
        "recommend", "--table", f"{odd}/reviews.parquet", "--output", tmp_path
    )
    run("clean", "--table", f"{odd}/reviews.parquet", "--output", tmp_path / "clean")
    snapshot_glob = tmp_path / "clean" / "snapshot" / "version-*"
    model_path = tmp_path / "recommender"
    stdout = run(
        "score",
        "--input",
        snapshot_glob,
        "--model",
        model_path,
        "--output",
        tmp_path / "hours",
    )
    assert "|ana|10|" in stdout.replace(" ", "")


def test_job_rejects_multiple_sources(run):
    with pytest.raises(SystemExit):
        run("estimate", "--table", "a", "--dumps", "b", "--output", "c")
