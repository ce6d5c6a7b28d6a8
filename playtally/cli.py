"""Run the library's batch jobs from the command line or with spark-submit."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playtally.models.features import english_stop_words
from playtally.models.mllib_import import load_mllib_recommender
from playtally.models.recommender import save_recommender
from playtally.operators.splits import LAST_EARLY_YEAR, head_rows
from playtally.plans import (
    classification,
    estimation,
    ingestion,
    periods,
    recommendation,
    scoring,
    studies,
)
from playtally.scratch import clear_scratch
from playtally.session import build_session
from playtally.sources.tables import collect_stop_words

MAX_DISPLAY_ROWS = 40


def _resolve_source(spark: SparkSession, args: Namespace) -> ingestion.ReviewSource:
    return args.dumps or spark.read.parquet(args.table)


def _load_stop_words(spark: SparkSession, args: Namespace) -> Sequence[str]:
    return (
        collect_stop_words(spark.read.text(args.stop_words))
        if args.stop_words
        else english_stop_words()
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """report duplicates, missing values and ranges before and after cleaning"""
    raw_df = ingestion.load_reviews(spark, _resolve_source(spark, args), args.output)
    return ingestion.write_quality_report(head_rows(raw_df, args.head), args.output)


def _clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """build the clean JSON Lines snapshot, unless a finished one exists"""
    return ingestion.build_clean_snapshot(
        spark, _resolve_source(spark, args), args.output, args.refresh
    )


def _estimate(spark: SparkSession, args: Namespace) -> DataFrame:
    """fit, measure and save the hours estimator"""
    inputs = (_resolve_source(spark, args), _load_stop_words(spark, args), args.output)
    return estimation.estimate_hours(
        spark, *inputs, args.bins, not args.keep_outliers, not args.raw_hours
    )


def _classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """compare the classifiers and save the most accurate one"""
    inputs = (_resolve_source(spark, args), _load_stop_words(spark, args), args.output)
    return classification.compare_classifiers(
        spark, *inputs, args.bins, not args.keep_outliers
    )


def _evaluate_periods(spark: SparkSession, args: Namespace) -> DataFrame:
    """train a classifier on one period and test it on the other"""
    inputs = (_resolve_source(spark, args), _load_stop_words(spark, args), args.output)
    return periods.cross_period_evaluation(
        spark, *inputs, args.last_early_year, args.bins
    )


def _recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """tune, measure and save the recommender"""
    options = (args.fraction, not args.keep_outliers, not args.raw_hours)
    return recommendation.train_recommender(
        spark, _resolve_source(spark, args), args.output, *options
    ).dev_metrics


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """load dump files into a review table and a quarantine"""
    return ingestion.ingest_dumps(spark, args.input, args.output, args.infer)["reviews"]


def _studies(spark: SparkSession, args: Namespace) -> DataFrame:
    """run the estimation and cross-period studies on dump files, skipping finished stages"""
    return studies.run_studies(
        spark, args.input, _load_stop_words(spark, args), args.output
    )


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """predict hours for the user and product pairs in JSON Lines files"""
    return scoring.score_batch(
        spark, args.input, args.model, args.output, args.fraction
    )


def _compress(spark: SparkSession, args: Namespace) -> DataFrame:
    """validate JSON Lines files and archive them as gzip"""
    return ingestion.compress_json_lines(spark, args.input, args.output)


def _import_mllib(spark: SparkSession, args: Namespace) -> DataFrame:
    """publish a recommender that was saved by MLlib, and list the vectors left out"""
    return save_recommender(
        spark,
        load_mllib_recommender(spark, args.input, not args.raw_hours),
        args.output,
    )


_OPTIONS = {
    "--input": {"required": True, "help": "file, folder or pattern to read"},
    "--model": {"required": True, "help": "root of a published recommender"},
    "--stop-words": {
        "help": "text file with one stop word per line (default: Spark's English list)"
    },
    "--bins": {"type": int, "default": 2, "help": "number of classes of hours"},
    "--keep-outliers": {
        "action": "store_true",
        "help": "train on the longest play times too",
    },
    "--raw-hours": {
        "action": "store_true",
        "help": "the model predicts hours, not their logarithm",
    },
    "--fraction": {
        "type": float,
        "default": 1.0,
        "help": "share of the rows to sample",
    },
    "--last-early-year": {
        "type": int,
        "default": LAST_EARLY_YEAR,
        "help": "where the early period ends",
    },
    "--head": {
        "type": int,
        "default": 0,
        "help": "use only this many of the first rows",
    },
    "--infer": {
        "action": "store_true",
        "help": "make every key a column, instead of the review columns",
    },
    "--refresh": {
        "action": "store_true",
        "help": "rebuild even if a finished snapshot exists",
    },
}

# Maps each job name to its handler and options. Jobs without --input read raw reviews from --table or --dumps.
_JOBS = {
    "ingest": (_ingest, ["--input", "--infer"]),
    "report": (_report, ["--head"]),
    "clean": (_clean, ["--refresh"]),
    "compress": (_compress, ["--input"]),
    "estimate": (
        _estimate,
        ["--stop-words", "--bins", "--keep-outliers", "--raw-hours"],
    ),
    "classify": (_classify, ["--stop-words", "--bins", "--keep-outliers"]),
    "periods": (_evaluate_periods, ["--stop-words", "--bins", "--last-early-year"]),
    "studies": (_studies, ["--input", "--stop-words"]),
    "recommend": (_recommend, ["--fraction", "--keep-outliers", "--raw-hours"]),
    "score": (_score, ["--input", "--model", "--fraction"]),
    "adopt": (_import_mllib, ["--input", "--raw-hours"]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="playtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if "--input" not in options:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--table", help="Parquet table of raw reviews with a row_id"
            )
            source_group.add_argument(
                "--dumps", help="dump files with one record literal per line"
            )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--output", required=True, help="folder for what the job writes"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    session = spark or build_session()
    args.job(session, args).show(MAX_DISPLAY_ROWS, truncate=40)
    if spark is None:
        clear_scratch(session)
