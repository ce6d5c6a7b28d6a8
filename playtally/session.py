"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.playtally.broadcastBytes"
ROWS_PER_TASK = "spark.playtally.rowsPerTask"
RETAINED_VERSIONS = "spark.playtally.keptVersions"

MAX_CONCURRENT_JOBS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("playtally").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold: the maximum measured size of a broadcast lookup table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the per-key row limit above which a skewed key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def retained_versions(spark: SparkSession) -> int:
    """Return how many table or model versions to retain after publishing. More than one protects active readers."""
    return max(int(spark.conf.get(RETAINED_VERSIONS, "1")), 1)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently, taken from its default parallelism."""
    return spark.sparkContext.defaultParallelism


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions for a full-table shuffle, at least one per task slot."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), task_slots(spark))


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently to use task slots that would otherwise be idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``func`` to each item with :func:`run_in_parallel` and return the results keyed by item, in input order."""
    items = list(items)
    return dict(
        zip(items, run_in_parallel(spark, *(partial(func, item) for item in items)))
    )
