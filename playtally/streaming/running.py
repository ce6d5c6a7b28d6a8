"""Helpers for starting streaming queries and maintaining incremental tables from micro-batches."""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from playtally.sources.files import (
    list_child_names,
    is_committed,
    new_folder_name,
    remove_if_owned,
)

# Number of batches after which a table's changes are compacted into a full state snapshot.
COMPACTION_INTERVAL = 16

_ATTEMPT_DIR_PATTERN = re.compile(r"(?P<kind>changes|state)-(?P<batch>\d+)-\w+")


def start_stream(
    writer: DataStreamWriter, output: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointing to ``output/checkpoint`` so that it resumes after a restart.

    With a ``trigger_interval``, such as '1 minute', the query runs indefinitely. Otherwise it
    processes all available data in micro-batches and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class IncrementalTable:
    """A table stored as per-batch changes, to avoid rewriting the whole table on every batch.

    Each batch attempt writes to a new folder, and readers use one committed attempt per batch,
    so replaying a batch after a restart is idempotent. ``combine`` merges any number of changes
    into the current state; without it, the table is append-only.
    """

    spark: SparkSession
    folder: str
    columns: str
    combine: Callable[[DataFrame], DataFrame] | None = None

    def _live_folders(self, before: float = math.inf) -> list[str]:
        """Return one committed folder per batch below ``before``, newest first, ending at the latest snapshot."""
        matches = filter(
            None,
            map(
                _ATTEMPT_DIR_PATTERN.fullmatch,
                list_child_names(self.spark, self.folder),
            ),
        )
        live_folders = []
        for match in sorted(
            matches, key=lambda match: int(match["batch"]), reverse=True
        ):
            folder = f"{self.folder}/{match[0]}"
            if int(match["batch"]) < before and is_committed(self.spark, folder):
                live_folders.append(folder)
                before = int(match["batch"])
                if match["kind"] == "state":
                    break
        return live_folders

    def _rows_in(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.columns).parquet(*folders)

    def _retire_before(self, folder: str) -> None:
        min_batch_id = int(
            _ATTEMPT_DIR_PATTERN.fullmatch(folder.rpartition("/")[2])["batch"]
        )
        for match in filter(
            None,
            map(
                _ATTEMPT_DIR_PATTERN.fullmatch,
                list_child_names(self.spark, self.folder),
            ),
        ):
            if int(match["batch"]) < min_batch_id:
                remove_if_owned(self.spark, self.folder, match[0])

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch. Delete only folders superseded by an earlier snapshot, as this batch may still be retried."""
        kind = "changes"
        df = changes.to(StructType.fromDDL(self.columns))
        if self.combine and (previous_folders := self._live_folders(before=batch_id)):
            self._retire_before(previous_folders[-1])
            if len(previous_folders) >= COMPACTION_INTERVAL:
                kind = "state"
                df = self.combine(df.union(self._rows_in(previous_folders)))
        df.write.parquet(
            f"{self.folder}/{new_folder_name(self.folder, f'{kind}-{batch_id}')}"
        )

    def read(self) -> DataFrame:
        """Return the table state as of the latest committed batch."""
        df = self._rows_in(self._live_folders())
        return self.combine(df) if self.combine else df

    def follow(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataStreamWriter:
        """Return a writer that adds each micro-batch to the table, applying ``transform`` first if given."""

        def add_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.add(transform(batch_df) if transform else batch_df, batch_id)

        return stream.writeStream.outputMode("update").foreachBatch(add_batch)
