"""Resolve the base directory of input paths and find the hidden files that Spark's readers skip."""

import logging
import re
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession

from playtally.scratch import scratch_folder
from playtally.sources.files import get_fs_and_path

_log = logging.getLogger(__name__)

# Metadata and staging entries that Spark and Hadoop writers create alongside data files.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(spark_|common_)?metadata|\.spark-staging-.*|\..*\.crc"
)
_GLOB_PATTERN = re.compile(r"[*?\[{]")


@dataclass(frozen=True)
class InputPath:
    """An input file, directory or glob. Relative file names omit the first ``n_folders`` path components."""

    spark: SparkSession
    path: str
    n_folders: int

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "InputPath":
        fs, hadoop_path = get_fs_and_path(spark, path)
        parts = list(
            filter(None, fs.makeQualified(hadoop_path).toUri().getPath().split("/"))
        )
        glob_indices = [
            index for index, part in enumerate(parts) if _GLOB_PATTERN.search(part)
        ]
        return cls(
            spark,
            path,
            glob_indices[0] if glob_indices else len(parts) - fs.isFile(hadoop_path),
        )

    def hidden(self) -> dict[str, object]:
        """Return the ``FileStatus`` of entries starting with ``_`` or ``.`` by relative path, excluding metadata."""
        hidden_entries, parent_glob = {}, self.path
        while self._matching(f"{parent_glob}/*"):
            for status in self._matching(f"{parent_glob}/[_.]*"):
                parts = (
                    status.getPath().toUri().getPath().split("/")[1 + self.n_folders :]
                )
                if not _METADATA_FILE_PATTERN.fullmatch(parts[-1]):
                    hidden_entries["/".join(parts)] = status
            parent_glob += "/[^_.]*"
        return hidden_entries

    def _matching(self, pattern: str):
        fs, hadoop_path = get_fs_and_path(self.spark, pattern)
        return fs.globStatus(hadoop_path) or []

    def report_skipped(self, names: list[str]) -> None:
        if names:
            _log.warning(
                "hidden entries under %s are not read: %s", self.path, ", ".join(names)
            )

    def readable_copies(self) -> str | None:
        """Stage copies of ``_``-prefixed data files under names Spark reads. Return the staging directory, if any.

        Hidden directories and dotfiles (such as incomplete uploads) are logged and skipped.
        """
        hidden_entries = self.hidden()
        data_files = [
            name
            for name, status in hidden_entries.items()
            if status.isFile() and name.split("/")[-1].startswith("_")
        ]
        self.report_skipped(sorted(hidden_entries.keys() - data_files))
        if not data_files:
            return None
        staging_dir = scratch_folder(self.spark, "unhidden")
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        for name in data_files:
            source = hidden_entries[name].getPath()
            target = get_fs_and_path(
                self.spark,
                f"{staging_dir}/file_name={quote(name, safe='')}/part{quote(source.getName())}",
            )
            self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
                source.getFileSystem(hadoop_conf), source, *target, False, hadoop_conf
            )
        return staging_dir
