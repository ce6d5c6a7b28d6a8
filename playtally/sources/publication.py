"""Atomic, versioned publishing of related files and settings, such as model artifacts.

Each version is written to its own directory and is committed only once its manifest exists, so an
interrupted write leaves the previous version current. Publishing then deletes superseded versions
written by this process. Superseded versions from earlier runs are logged but not deleted.
"""

import json
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.session import parallel_map, retained_versions
from playtally.sources.files import (
    list_child_names,
    write_text_atomic,
    new_folder_name,
    read_text,
    remove_if_owned,
)

_log = logging.getLogger(__name__)

_VERSION_FOLDER_PATTERN = re.compile(r"version-(\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class Publication:
    tables: Mapping[str, DataFrame]
    settings: Mapping[str, Any] = field(default_factory=dict)


def _list_versions(spark: SparkSession, root: str) -> list[int]:
    names = list_child_names(spark, f"{root}/manifests")
    return sorted(
        int(name.removesuffix(".json")) for name in names if name.endswith(".json")
    )


def current_version(spark: SparkSession, root: str) -> int:
    """Return the latest committed version number, or 0 if nothing has been published."""
    return max(_list_versions(spark, root), default=0)


def _read_manifest(
    spark: SparkSession, root: str, version: int | None = None
) -> dict[str, Any]:
    if not (version := version or current_version(spark, root)):
        raise FileNotFoundError(f"nothing has been published under {root}")
    return {"carried": {}} | json.loads(
        read_text(spark, f"{root}/manifests/{version}.json")
    )


def superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List version directories under ``root`` that no retained version references, including older uncommitted ones."""
    retained = _list_versions(spark, root)[-retained_versions(spark) :]
    manifests = [_read_manifest(spark, root, version) for version in retained]
    referenced = {
        folder
        for manifest in manifests
        for folder in (manifest["folder"], *manifest["carried"].values())
    }
    matches = filter(
        None, map(_VERSION_FOLDER_PATTERN.fullmatch, list_child_names(spark, root))
    )
    return [
        match[0]
        for match in matches
        if match[0] not in referenced and int(match[1]) <= max(retained, default=0)
    ]


def publish_files(
    spark: SparkSession, root: str, write_fn: Callable[[str], None], **metadata: Any
) -> None:
    """Call ``write_fn`` to write a new version directory, then commit it with ``metadata`` in its manifest."""
    version = current_version(spark, root) + 1
    folder = new_folder_name(root, f"version-{version}")
    write_fn(f"{root}/{folder}")
    write_text_atomic(
        spark,
        f"{root}/manifests/{version}.json",
        json.dumps({"folder": folder, **metadata}),
    )
    if unowned := [
        name
        for name in superseded_folders(spark, root)
        if not remove_if_owned(spark, root, name)
    ]:
        _log.warning(
            "%s holds superseded versions of earlier runs, which may be deleted: %s",
            root,
            ", ".join(unowned),
        )


def published_folder(spark: SparkSession, root: str) -> str:
    """Return the directory of the current version."""
    return f"{root}/{_read_manifest(spark, root)['folder']}"


def publish(
    spark: SparkSession,
    root: str,
    publication: Publication,
    file_format: str = "parquet",
    carry: Sequence[str] = (),
) -> None:
    """Publish tables as a new version in Parquet or JSON Lines. Tables in ``carry`` are reused without rewriting."""
    schemas = {
        name: table.schema.jsonValue() for name, table in publication.tables.items()
    }
    carried_folders = {}
    for name in carry:
        previous = _read_manifest(spark, root)
        schemas[name], carried_folders[name] = previous["schemas"][name], previous[
            "carried"
        ].get(name, previous["folder"])

    def write_tables(folder: str) -> None:
        def write_table(name: str) -> None:
            publication.tables[name].write.save(
                f"{folder}/{name}", file_format, ignoreNullFields=False
            )

        parallel_map(spark, publication.tables, write_table)

    metadata = {
        "format": file_format,
        "schemas": schemas,
        "carried": carried_folders,
        "settings": publication.settings,
    }
    publish_files(spark, root, write_tables, **metadata)


def load_published(spark: SparkSession, root: str) -> Publication:
    """Load the current version. A malformed row indicates corruption and fails the job that reads it."""
    manifest, tables = _read_manifest(spark, root), {}
    for name, schema in manifest["schemas"].items():
        path = f"{root}/{manifest['carried'].get(name, manifest['folder'])}/{name}"
        tables[name] = spark.read.load(
            path, manifest["format"], StructType.fromJson(schema), mode="FAILFAST"
        )
    return Publication(tables, manifest["settings"])


def publish_table(df: DataFrame, root: str, file_format: str = "parquet") -> DataFrame:
    """Publish a single table and return a DataFrame backed by the published files."""
    publish(df.sparkSession, root, Publication({"rows": df}), file_format)
    return load_table(df.sparkSession, root)


def load_table(spark: SparkSession, root: str) -> DataFrame:
    return load_published(spark, root).tables["rows"]


def table_folder(spark: SparkSession, root: str) -> str:
    """Return the directory that :func:`load_table` reads from."""
    return f"{published_folder(spark, root)}/rows"


def materialize_once(
    spark: SparkSession,
    root: str,
    build_fn: Callable[[], DataFrame],
    file_format: str = "parquet",
    refresh: bool = False,
) -> DataFrame:
    """Load the table under ``root``, building it first if no committed version exists or ``refresh`` is set."""
    if refresh or not current_version(spark, root):
        return publish_table(build_fn(), root, file_format)
    return load_table(spark, root)
