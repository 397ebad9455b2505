"""Versioned storage for output tables and models, with atomic commits.

Each write goes to a new directory, ``<root>/<name>/v<number>-<token>``, and is committed by adding a small
metadata file with that number to ``<root>/<name>/_commits``. Readers use the latest commit. As a result, a rerun
replaces a table instead of duplicating its rows, an interrupted write leaves the previous version current, and a
job can read the table it is about to replace. Concurrent writes to the same name are not supported.

Nothing is ever deleted. Only the commit files, the current version and its ``parts`` need to be retained.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from frontage.operators.rows import union_all
from frontage.runtime import resolve_hadoop_path, read_file, new_scratch_dir, write_file

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Store:
    """A versioned store rooted at a directory on any Hadoop-compatible file system."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Return the store at ``root``, or a new one in the cluster's shared scratch directory."""
        return cls(spark, root or new_scratch_dir(spark, "store"))

    def write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        split_by: Sequence[str] = (),
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and return a DataFrame that reads the written files."""
        version_dir = self.publish(
            name,
            lambda path: rows.write.partitionBy(*split_by).save(path, file_format),
            file_format=file_format,
            split_by=list(split_by),
            schema=rows.schema.jsonValue(),
            **metadata,
        )
        return self.spark.read.load(version_dir, file_format, rows.schema)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small report table and log its rows."""
        stored = self.write(name, df)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s:\n%s",
                name,
                stored.toPandas().sort_values(stored.columns[0]).to_string(index=False),
            )
        return stored

    def append(
        self, name: str, rows: DataFrame, split_by: Sequence[str] = (), **metadata: Any
    ) -> None:
        """Append ``rows`` to a Parquet table. The new version references earlier versions in its ``parts``."""
        self.write(
            name, rows, split_by=split_by, parts=_parts(self.notes(name)), **metadata
        )

    def compact(
        self,
        name: str,
        num_parts: int,
        merge: Callable[[DataFrame], DataFrame],
        **metadata: Any,
    ) -> None:
        """Replace the latest ``num_parts`` parts of a Parquet table with the result of applying ``merge`` to them."""
        previous_metadata = self.notes(name)
        parts = _parts(previous_metadata)
        merged = merge(self._scan(name, parts[-num_parts:], previous_metadata))
        self.write(
            name,
            merged,
            split_by=previous_metadata["split_by"],
            parts=parts[:-num_parts],
            **metadata,
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table using the schema it was written with."""
        _, metadata = self.current(name)
        if "schema" not in metadata:
            raise ValueError(f"{name} is not a table")
        return self._scan(name, _parts(metadata), metadata)

    def publish(self, name: str, fill: Callable[[str], Any], **metadata: Any) -> str:
        """Call ``fill`` to write a new version directory, then commit it with ``metadata``."""
        commit_number = self._commits(name) + 1
        version = f"v{commit_number:08d}-{uuid.uuid4().hex[:8]}"
        version_dir = f"{self.root}/{name}/{version}"
        fill(version_dir)
        write_file(
            self.spark,
            f"{version_dir}.draft",
            json.dumps(metadata | {"version": version}, indent=1).encode(),
        )
        file_system, commit_path = resolve_hadoop_path(
            self.spark, self._commit_file(name, commit_number)
        )
        file_system.mkdirs(commit_path.getParent())
        if not file_system.rename(
            resolve_hadoop_path(self.spark, f"{version_dir}.draft")[1], commit_path
        ):
            raise OSError(f"could not commit {version_dir}")
        return version_dir

    def record(self, name: str, **metadata: Any) -> None:
        """Commit a metadata-only version."""
        self.publish(name, lambda path: None, **metadata)

    def exists(self, name: str) -> bool:
        return self._is_committed(name, 1)

    def current(self, name: str) -> tuple[str, dict[str, Any]]:
        """Return the current version's directory and commit metadata."""
        metadata = self.notes(name)
        if not metadata:
            raise FileNotFoundError(f"{name} has not been written under {self.root}")
        return f"{self.root}/{name}/{metadata['version']}", metadata

    def notes(self, name: str) -> dict[str, Any]:
        """Return the current version's commit metadata, or an empty dict if no version exists."""
        commit_number = self._commits(name)
        return (
            json.loads(read_file(self.spark, self._commit_file(name, commit_number)))
            if commit_number
            else {}
        )

    def _scan(self, name: str, parts: list[str], metadata: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        paths = [f"{self.root}/{name}/{part}" for part in parts]
        # A single scan can read multiple directories only if they are unpartitioned.
        scans = paths if metadata["split_by"] else [paths]
        return union_all(
            self.spark.read.load(scan, metadata["file_format"], schema)
            for scan in scans
        )

    def _commits(self, name: str) -> int:
        """Find the latest commit number. Numbers are contiguous, so exponential search avoids a directory listing."""
        upper = 1
        while self._is_committed(name, upper):
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(
            candidates, True, key=lambda number: not self._is_committed(name, number)
        )

    def _is_committed(self, name: str, commit_number: int) -> bool:
        file_system, commit_path = resolve_hadoop_path(
            self.spark, self._commit_file(name, commit_number)
        )
        return file_system.exists(commit_path)

    def _commit_file(self, name: str, commit_number: int) -> str:
        return f"{self.root}/{name}/_commits/{commit_number:08d}.json"


def _parts(metadata: dict[str, Any]) -> list[str]:
    """Return the version directories that make up a table, oldest first."""
    return [*metadata.get("parts", []), metadata["version"]] if metadata else []
