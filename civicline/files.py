"""Folder access through the Hadoop FileSystem API, supporting any URI that Spark can read."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Spark treats this directory level as a partition column, so it can read many parts as one table.
_PART_PREFIX = "data/_write="


class ConcurrentWriteError(RuntimeError):
    """Another run committed to the same table first."""


class VersionedFolder:
    """A folder whose current snapshot is defined by its latest numbered commit file.

    Data is always written to a new subfolder and then published by renaming a small commit file.
    An interrupted run therefore leaves the previous snapshot readable.

    `seal` is the path of a marker file, relative to the folder. Commits made with it are visible to
    other readers only once it exists, so creating it atomically publishes commits across folders.
    """

    def __init__(self, spark: SparkSession, path: str, seal: str | None = None):
        self._seal = seal
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        # Qualify the path: the catalog and later runs would resolve a relative one differently.
        self.path = self._files.makeQualified(location).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`; both are relative to this folder."""
        matches = self._files.globStatus(self._at(pattern)) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def size_of(self, subfolder: str) -> int:
        """Return the total size of `subfolder` in bytes."""
        return self._files.getContentSummary(self._at(subfolder)).getLength()

    def last_commit(self) -> dict[str, Any] | None:
        """Return the metadata of the latest visible commit, or None if there is none."""
        for version in range(self.next_version() - 1, 0, -1):
            stream = self._files.open(self._commit_file(version))
            try:
                metadata = json.loads(stream.readAllBytes())
            finally:
                stream.close()
            marker_path = metadata.pop("seal", None)
            if marker_path in (None, self._seal) or self._files.exists(
                self._at(marker_path)
            ):
                return metadata
        return None

    def next_version(self) -> int:
        """Find the next commit version by exponential search, avoiding a directory listing."""

        def is_available(version: int) -> bool:
            return not self._files.exists(self._commit_file(version))

        upper_bound = 1
        while not is_available(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_available
        )

    def new_part(self, version: int) -> str:
        """Return a unique subfolder path for data that commit `version` will reference."""
        return f"{_PART_PREFIX}{version:010d}-{uuid.uuid4().hex[:8]}"

    def superseded(self) -> list[str]:
        """Return the full paths of old or orphaned writes not referenced by the latest commit."""
        latest_commit = self.last_commit() or {"version": 0, "parts": []}
        referenced_parts = {
            "/".join(part.split("/")[:2]) for part in latest_commit["parts"]
        }
        in_progress_prefix = f"{_PART_PREFIX}{latest_commit['version'] + 1:010d}"
        unreferenced_parts = set(self.glob(f"{_PART_PREFIX}*")) - referenced_parts
        return sorted(
            f"{self.path}/{part}"
            for part in unreferenced_parts
            if part < in_progress_prefix
        )

    def commit(self, version: int, **metadata: Any) -> None:
        """Publish commit `version`. Its `parts` entry lists the subfolders in use."""
        temp_path = self._at(f"_commits/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(
                json.dumps(
                    {"version": version, "seal": self._seal, **metadata}
                ).encode()
            )
        finally:
            stream.close()
        commit_path = self._commit_file(version)
        if self._files.exists(commit_path) or not self._files.rename(
            temp_path, commit_path
        ):
            raise ConcurrentWriteError(f"{self.path} already has a version {version}")

    def touch(self, relative_path: str) -> None:
        """Create an empty file."""
        self._files.create(self._at(relative_path), False).close()

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_dir = self._at(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def working_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        temp_dir = self.temporary_child(prefix)
        try:
            yield temp_dir
        finally:
            self._files.delete(self._hadoop_path(temp_dir), True)

    def _commit_file(self, version: int) -> Any:
        return self._at(f"_commits/{version:010d}.json")

    def _at(self, relative_path: str) -> Any:
        return self._hadoop_path(f"{self.path}/{relative_path}")
