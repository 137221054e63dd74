"""File utilities built on the Hadoop FileSystem API, for any file system that Spark can read."""

import hashlib
import json
import re
import time
import uuid
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def hash_file_names(file_names: Iterable[str]) -> str:
    """Hash the file names. They identify the contents, as Spark adds a unique ID on every write."""
    return hashlib.sha256("/".join(sorted(file_names)).encode()).hexdigest()[:32]


class Folder:
    """A folder on shared storage. All paths passed to its methods are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(root)
        self._fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(path)
        self.root: str = self._root.toString()

    def __truediv__(self, relative_path: str) -> str:
        """Return the fully qualified path, for Spark's readers and writers."""
        return f"{self.root}/{relative_path}"

    @property
    def uri_path(self) -> str:
        """The URL-encoded root path, as it appears in Spark's file metadata."""
        return self._root.toUri().getRawPath().rstrip("/") + "/"

    def exists(self, relative_path: str) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._path(relative_path))

    def make(self, relative_path: str) -> None:
        """Create a folder if it does not exist."""
        self._fs.mkdirs(self._path(relative_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match the pattern."""
        statuses = self._fs.globStatus(
            self._path_class(f"{escape_glob(self.root)}/{pattern}")
        )
        if not statuses:
            return []
        # Join the paths inside the JVM to avoid a Py4J call per path.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\r\n")
        return sorted(
            path.removeprefix(f"{self.root}/") for path in joined.split("\r\n")
        )

    def move(self, source: str, target: str) -> None:
        """Move a file or folder, creating parent folders as needed. The target must not exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(self / target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {self / source} to {self / target}")

    def retire(self, relative_path: str) -> None:
        """Archive a folder under ``_retired``, if it exists. Deleting it is left to its owner."""
        if self.exists(relative_path):
            self.move(relative_path, f"_retired/{time.time_ns()}/{relative_path}")

    def write_note(self, relative_path: str, content: Any) -> None:
        """Atomically write a small JSON metadata file. The file must not already exist."""
        parent, _, _ = relative_path.rpartition("/")
        temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path))
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_path, relative_path)

    def read_note(self, relative_path: str) -> Any:
        """Read a JSON metadata file written by :meth:`write_note`."""
        stream = self._fs.open(self._path(relative_path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder and return a handle that can delete it."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        return OwnFolder(name, self._fs, self._path(name))

    def _path(self, relative_path: str):
        return self._path_class(self / relative_path)


class MetadataLog:
    """A small key-value store persisted as an append-only JSON log. Assumes a single writer."""

    def __init__(self, folder: Folder, relative_path: str):
        self._folder = folder
        self._relative = relative_path

    def read(self) -> dict[str, Any]:
        """Replay the log and return the current entries."""
        entries = {}
        for log_file in self._notes():
            entries.update(self._folder.read_note(log_file))
        return {key: value for key, value in entries.items() if value is not None}

    def update(self, changes: Mapping[str, Any]) -> None:
        """Set the given entries atomically. A value of None deletes the entry."""
        if changes:
            self._folder.write_note(
                f"{self._relative}/{len(self._notes()):012}.json", changes
            )

    def _notes(self) -> list[str]:
        return self._folder.glob(f"{escape_glob(self._relative)}/[0-9]*.json")


class OwnFolder:
    """A temporary folder created by this process. The library deletes only folders of this kind."""

    def __init__(self, name: str, file_system, path):
        self.name = name
        self._fs = file_system
        self._path = path

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Delete the folder when the Spark application ends."""
        self._fs.deleteOnExit(self._path)
