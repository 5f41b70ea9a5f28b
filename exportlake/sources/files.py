"""Control file I/O and directory listings on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_PARALLEL_MOVES = 32


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that includes old files. By default Spark skips those a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Resolve `path` to an absolute path."""
        hadoop_path = self._path(path)
        return (
            path
            if hadoop_path.isAbsolute()
            else self._system.makeQualified(hadoop_path).toString()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, for libraries unaware of Spark's default file system."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of entries visible to Spark in `directory`, or [] if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            raise FileExistsError(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def move_all(self, targets_by_source: dict[str, str]) -> None:
        """Move each source to its target in parallel, since renames are slow on object stores."""
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(self.move, targets_by_source, targets_by_source.values()))

    def read_bytes(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self, path: str) -> dict:
        return json.loads(self.read_bytes(path))

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically, without overwriting an existing one."""
        directory, _, name = path.rpartition("/")
        temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def create_json(self, path: str, content: dict) -> None:
        self.create(path, json.dumps(content).encode() + b"\n")


class Journal:
    """An append-only log stored as a directory of immutable JSON files, numbered consecutively from 1."""

    def __init__(self, fs: HadoopFileSystem, directory: str):
        self._files = fs
        self._known = 0
        self.folder = directory

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Exponential search keeps this cheap for long journals."""
        number, step = self._known, 1
        while step:
            if self._files.exists(self._path(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        self._known = number
        return number

    def read(self, number: int) -> dict:
        return self._files.read_json(self._path(number))

    def create(self, number: int, content: dict) -> None:
        self._files.create_json(self._path(number), content)

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:08d}.json"


class ManagedFolder:
    """A randomly named directory created by the library, and the only kind of path that it deletes."""

    def __init__(self, fs: HadoopFileSystem, parent_dir: str):
        self._files = fs
        self.path = f"{parent_dir}/{uuid.uuid4().hex}"
        fs.make_folder(self.path)

    def remove(self) -> None:
        self._files._system.delete(self._files._path(self.path), True)
