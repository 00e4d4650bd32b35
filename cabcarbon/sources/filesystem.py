"""File operations using the Hadoop FileSystem API, to support any path Spark can read."""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class CorruptFileError(OSError):
    """Raised when a file fails checksum verification, for example after an interrupted write."""


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for a location: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(self._conf)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def full_name(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as it appears in listings."""
        return self._fs.makeQualified(self._path(path)).toString()

    def files(self, directory: str, pattern: str) -> list[str]:
        """Return sorted file paths matching a glob under ``directory``, which need not exist."""
        statuses = self._matches(directory, pattern)
        return sorted(
            status.getPath().toString() for status in statuses if status.isFile()
        )

    def folders(self, directory: str, pattern: str) -> list[str]:
        """Return sorted directory paths matching a glob under ``directory``, like ``files``."""
        statuses = self._matches(directory, pattern)
        return sorted(
            status.getPath().toString() for status in statuses if status.isDirectory()
        )

    def first_file(self, directory: str, pattern: str) -> str | None:
        """Return one matching file path, or None, without fetching the rest from the JVM."""
        statuses = self._matches(directory, pattern)
        return next(
            (status.getPath().toString() for status in statuses if status.isFile()),
            None,
        )

    def _matches(self, directory: str, pattern: str) -> Sequence:
        return (
            self._fs.globStatus(self._path(f"{escape_glob(directory)}/{pattern}")) or []
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                raise CorruptFileError(path) from error
            raise
        finally:
            stream.close()

    def read_note(self, path: str) -> dict:
        """A small JSON file. One that is missing or half written is empty."""
        try:
            return json.loads(self.read_text(path)) if self.exists(path) else {}
        except (json.JSONDecodeError, CorruptFileError):
            return {}

    def write_note(self, path: str, metadata: dict) -> None:
        self.write_text(path, json.dumps(metadata))

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden staging directory under ``parent`` and delete it on exit."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        self.make_folder(staging_dir)
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._path(staging_dir), True)

    def parquet_columns(self, path: str) -> list[str]:
        """Read a Parquet footer's column declarations, e.g. ``optional double trip_distance``."""
        input_file_cls = self._java("org.apache.parquet.hadoop.util.HadoopInputFile")
        reader = self._java("org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file_cls.fromPath(self._path(path), self._conf)
        )
        try:
            schema_text = reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()
        return re.findall(r"^  (\S.*);$", schema_text, re.MULTILINE)
