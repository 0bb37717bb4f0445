"""Utilities for small files and folders on any file system that Spark can access."""

from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Represents the empty string, which is not a valid file name. No other name encodes to this value.
EMPTY_NAME_PLACEHOLDER = "%"


def encode_path_segment(name: str) -> str:
    """Percent-encode `name` as a single, non-hidden file or folder name."""
    encoded = quote(name, safe="") or EMPTY_NAME_PLACEHOLDER
    if encoded.startswith((".", "_")):
        return f"%{ord(encoded[0]):02X}{encoded[1:]}"
    return encoded


class FileSystem:
    """Wrapper for the Hadoop file system of `root`, using the session's config and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified `path`, including its scheme and authority."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, destination: str) -> bool:
        """Move a file or folder. If `destination` is an existing folder, move `source` into it."""
        return self._fs.rename(self._path(source), self._path(destination))

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


def for_tasks(spark: SparkSession, path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve `path` to a PyArrow file system and a path within it, for use in executor tasks."""
    scheme, _, location = FileSystem(spark, path).absolute(path).partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), location
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")
