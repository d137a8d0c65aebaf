"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API, using the same configuration as the session's readers and writers."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def locate(self, path: str):
        """Return the Hadoop FileSystem and Path objects for `path`."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of `path`."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def size(self, uri: str) -> int:
        """Return a file's size in bytes. `uri` is percent-encoded, as returned by `DataFrame.inputFiles`."""
        fs, hadoop_path = self.locate(unquote(uri))
        return fs.getFileStatus(hadoop_path).getLen()

    def bytes_in(self, folder: str) -> int:
        """Return the total size in bytes of all files in a folder."""
        fs, hadoop_path = self.locate(folder)
        return fs.getContentSummary(hadoop_path).getLength()

    def count_matches(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        fs, hadoop_path = self.locate(pattern)
        return len(fs.globStatus(hadoop_path) or ())

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path that matches a glob pattern, or None."""
        fs, hadoop_path = self.locate(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        fs, hadoop_path = self.locate(path)
        temp_path = self._path_class(f"{path}.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"{path} was written by another job in the meantime.")

    def names_in(self, folder: str) -> set[str]:
        """Return the entry names in a folder, or an empty set if it does not exist."""
        fs, hadoop_path = self.locate(folder)
        return (
            {status.getPath().getName() for status in fs.listStatus(hadoop_path)}
            if self.exists(folder)
            else set()
        )

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder to a path that does not exist yet. Object stores copy and delete file by file."""
        fs, target_path = self.locate(target)
        fs.mkdirs(fs.makeQualified(target_path).getParent())
        if fs.exists(target_path) or not fs.rename(
            self._path_class(source), target_path
        ):
            raise OSError(f"{source} could not be renamed to {target}.")

    def move(self, source: str, target: str) -> None:
        """Like `rename`, but resumes an interrupted move. Files that already exist in `target` are left in `source`."""
        fs, target_path = self.locate(target)
        if not fs.exists(target_path):
            self.rename(source, target)
        elif fs.getFileStatus(target_path).isDirectory():
            for name in self.names_in(source):
                self.move(f"{source}/{name}", f"{target}/{name}")
