"""Path utilities for any Hadoop-compatible file system: local disk, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """Hadoop FileSystem wrapper for operations that the DataFrame reader and writer lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def holds(self, relative_path: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self._path, relative_path))

    def child_names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch all paths as a single string to avoid a JVM round trip per path.
        children = self._file_system.listStatus(self._path)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(children)
        joined_paths = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def absolute(self) -> str:
        """Return the absolute path, without the URI scheme and host."""
        return self._file_system.makeQualified(self._path).toUri().getPath()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. Fails if the file exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Rename Spark's output files in this folder from ``old_suffix`` to ``new_suffix``."""
        children = self._file_system.listStatusIterator(self._path)
        while children.hasNext():
            child = children.next().getPath()
            if (name := child.getName()).endswith(old_suffix):
                target_path = self._hadoop_path(
                    self._path, name.removesuffix(old_suffix) + new_suffix
                )
                if self._file_system.exists(target_path):
                    raise FileExistsError(target_path.toString())
                if not self._file_system.rename(child, target_path):
                    raise OSError(f"Could not rename {child.toString()}")

    def make_temporary_child(self, name: str) -> str:
        """Create a subfolder that is deleted when the application exits."""
        child = self._hadoop_path(self._path, name)
        if self._file_system.exists(child):
            raise FileExistsError(child.toString())
        self._file_system.mkdirs(child)
        self._file_system.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self, name: str) -> Iterator[str]:
        """Create a subfolder that is deleted when the ``with`` block exits."""
        child = self._hadoop_path(self.make_temporary_child(name))
        try:
            yield child.toString()
        finally:
            self._file_system.delete(child, True)
            self._file_system.cancelDeleteOnExit(child)

    def _java_class(self, name: str):
        return getattr(self._jvm, name)
