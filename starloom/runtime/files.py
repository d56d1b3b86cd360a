"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can write to."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names directly under ``directory``, or an empty list if it is missing."""
        if not self.exists(directory):
            return []
        entries = self._files.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def usage(self, directory: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of ``directory``."""
        if not self.exists(directory):
            raise FileNotFoundError(f"there is no folder {directory}")
        summary = self._files.getContentSummary(self._path(directory))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new text file atomically, so readers never see a partial write."""
        temp_path = f"{path}.{uuid4().hex}.pending"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique temporary directory path under ``parent`` and delete it on exit."""
        temp_dir = f"{parent}/scratch-{uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._files.delete(self._path(temp_dir), True)
