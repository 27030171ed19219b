"""Lightweight metadata operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed via the Hadoop FileSystem API with the session's credentials and config."""

    def __init__(self, spark: SparkSession, location: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._to_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(path).toString().rstrip("/")

    def _path(self, name: str):
        return self._to_path(f"{self.uri}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def lies_within(self, marker: str) -> bool:
        """Return whether this directory or any ancestor contains an entry named `marker`."""
        directory = self._to_path(f"{self.uri}/")
        while directory is not None and not self._files.exists(
            self._to_path(directory, marker)
        ):
            directory = directory.getParent()
        return directory is not None

    def names_in(self, subfolder: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        statuses = self._files.listStatus(self._path(subfolder))
        return [status.getPath().getName() for status in statuses]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory; raise `FileExistsError` if the target exists."""
        if self.has(new_name) or not self._files.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(f"{self.uri}/{new_name}")

    def write_text(self, name: str, text: str) -> None:
        """Write a file in place. Not atomic: readers may see a partial write."""
        stream = self._files.create(self._path(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.unfinished"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def _make_subfolder(self, prefix: str):
        path = self._path(f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(path)
        return path

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = self._make_subfolder(prefix)
        self._files.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        path = self._make_subfolder(prefix)
        try:
            yield path.toString()
        finally:
            self._files.delete(path, True)
