"""Helpers for small metadata files on any file system available to the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the top-level entries, excluding hidden ones."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._path)
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_name = f".{name}.draft"
        stream = self._files.create(self._new_path(self._path, temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(temp_name, name)

    def reveal(self, temp_name: str, name: str) -> None:
        """Publish a fully written temporary entry by renaming it to ``name``, which must not already exist."""
        target = self._new_path(self._path, name)
        if self._files.exists(target) or not self._files.rename(
            self._new_path(self._path, temp_name), target
        ):
            raise FileExistsError(f"could not publish {name} in {self.uri}")


class TemporaryFolder(Folder):
    """A randomly named folder that is created on construction and deleted no later than application exit.

    This is the only kind of folder that the library deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tillguard-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
