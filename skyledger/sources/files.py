"""Minimal file operations for any Hadoop-compatible file system."""

import os
import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a mounted disk, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically, or raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            if self._system.getUri().getScheme() == "file":
                # A local rename would overwrite an existing file; a hard link fails atomically.
                os.link(
                    *(
                        self._system.pathToFile(path).getPath()
                        for path in (temp_path, self._path)
                    )
                )
            elif self.exists() or not self._system.rename(temp_path, self._path):
                raise FileExistsError(self._text)
        finally:
            self._system.delete(temp_path, False)


class ManagedFolder(SharedPath):
    """A folder created by this application. The library never deletes any other folder."""

    def discard(self) -> int:
        """Delete the folder recursively and return the number of bytes freed."""
        size_bytes = (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
        return size_bytes


class TemporaryFolder(ManagedFolder):
    """A new, uniquely named folder under ``parent`` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/skyledger-{label}-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
