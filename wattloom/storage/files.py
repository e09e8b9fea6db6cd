"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._fs.exists(self._locate())

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._locate())

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._fs.exists(self._locate(name))

    def subfolders(self) -> Iterator[Folder]:
        """Yield the immediate subdirectories."""
        for entry in self._fs.listStatus(self._locate()) if self.exists() else ():
            if entry.isDirectory():
                yield Folder(self.spark, f"{self.path}/{entry.getPath().getName()}")

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        with closing(self._fs.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str = "", overwrite: bool = False) -> None:
        """Write a small text file. Fail if it already exists, unless `overwrite` is set."""
        with closing(self._fs.create(self._locate(name), overwrite)) as stream:
            stream.write(text.encode())

    def modified_at(self, uri: str) -> int:
        """Return the modification time of a file on this file system, in Unix epoch seconds."""
        return (
            self._fs.getFileStatus(
                self._path_class(self.spark._jvm.java.net.URI(uri))
            ).getModificationTime()
            // 1000
        )


class ProgressMarker:
    """A marker file that records whether an operation has started and whether it completed."""

    BEGUN, COMPLETE = "begun", "complete"

    def __init__(self, folder: Folder, name: str) -> None:
        self._folder, self._name = folder, name

    def is_complete(self) -> bool:
        """Return whether the most recent attempt completed."""
        return (
            self._folder.holds(self._name)
            and self._folder.read_text(self._name) == self.COMPLETE
        )

    def is_unfinished(self) -> bool:
        """Return whether the operation started but has not completed."""
        return self._folder.holds(self._name) and not self.is_complete()

    @contextmanager
    def tracking(self) -> Iterator[None]:
        """Mark the operation as started on entry, and as complete if the block exits without an error."""
        self._folder.write_text(self._name, self.BEGUN, overwrite=True)
        yield
        self._folder.write_text(self._name, self.COMPLETE, overwrite=True)


class OwnedFolder(Folder):
    """A uniquely named directory created by this run. This is the only kind of `Folder` that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self.create()

    def remove(self, name: str = "") -> None:
        """Recursively delete the named entry, or the whole directory if no name is given."""
        self._fs.delete(self._locate(name), True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._fs.deleteOnExit(self._locate())
