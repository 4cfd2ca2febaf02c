"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._to_path = self._java("org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        """Return the full path of a child entry."""
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location for every reader."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self.child(name)))

    def is_file(self) -> bool:
        """Return whether the path points to a single file."""
        return self._files.isFile(self._root)

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.has(subfolder):
            return []
        statuses = self._files.listStatus(self._to_path(self.child(subfolder)))
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Transferring one string over Py4J is much faster than transferring thousands of objects.
        path_seq = self._java("scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        return sorted(
            path.rpartition("/")[2] for path in path_seq.mkString("\n").splitlines()
        )

    def unchanged_since(self, cutoff: datetime) -> list[str]:
        """Return the names of entries last modified at or before `cutoff`."""
        statuses = self._files.listStatus(self._root) if self.has("") else []
        cutoff_ms = cutoff.timestamp() * 1000
        return [
            s.getPath().getName()
            for s in statuses
            if s.getModificationTime() <= cutoff_ms
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str = "") -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        target_path = self._to_path(self.child(name))
        if self._files.exists(target_path):
            raise FileExistsError(self.child(name))
        temp_path = self._to_path(target_path.getParent(), f".draft.{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, target_path):
            raise OSError(f"could not create {self.child(name)}")

    def discard(self, name: str) -> None:
        """Delete an entry recursively. Use only on folders that the caller has just created."""
        self._files.delete(self._to_path(self.child(name)), True)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
