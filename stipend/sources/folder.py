"""Directory listing and small-file I/O on any file system that Spark can access."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    @property
    def encoded_path(self) -> str:
        """The folder's percent-encoded URL path, without scheme and host."""
        return self._location.toUri().getRawPath()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches a glob. Much cheaper than `names` in a large folder."""
        return bool(self._files.globStatus(self._to_path(self._location, pattern)))

    def hidden(self) -> Iterator[str]:
        """Recursively yield the paths that Spark's readers skip because of their names."""
        glob_prefix = ""
        while self.has(f"{glob_prefix}*"):
            pattern = self._to_path(self._location, glob_prefix + "{_*,.*,*._COPYING_}")
            yield from (
                entry.getPath().toString() for entry in self._files.globStatus(pattern)
            )
            glob_prefix += "*/"

    def read_text(self, name: str) -> str:
        """Read the entire contents of a small UTF-8 file."""
        stream = self._files.open(self._to_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raises `FileExistsError` rather than overwriting."""
        temp_path = self._to_path(self._location, f".{uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._to_path(self._location, name)
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"another writer has created {self.path}/{name}")


class TemporaryFolder(Folder):
    """A context manager that creates a unique folder under `parent` and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/stipend-scratch-{uuid4().hex}")

    def __enter__(self) -> "TemporaryFolder":
        self._files.mkdirs(self._location)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._location, True)
