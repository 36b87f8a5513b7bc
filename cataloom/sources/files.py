"""Small-file operations on any file system supported by the session's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the full path of the entry `name`."""
        return f"{self.path}/{name}"

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in `subfolder`, or an empty list if it does not exist."""
        if not self._fs.exists(self._entry(subfolder)):
            return []
        statuses = self._fs.listStatus(self._entry(subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def exists(self, name: str) -> bool:
        """Return whether the entry `name` exists."""
        return self._fs.exists(self._entry(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of the entry `name`, including nested files."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, or raise `FileExistsError` if it already exists."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._entry(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.path_of(name))

    def make_subfolder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._entry(name))

    def remove(self, name: str) -> None:
        """Recursively delete the entry `name`."""
        self._fs.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))
