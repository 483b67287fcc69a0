"""File system operations that Spark's readers and writers lack, built on the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_type(location)
        self._file_system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._file_system.makeQualified(root).toString()

    def _path(self, relative_path: str):
        return self._path_type(f"{self.uri}/{relative_path}")

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._file_system.exists(self._path(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """Return the sorted non-hidden entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.holds(relative_path):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path(relative_path))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        return self._file_system.getContentSummary(
            self._path(relative_path)
        ).getLength()

    def create(self, relative_path: str = "") -> str:
        """Create a subdirectory if it does not exist and return its URI."""
        path = self._path(relative_path)
        self._file_system.mkdirs(path)
        return path.toString()

    def move(self, source: str, target: str) -> None:
        """Rename a file or subdirectory, raising `FileExistsError` if the target exists."""
        if self.holds(target):
            raise FileExistsError(f"{self.uri}/{target} already exists")
        if not self._file_system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target} in {self.uri}")

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._file_system.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{relative_path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        stream = self._file_system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, relative_path)
