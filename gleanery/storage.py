"""Basic file operations on any file system accessible to the Spark session."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk, using the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._child(name))

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, temp_name: str, name: str) -> bool:
        """Move `temp_name` to `name` with a single rename. Return False if `name` exists."""
        return not self.has(name) and self._files.rename(
            self._child(temp_name), self._child(name)
        )
