"""File operations missing from the DataFrame API, for any file system that Spark can access."""

from pyspark.sql import SparkSession

from sunledger.session import generate_unique_suffix


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        path = self._to_path(location)
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()

    def exists(self, relative_path: str = ".") -> bool:
        """Return whether a file or directory exists at ``relative_path``."""
        return self._files.exists(self._path(relative_path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted file and directory names that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern)) or []
        ]

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._files.open(self._path(relative_path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        target_path = self._path(relative_path)
        temp_path = self._to_path(
            target_path.getParent(), f"_draft-{generate_unique_suffix()}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was created by another writer"
            )

    def _path(self, relative_path: str):
        return self._to_path(f"{self.uri}/{relative_path}")
