"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import hashlib
import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths, sorted by name."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        )

    def last_match(self) -> str | None:
        """Return the last glob match, or None, without fetching the other matches from the JVM."""
        statuses = self._fs.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write `text` to a temporary file and rename it into place. Raises FileExistsError instead of overwriting."""
        temp_path = self._jvm.org.apache.hadoop.fs.Path(
            self._path.getParent(), f"draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(self._path) or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def delete(self) -> None:
        """Recursively delete this directory. Only use this on directories that the caller created."""
        self._fs.delete(self._path, True)

    def fingerprint(self) -> str:
        """Return a hash of the names, sizes and modification times of the files at or under this path or glob."""
        file_metadata = []
        for match in self._fs.globStatus(self._path) or []:
            files = self._fs.listFiles(match.getPath(), True)
            while files.hasNext():
                status = files.next()
                file_metadata.append(
                    (
                        status.getPath().toString(),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
        return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()[:16]
