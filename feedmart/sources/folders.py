"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(path)
        self.location: str = self._path.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def create(self) -> Folder:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def last_name(self, suffix: str) -> str | None:
        """Return the last sorted name ending in ``suffix``. Only that is fetched from the JVM."""
        matches = self._files.globStatus(self._new_path(self / f"*{suffix}"))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._new_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_path = self._new_path(self / f".{uuid4().hex}")
        target_path = self._new_path(self / name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(self / name)

    def move_in(self, source: str, name: str) -> None:
        """Move a fully written file or folder into this folder as ``name``."""
        if not self._files.rename(self._new_path(source), self._new_path(self / name)):
            raise OSError(f"cannot move {source} to {self / name}")


class TemporaryFolder(Folder):
    """A uniquely named temporary folder under ``parent``.

    It is deleted when its ``with`` block exits, or otherwise on application shutdown. These are
    the only folders that the library deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def __enter__(self):
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
