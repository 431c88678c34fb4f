"""File operations missing from Spark's Python API, for any Hadoop-compatible file system."""

import time
from collections.abc import Iterable

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._location = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self._location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme and absolute path."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_empty(self) -> bool:
        return not self.exists() or len(self._files.listStatus(self._path)) == 0

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def move_entries(self, names: Iterable[str], target: "SharedPath") -> None:
        """Move the named files and subfolders into the ``target`` folder."""
        target.make_folder()
        for name in names:
            entry = f"/{name}"
            if not self._files.rename(
                self._path.suffix(entry), target._path.suffix(entry)
            ):
                raise OSError(f"could not move {name} from {self} to {target}")

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedFolder(SharedPath):
    """A folder created by this process and deleted on exit. Only this path type allows deletion."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def receive(self, source: SharedPath, name: str) -> None:
        """Move a file here, overwriting any of the same name, and update its modification time."""
        target = self / name
        self._files.delete(target._path, False)
        source.move_to(target)
        self._files.setTimes(target._path, time.time_ns() // 10**6, -1)

    def keep_after_exit(self) -> None:
        self._files.cancelDeleteOnExit(self._path)

    def delete(self) -> None:
        """Delete the folder now rather than on application exit."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
