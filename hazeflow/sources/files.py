"""Folder operations on any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    """A path accessible from every node in the cluster.

    ``is_own`` marks folders that this run created under a unique name. Only those can be deleted.
    """

    spark: SparkSession
    path: str
    is_own: bool = field(default=False, compare=False)

    def __truediv__(self, name: str) -> "Folder":
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    def fresh_subfolder(self, prefix: str) -> "Folder":
        """Return a unique subfolder path owned by this run."""
        return replace(self / f"{prefix}-{uuid.uuid4().hex}", is_own=True)

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers other than Spark."""
        return self._system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._system.isFile(self._hadoop_path)

    def create(self) -> None:
        self._system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count_numbered(self) -> int:
        """Count the consecutive entries 0, 1, 2, ... by exponential search, avoiding a listing."""

        def is_missing(index: int) -> bool:
            return not (self / str(index)).exists()

        upper = 0
        while not is_missing(upper):
            upper = 2 * upper + 1
        return bisect_left(range(upper), True, lo=(upper + 1) // 2, key=is_missing)

    def read_json(self) -> dict:
        """Read a small JSON file written by :meth:`write_json`."""
        stream = self._system.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Atomically write a small JSON file to this path, which must not exist."""
        parent = Folder(self.spark, self.path.rpartition("/")[0])
        staging = parent.fresh_subfolder("_pending")
        stream = self._system.create(staging._hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(
            staging._hadoop_path, self._hadoop_path
        ):
            raise OSError(f"could not write {self.path}")

    def set_modified(self, epoch_millis: int) -> None:
        """Set a file's modification time, if the file system supports it."""
        self._system.setTimes(self._hadoop_path, epoch_millis, -1)

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not exist."""
        moved = not target.exists() and self._system.rename(
            self._hadoop_path, target._hadoop_path
        )
        # If another writer creates the target after the check, Hadoop moves the folder into it.
        if not moved or (target / self.name).exists():
            raise OSError(f"could not move {self.path} to {target.path}")

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        pre_commit: Callable[["Folder"], None] = lambda staging: None,
    ) -> "Folder":
        """Stage ``df`` as Parquet, run ``pre_commit``, then atomically publish it as a subfolder."""
        staging = self.fresh_subfolder("_pending")
        try:
            df.write.partitionBy(*partition_by).parquet(staging.path)
            pre_commit(staging)
            staging.move_to(self / name)
        except Exception:
            staging.discard()
            raise
        return replace(self / name, is_own=True)

    def discard(self) -> None:
        """Recursively delete a folder created by this run."""
        if not self.is_own:
            raise PermissionError(f"{self.path} was not made by this run")
        self._system.delete(self._hadoop_path, True)

    @cached_property
    def _hadoop_path(self):
        return _get_path_class(self.spark._jvm)(self.path)

    @cached_property
    def _system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


@lru_cache(maxsize=1)
def _get_path_class(jvm):
    """Return Hadoop's ``Path`` class. Cached because each part of its name costs a JVM call."""
    return jvm.org.apache.hadoop.fs.Path
