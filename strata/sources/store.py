"""A folder of immutable table versions with atomic replacement.

Each write goes to a new folder ``v<number>_<attempt>``; a version becomes
visible only after Spark's job commit writes its ``_SUCCESS`` marker.
Readers take the newest committed version, so a write that stops halfway
leaves the previous table readable and unchanged, and rerunning it writes the
same version number again under a fresh attempt folder. Nothing is ever
deleted or overwritten: older versions stay on disk, so a reader holding the
previous snapshot keeps working while the new one is written.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})_([0-9a-f]{8})$")


class TableStore:
    """Named tables under one root folder on the cluster's shared file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def _committed(self, name: str) -> dict[int, str]:
        """Committed versions of ``name``: number -> folder."""
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return {}
        found: dict[int, str] = {}
        for status in self._fs.listStatus(folder):
            match = _VERSION.match(status.getPath().getName())
            if match and status.isDirectory() and self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                found.setdefault(int(match.group(1)), status.getPath().toString())
        return found

    def location(self, name: str) -> str | None:
        """Folder of the newest committed version, or None if there is none."""
        committed = self._committed(name)
        return committed[max(committed)] if committed else None

    def exists(self, name: str) -> bool:
        return self.location(name) is not None

    def read(self, name: str) -> DataFrame | None:
        """The newest committed version of ``name``, or None before the first write."""
        where = self.location(name)
        return None if where is None else self.spark.read.parquet(where)

    def has_version(self, name: str, version: int) -> bool:
        """Whether version ``version`` of ``name`` is committed."""
        return version in self._committed(name)

    def latest(self, name: str) -> int:
        """The number of the newest committed version, or 0."""
        return max(self._committed(name), default=0)

    def read_version(self, name: str, version: int) -> DataFrame | None:
        """A given committed version, or None if it is not committed."""
        where = self._committed(name).get(version)
        return None if where is None else self.spark.read.parquet(where)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              version: int | None = None) -> DataFrame:
        """Stores ``df`` as the next (or the given) version of ``name`` and returns it read back."""
        if version is None:
            committed = self._committed(name)
            version = max(committed) + 1 if committed else 1
        where = f"{self.root}/{name}/v{version:08d}_{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(where)
        return self.spark.read.parquet(where)

    def read_all(self, name: str, before: int | None = None) -> DataFrame | None:
        """All committed versions of ``name`` together, or those under ``before`` (for tables kept as one part per batch)."""
        parts = [where for version, where in self._committed(name).items() if before is None or version < before]
        return self.spark.read.parquet(*parts) if parts else None
