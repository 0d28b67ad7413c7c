"""A Parquet table updated by whole snapshots.

Plain Parquet cannot be rewritten while it is being read, so each update
writes the next snapshot folder (`v000001`, `v000002`, ...); Spark marks a
finished write with `_SUCCESS`, and readers take the newest finished
snapshot. Listing goes through Hadoop's FileSystem API, so the table can
live on any storage Spark writes to. Old snapshots stay for time travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def has_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self) -> list[str]:
        names = sorted(n for n in list_dirs(self.spark, self.root) if n.startswith("v") and n[1:].isdigit())
        return [n for n in names if has_file(self.spark, f"{self.root}/{n}/_SUCCESS")]

    def current(self) -> str | None:
        done = self._versions()
        return done[-1] if done else None

    def read(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no snapshot in {self.root}")
        return self.spark.read.parquet(f"{self.root}/{cur}")

    def replace(self, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write df as the next snapshot; it becomes current once complete."""
        existing = [n for n in list_dirs(self.spark, self.root) if n.startswith("v") and n[1:].isdigit()]
        nxt = f"v{max([int(n[1:]) for n in existing], default=0) + 1:06d}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{self.root}/{nxt}")
