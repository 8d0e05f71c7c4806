"""Workspace handling: where jobs write their intermediate and output tables.

Every job that materialises data writes it under the shared folder the cluster
names in ``spark.checkpoint.dir``.  Materialising as Parquet (rather than
``localCheckpoint``) cuts lineage, survives executor loss and lets later reads
prune columns and push filters into the scan.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: A task keeps this many partition folders open at once; only a write into more of them sorts its rows first.
OPEN_FOLDERS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster an unset folder is an error: a machine-local folder would be
    lost with its executor.  A single-machine session (``local`` master) that
    names none gets a fresh private folder, so laptop runs need no setup.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder to write tables to"
        )
    return root.rstrip("/")


class Workspace:
    """A run folder under the checkpoint root holding the tables one job writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._new = False  # whether the folder is new, so all it holds was written here
        self._written: set[str] = set()

    @classmethod
    def create(cls, spark: SparkSession, job: str) -> Workspace:
        made = cls(spark, f"{checkpoint_root(spark)}/reelstats/{job}-{uuid.uuid4().hex[:12]}")
        made._new = True
        return made

    def child(self, name: str) -> Workspace:
        return Workspace(self.spark, self.path(name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] | str | None = None,
    ) -> DataFrame:
        """Write ``df`` as Parquet and return the table read back from storage."""
        path = self.path(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
        with session_conf(self.spark, OPEN_FOLDERS):
            writer.parquet(path)
        self._written.add(name)
        return self.read(name)

    def drop(self, name: str) -> None:
        """Free the disk of a table that this object wrote to its own new folder; nothing may read it any more."""
        if not self._new or name not in self._written:
            raise ValueError(f"{name} was not written by this run")
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written.remove(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def size_bytes(self, name: str) -> int:
        """Bytes on storage of a written table (a file-system metadata call, no job)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return int(fs.getContentSummary(path).getLength())


@contextmanager
def session_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the jobs run inside the block, then restore them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
