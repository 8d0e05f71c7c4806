"""Prepared data shared by the modelling and profiling jobs.

The feature table, the 90/10 development/validation split and the 80/20
train/test split of the development rows are each written once to the
workspace, partitioned by split, and later jobs read them back.  Within one
process the prepared tables of an input folder are reused as long as the
input files are unchanged (same size and modification time), the way a team
keeps a snapshot of prepared splits for its reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.features import KEYS_TOGETHER, MODEL_KEYS, enrich
from reelstats.operators.ratings import ROWS_PER_TASK, usable_ratings
from reelstats.operators.splits import holdout_split
from reelstats.session import Workspace, checkpoint_root, session_conf
from reelstats.sources.tables import read_movies, read_ratings, table_path

HOLDOUT_FRACTION = 0.1
HOLDOUT_SEED = 1
TEST_FRACTION = 0.2
TEST_SEED = 2022

SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
READ_TASKS = "spark.sql.files.minPartitionNum"
MERGED_SHARES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

DEV, VALIDATION, TRAIN, TEST = "dev", "validation", "train", "test"


def _fingerprint(spark: SparkSession, base_dir: str, names: tuple[str, ...]) -> tuple:
    """Path, length and modification time of every file of the tables, on whatever storage they lie."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    parts = []
    for name in names:
        path = hadoop.Path(table_path(base_dir, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            f = files.next()
            parts.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(parts))


@dataclass
class Prepared:
    spark: SparkSession
    base_dir: str
    ws: Workspace
    _tables: dict[str, DataFrame] = field(default_factory=dict)

    def usable(self) -> DataFrame:
        return usable_ratings(read_ratings(self.spark, self.base_dir), ROWS_PER_TASK)

    def features(self) -> DataFrame:
        """Enriched usable ratings (the thirteen feature columns), written once."""
        if "features" not in self._tables:
            usable = self.ws.write(self.usable(), "usable")
            # A task may have to sort its share of the ratings to join them, so shares must not grow with the table.
            tasks = max(-(-usable.count() // ROWS_PER_TASK), int(self.spark.conf.get(SHUFFLE_TASKS)))
            with session_conf(self.spark, {SHUFFLE_TASKS: str(tasks), READ_TASKS: str(tasks), MERGED_SHARES: "16m"}):
                self._tables["features"] = self.ws.write(enrich(usable, read_movies(self.spark, self.base_dir), workspace=self.ws), "features")
        return self._tables["features"]

    def holdout(self) -> DataFrame:
        """Feature rows labelled ``dev`` or ``validation``, partitioned by split."""
        if "holdout" not in self._tables:
            labelled = holdout_split(
                self.features(), HOLDOUT_FRACTION, HOLDOUT_SEED, MODEL_KEYS, DEV, VALIDATION, uncovered="return", together=KEYS_TOGETHER
            )
            self._tables["holdout"] = self.ws.write(labelled, "holdout", partition_by="split")
        return self._tables["holdout"]

    def dev(self) -> DataFrame:
        return self.holdout().where(F.col("split") == DEV).drop("split")

    def validation(self) -> DataFrame:
        return self.holdout().where(F.col("split") == VALIDATION).drop("split")

    def train_test(self) -> DataFrame:
        """Development rows labelled ``train`` or ``test``; uncovered test rows dropped."""
        if "train_test" not in self._tables:
            labelled = holdout_split(
                self.dev(), TEST_FRACTION, TEST_SEED, MODEL_KEYS, TRAIN, TEST, uncovered="drop", together=KEYS_TOGETHER
            )
            self._tables["train_test"] = self.ws.write(labelled, "train_test", partition_by="split")
        return self._tables["train_test"]

    def train(self) -> DataFrame:
        return self.train_test().where(F.col("split") == TRAIN).drop("split")

    def test(self) -> DataFrame:
        return self.train_test().where(F.col("split") == TEST).drop("split")


_CACHE: dict[tuple, Prepared] = {}


def prepared(spark: SparkSession, base_dir: str) -> Prepared:
    """Prepared tables for the ratings and movies of ``base_dir``."""
    key = (checkpoint_root(spark), _fingerprint(spark, base_dir, ("ratings", "movies")))
    hit = _CACHE.get(key)
    if hit is None or hit.spark is not spark:
        hit = Prepared(spark, base_dir, Workspace.create(spark, "prepared"))
        _CACHE[key] = hit
    return hit
