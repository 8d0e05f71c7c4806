"""Weekly rating counts and means kept current while ratings stream in.

Ratings arrive in load order, copies of a rating id possibly much later.  A
streaming ``dropDuplicates`` on rating_id keeps every seen id in the state
store (partitioned by id across executors; kept in RocksDB on local disk
with changelog checkpoints), so a copy counts once however late it comes.
The weekly aggregate has no watermark: a late rating updates its own week,
and nothing is dropped.
Each micro-batch rewrites the small weekly table from the aggregate's state;
the checkpoint lets a restarted stream resume without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.time import nearest_sunday
from reelstats.operators.ratings import usable
from reelstats.session import session_conf

PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# The id-dedupe state grows with distinct rating ids: keep it in RocksDB on
# local disk with incremental (changelog) checkpoints instead of executor heap.
ROCKSDB_STATE = {
    PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _state_conf(spark: SparkSession) -> dict[str, str]:
    """RocksDB state unless the session already names a provider of its own."""
    current = spark.conf.get(PROVIDER_KEY, None) or ""
    return ROCKSDB_STATE if not current or "HDFSBacked" in current else {}

RATINGS_SCHEMA = "rating_id long, user_id long, movie_id long, rating double, rated_at long, loaded_at timestamp"


def weekly_counts(ratings: DataFrame) -> DataFrame:
    """Streaming (or batch) weekly count and mean of usable, deduplicated ratings."""
    clean = ratings.where(usable(F.col("rating"))).select("rating_id", "rating", "rated_at").dropDuplicates(["rating_id"])
    return clean.groupBy(nearest_sunday(F.col("rated_at")).alias("review_date")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")
    )


def run_weekly_counts(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> None:
    """Process every rating file now in ``source_dir`` not yet counted, then stop."""
    stream = spark.readStream.schema(RATINGS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    with session_conf(spark, _state_conf(spark)):
        query = (
            weekly_counts(stream)
            .writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def weekly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select("review_date", "n", "mean_rating")
