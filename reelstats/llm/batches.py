"""How much text goes to a Python worker at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession | None = None) -> None:
    """Limit Arrow batches to a few megabytes, unless the session has a limit of its own.

    Spark's default limit is a number of rows, which for long texts may be any size.
    """
    spark = spark or SparkSession.active()
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(4 << 20))
