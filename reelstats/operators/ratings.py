"""Rating history cleanup: drop re-delivered copies and flag unusable ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0

#: Ratings among which one task looks for copies, about.
ROWS_PER_TASK = 250_000

RATING_COLUMNS = ["rating_id", "user_id", "movie_id", "rating", "rated_at"]


def usable(rating: Column) -> Column:
    """A rating is usable when present and on the 0.5 to 5.0 scale."""
    return F.coalesce(rating.between(MIN_RATING, MAX_RATING), F.lit(False))


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One row per rating_id with a ``usable`` flag.

    Rows sharing a rating_id are exact copies delivered again, so any copy may
    stand for the group; the earliest load is kept for a stable choice.  This
    is one hash shuffle on rating_id, evenly spread whatever the skew of users
    or films, with a map-side partial aggregation.
    """
    others = [c for c in ratings.columns if c != "rating_id"]
    order = (["loaded_at"] if "loaded_at" in others else []) + [c for c in others if c != "loaded_at"]
    first = F.min(F.struct(*[F.col(c) for c in order]))
    out = ratings.groupBy("rating_id").agg(first.alias("r")).select("rating_id", *[F.col(f"r.{c}").alias(c) for c in others])
    return out.withColumn("usable", usable(F.col("rating")))


def usable_ratings(ratings: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Each rating_id once, rating non-null and from 0.5 to 5.0 (the five rating columns).

    ``ratings`` is counted first, so pass a stored table.  A task gets about
    ``rows_per_task`` of them, ``ROWS_PER_TASK`` if not given.
    """
    filtered = ratings.select(*RATING_COLUMNS).where(F.col("rating").between(MIN_RATING, MAX_RATING))
    # Copies are equal in every column, so keeping any row per rating_id is
    # exact; the shuffle is on rating_id, which no skewed user or film affects.
    # It comes first, as few rows are copies: a task that looked for them while
    # reading would hold nearly all rows of its files.
    tasks = max(-(-ratings.count() // (rows_per_task or ROWS_PER_TASK)), 1)
    return filtered.repartition(tasks, "rating_id").dropDuplicates(["rating_id"])
