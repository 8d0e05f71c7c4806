"""Which single genres a user rates higher or lower than a fitted model predicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import trim_unicode

NO_GENRES = ("", "(no genres listed)")


def single_genres(genres: Column) -> Column:
    """The distinct genres of a '|'-separated list, trimmed and in lower case; null and empty lists have none."""
    names = F.transform(F.split(genres, r"\|"), lambda g: F.lower(trim_unicode(g)))
    return F.array_except(names, F.array(*[F.lit(g) for g in NO_GENRES]))


def user_genre_tastes(predicted: DataFrame) -> DataFrame:
    """user_id, genre, n, taste: per user and genre the number of ratings and their mean error.

    ``predicted`` has user_id, genres, rating and prediction.  A rating counts
    in full for each of its film's genres; one without a genre counts nowhere.
    """
    errors = predicted.select(
        "user_id", F.explode(single_genres(F.col("genres"))).alias("genre"), (F.col("rating") - F.col("prediction")).alias("error")
    )
    return errors.groupBy("user_id", "genre").agg(F.count("*").alias("n"), F.avg("error").alias("taste"))
