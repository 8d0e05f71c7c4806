"""How many of the films in users' recommendation lists they did rate later on, and how highly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.util import scalar


def open_targets(known: DataFrame, held_out: DataFrame) -> DataFrame:
    """user_id, movie_id, n, total: held-out ratings of films that someone else's known ratings cover, but not this user's."""
    given = held_out.groupBy("user_id", "movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    return given.join(known.select("movie_id").distinct(), "movie_id", "left_semi").join(
        known.select("user_id", "movie_id").distinct(), ["user_id", "movie_id"], "left_anti"
    )


def list_quality(lists: Mapping[str, DataFrame], targets: DataFrame) -> DataFrame:
    """One row per method: users, targets, hits, mean_hit_rating, films.

    ``lists`` holds each method's (user_id, movie_id) rows for the users of
    ``targets``.  A hit is a listed film that is among its user's targets;
    films counts the distinct films listed.  A method without any list has a
    row of zeros.
    """
    sizes = targets.agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("targets"))
    rows = None
    for method, films in lists.items():
        # per film first: the number of distinct films then needs no second shuffle of the lists
        found = films.join(targets, ["user_id", "movie_id"], "left").groupBy("movie_id").agg(
            F.count("n").alias("hits"), F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        row = found.agg(
            F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
            (F.sum("total") / F.sum("n")).alias("mean_hit_rating"),
            F.count("*").alias("films"),
        ).select(F.lit(method).alias("method"), scalar(sizes, "users"), scalar(sizes, "targets"), "hits", "mean_hit_rating", "films")
        rows = row if rows is None else rows.union(row)
    return rows
