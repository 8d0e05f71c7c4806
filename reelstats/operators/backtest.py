"""How the film and user effects would have predicted each year from the years before it.

All years are fitted in the same jobs.  Counts and sums per film and year are
added up for every later year, which gives each film's mean as of that year.
A user's effect as of a year needs the films' means as of the same year, so a
past rating is looked at once for each later year in which its user was active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.effects import rmse
from reelstats.operators.util import scalar
from reelstats.session import Workspace


def _as_of(sums: DataFrame, years: DataFrame, *key: str) -> DataFrame:
    """Add up ``n`` and ``total`` of all earlier years for each of ``years``."""
    spread = sums.withColumn("as_of", F.explode(scalar(years, "years"))).where(F.col("as_of") > F.col("year")).drop("year")
    return spread.groupBy(*key, "as_of").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).withColumnRenamed("as_of", "year")


def yearly_backtest(ratings: DataFrame, workspace: Workspace) -> DataFrame:
    """year, history_rows, rows, unseen_users, unseen_movies, mean_rmse, rmse for each year but the first.

    ``ratings`` are usable ones; a rating's year is the UTC year of ``rated_at``.
    An effect that the history lacks counts as 0.
    """
    year = F.year(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("rated_at") / 86400).cast("int")))
    rows = workspace.write(ratings.select("user_id", "movie_id", "rating", year.alias("year")), "rows")
    film_years = rows.groupBy("movie_id", "year").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    film_years = workspace.write(film_years, "film-years")
    all_years = film_years.groupBy("year").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    years = workspace.write(all_years.agg(F.collect_set("year").alias("years")), "years")  # as many as the calendar has
    means = _as_of(all_years, years).select("year", F.col("n").alias("history_rows"), (F.col("total") / F.col("n")).alias("mu"))
    films = _as_of(film_years, years, "movie_id").select("movie_id", "year", (F.col("total") / F.col("n")).alias("film_mean"))
    films = workspace.write(films, "film-means")

    # mu cancels: a residual after mean and film effect is the rating less the film's mean
    active = rows.groupBy("user_id").agg(F.collect_set("year").alias("active"))
    past = rows.groupBy("user_id", "movie_id", "year").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    past = past.join(active, "user_id").withColumn("year", F.explode(F.filter("active", lambda y: y > F.col("year"))))
    left = past.join(films, ["movie_id", "year"]).groupBy("user_id", "year").agg(
        (F.sum(F.col("total") - F.col("n") * F.col("film_mean")) / F.sum("n")).alias("user_effect")
    )
    users = workspace.write(left, "user-effects")

    seen = rows.join(means, "year").join(films, ["movie_id", "year"], "left").join(users, ["user_id", "year"], "left")
    prediction = F.coalesce("film_mean", "mu") + F.coalesce("user_effect", F.lit(0.0))
    return seen.groupBy("year", "history_rows").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("user_effect").isNull()).alias("unseen_users"),
        F.count_if(F.col("film_mean").isNull()).alias("unseen_movies"),
        rmse(F.col("mu"), F.col("rating")).alias("mean_rmse"),
        rmse(prediction, F.col("rating")).alias("rmse"),
    )
