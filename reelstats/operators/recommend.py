"""The films that a fitted effects model predicts each user would rate highest.

A user's own effects raise or lower all films alike, so films are ranked once
for everybody.  A user's best open films are then the first ranks that are not
among the films they rated; no film is scored for a user it isn't near the top
for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.effects import EffectModel
from reelstats.operators.util import null_safe_join, rank_over_ranges, scalar
from reelstats.session import Workspace

USER_KEYS = ("user_id", "user_freq")
#: Predictions are compared after rounding to so many decimals.
DECIMALS = 6
_TIE = 2 * 10.0**-DECIMALS


def _with_terms(df: DataFrame, model: EffectModel, of_user: bool) -> DataFrame:
    """Attach the effects (``__e<i>``) of the user's keys, or of the film's; a value without one counts as 0."""
    for i, (key, table) in enumerate(zip(model.keys, model.effects, strict=True)):
        if (key in USER_KEYS) == of_user:
            df = null_safe_join(df, table.select(key, F.col("effect").alias(f"__e{i}")), (), [key])
            df = df.withColumn(f"__e{i}", F.coalesce(f"__e{i}", F.lit(0.0)))
    return df


def rank_films(films: DataFrame, model: EffectModel, workspace: Workspace) -> DataFrame:
    """``films`` with their effects, ``place`` (1 for the highest predicted) and ``reach``.

    ``reach`` is the last place whose film may come out equal once a user's
    effects are added and predictions are rounded.
    """
    scored = _with_terms(films, model, of_user=False)
    terms = [F.col(f"__e{i}") for i, key in enumerate(model.keys) if key not in USER_KEYS]
    scored = scored.withColumn("__score", sum(terms, F.lit(0.0)))
    placed = rank_over_ranges(scored, [F.desc("__score"), F.asc("movie_id")], workspace, "place")
    placed = workspace.write(placed.withColumn("__band", F.floor(F.col("__score") / _TIE)), "placed")
    last = placed.groupBy("__band").agg(F.max("place").alias("__last"))
    below = last.select((F.col("__band") + 1).alias("__band"), F.col("__last").alias("__next"))
    placed = placed.join(last, "__band").join(below, "__band", "left").withColumn("reach", F.coalesce("__next", "__last"))
    return workspace.write(placed.drop("__band", "__last", "__next", "__score"), "films")


def rated_places(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """user_id, user_freq, rated: the places in ``films`` of the films each user rated."""
    return ratings.join(films.select("movie_id", "place"), "movie_id").groupBy("user_id").agg(
        F.first("user_freq").alias("user_freq"), F.sort_array(F.collect_set("place")).alias("rated")  # no more than there are films
    )


def open_places(users: DataFrame, films: DataFrame, most: int) -> DataFrame:
    """``users`` with a row for each ``place`` not in ``rated``, up to the reach of the ``most``-th such place."""
    # a rated place comes before the last wanted one if fewer than ``most`` open places are before it
    passed = F.expr(f"size(filter(rated, (place, i) -> place - 1 - i < {int(most)}))")
    count = films.agg(F.count("*").alias("films"))
    wanted = users.withColumn("place", F.least(passed + F.lit(most), scalar(count, "films")))
    wanted = wanted.join(films.select("place", "reach"), "place")
    places = F.array_except(F.sequence(F.lit(1).cast("long"), "reach"), "rated")
    return wanted.withColumn("place", F.explode(places)).drop("reach", "rated")


def recommend(
    features: DataFrame,
    model: EffectModel,
    workspace: Workspace,
    most: int = 10,
    last_year: DataFrame | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """user_id, rank, movie_id, title, prediction: each user's ``most`` best films among those they never rated.

    ``features`` are the known ratings with their features; films rated by
    anyone are candidates, seen as of ``last_year`` (one row with ``year``; by
    default the last review year of ``features``).  With ``users`` only these
    get a list.  Order: prediction rounded to ``DECIMALS``, then movie_id.
    """
    about = ["title", "genres", "item_year", "item_freq"]
    films = features.groupBy("movie_id").agg(*[F.first(c).alias(c) for c in about])
    if last_year is None:
        last_year = features.agg(F.max("review_year").alias("year"))
    films = films.withColumn("item_age", scalar(last_year, "year") - F.col("item_year"))
    films = rank_films(films, model, workspace)

    ratings = features if users is None else features.join(users, "user_id", "left_semi")
    opened = open_places(_with_terms(rated_places(ratings, films), model, of_user=True), films, most)
    found = opened.join(films.drop("reach"), "place").withColumn("mu", scalar(model.mu, "mu"))
    found = found.withColumn("prediction", model.baseline())
    order = Window.partitionBy("user_id").orderBy(F.round("prediction", DECIMALS).desc(), "movie_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return found.select("user_id", "rank", "movie_id", "title", "prediction")


def most_rated(features: DataFrame, users: DataFrame, workspace: Workspace, most: int = 10) -> DataFrame:
    """user_id, movie_id: for each of ``users`` the ``most`` most rated films among those they never rated."""
    counts = features.groupBy("movie_id").agg(F.count("*").alias("n"))
    films = rank_over_ranges(counts, [F.desc("n"), F.asc("movie_id")], workspace, "place")
    films = workspace.write(films.withColumn("reach", F.col("place")), "most-rated")
    opened = open_places(rated_places(features.join(users, "user_id", "left_semi"), films), films, most)
    return opened.join(films, "place").select("user_id", "movie_id")


def list_changes(old: DataFrame, new: DataFrame, titles: DataFrame) -> DataFrame:
    """user_id, movie_id, title, old_rank, new_rank: films whose rank in a user's list differs between two states.

    A rank is null where the film isn't in that list.  ``titles`` has movie_id and name; a film without one has no title.
    """
    ranks = [lists.select("user_id", "movie_id", F.col("rank").alias(name)) for lists, name in ((old, "old_rank"), (new, "new_rank"))]
    changed = ranks[0].join(ranks[1], ["user_id", "movie_id"], "full").where(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
    named = changed.join(titles.select("movie_id", F.col("name").alias("title")), "movie_id", "left")
    return named.select("user_id", "movie_id", "title", "old_rank", "new_rank")
