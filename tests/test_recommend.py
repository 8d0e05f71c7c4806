"""Recommendations, similar films, yearly scores and taste vectors on small made-up ratings."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from given_tables import data_dir
from pyspark.sql import functions as F

from reelstats.operators import genre_taste, list_quality, recommend, taste
from reelstats.operators.backtest import yearly_backtest
from reelstats.plans import model_jobs
from reelstats.plans.prepare import prepared
from reelstats.session import Workspace

RATINGS = "rating_id long, user_id long, movie_id long, rating double, rated_at long"


def made_ratings(spark, users=60, films=40, seed=3):
    """User 0 rated every film, film 0 has every user; some rate a film twice."""
    rng = np.random.default_rng(seed)
    pairs = [(u, m) for u in range(users) for m in range(films) if u == 0 or m == 0 or rng.random() < 0.3]
    pairs += pairs[::9]
    rows = [(i, u, m, float(rng.integers(1, 11)) / 2, int(rng.integers(0, 9)) * 86400 * 200) for i, (u, m) in enumerate(pairs)]
    return spark.createDataFrame(rows, RATINGS), rows


def test_list_changes_name_only_films_that_moved(spark):
    lists = "user_id long, rank int, movie_id long"
    old = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (2, 1, 10)], lists)
    new = spark.createDataFrame([(1, 1, 10), (1, 2, 12), (3, 1, 11)], lists)
    titles = spark.createDataFrame([(10, "Ten"), (11, "Eleven")], "movie_id long, name string")
    found = {tuple(r) for r in recommend.list_changes(old, new, titles).collect()}
    assert found == {(1, 11, "Eleven", 2, None), (1, 12, None, None, 2), (2, 10, "Ten", 1, None), (3, 11, "Eleven", None, 1)}


def test_later_ratings_change_no_earlier_year(spark):
    ratings, rows = made_ratings(spark)
    last = max(r[4] for r in rows)
    changed = ratings.withColumn("rating", F.when(F.col("rated_at") == last, 0.5).otherwise(F.col("rating")))
    before, after = ({r["year"]: r for r in yearly_backtest(x, Workspace.create(spark, "test")).collect()} for x in (ratings, changed))
    newest = max(before)
    assert len(before) > 2 and before.keys() == after.keys() and before[newest] != after[newest]
    assert all(before[y] == after[y] for y in before if y != newest)


def test_taste_vectors_reload_and_predict_no_worse_than_the_effects(spark):
    folder, workspace = data_dir("sf0.01"), Workspace.create(spark, "test")
    prep = prepared(spark, folder)
    taste.fit_taste(prep.dev(), workspace)
    predicted = taste.TasteModel.load(spark.newSession(), workspace).predict(prep.validation())
    error = predicted.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)), F.count_if(F.col("prediction").isNull())).first()
    effects = {r["model"]: r["rmse"] for r in model_jobs.nested_model_scores(spark, folder).collect()}
    assert error[0] <= 1.02 * effects["movie_user"] and error[1] == 0


def test_taste_vectors_find_structure_that_effects_miss(spark):
    """Half of the made-up users like even films, the others odd ones."""
    rows = [(i, i // 30, i % 30, 4.5 if (i // 30 + i % 30) % 2 else 1.5, 0) for i in range(1800) if i % 7]
    table = spark.createDataFrame(rows, RATINGS)
    train, test = table.where("(user_id + 2 * movie_id) % 5 > 0"), table.where("(user_id + 2 * movie_id) % 5 = 0")
    found = taste.fit_taste(train, Workspace.create(spark, "test"), penalty=0.05).predict(test)
    assert found.agg(F.max(F.abs(F.col("prediction") - F.col("rating")))).first()[0] < 0.7


def test_a_rating_counts_once_for_each_genre_of_its_film(spark):
    rows = [
        (1, "Drama| drama |Comedy", 4.0, 3.0), (1, "\u00a0COMEDY", 2.0, 3.0), (1, "||", 5.0, 1.0),
        (2, None, 5.0, 1.0), (2, "(no genres listed)", 5.0, 1.0), (3, "", 5.0, 1.0),
    ]
    found = genre_taste.user_genre_tastes(spark.createDataFrame(rows, "user_id long, genres string, rating double, prediction double"))
    assert sorted(map(tuple, found.collect())) == [(1, "comedy", 2, 0.0), (1, "drama", 1, 1.0)]


def test_list_quality_counts_hits_among_open_targets(spark):
    pair, rated = "user_id long, movie_id long", "user_id long, movie_id long, rating double"
    known = spark.createDataFrame([(1, 10, 3.0), (2, 11, 3.0), (2, 12, 3.0)], rated)
    # film 10 is known to user 1, film 99 to nobody; film 11 is rated twice
    held = spark.createDataFrame([(1, 10, 5.0), (1, 99, 5.0), (1, 11, 4.0), (1, 11, 1.0), (2, 10, 2.0)], rated)
    targets = list_quality.open_targets(known, held)
    lists = {"good": spark.createDataFrame([(1, 11), (1, 12), (2, 10)], pair), "none": spark.createDataFrame([], pair)}
    found = {r["method"]: tuple(r)[1:] for r in list_quality.list_quality(lists, targets).collect()}
    assert found == {"good": (2, 2, 2, 7 / 3, 3), "none": (2, 2, 0, None, 0)}
