"""Joins whose rows lie mostly under one key, on made-up rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelstats.operators.features import enrich, with_frequency
from reelstats.plans import prepare
from reelstats.session import Workspace, session_conf


def test_a_frequent_film_is_joined_by_many_tasks(spark):
    """Half of the rows are of film 0; without broadcasts and runtime splitting no task may get much more than its share."""
    film = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 500).cast("long")
    ratings = spark.range(40_000).select(F.col("id").alias("rating_id"), film.alias("movie_id"))
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    with session_conf(spark, plain):
        joined = with_frequency(ratings, "movie_id", "item_freq")
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 40_000 and max(tasks) < 2 * 40_000 / len(tasks) and len(tasks) == 8
    wrong = joined.withColumn("n", F.count("*").over(Window.partitionBy("movie_id"))).where("NOT (n <=> item_freq)")
    assert wrong.isEmpty()


def test_null_and_grouped_keys_keep_their_rows(spark):
    rows = [(g, i, None if i % 10 == 0 else i % 3) for g in "ab" for i in range(60)]
    ratings = spark.createDataFrame(rows, "path string, rating_id long, movie_id long")
    found = with_frequency(ratings, "movie_id", "n", ["path"]).collect()
    assert len(found) == len(rows) == len({(r["path"], r["rating_id"]) for r in found})
    count = {(g, m): sum(r[0] == g and r[2] == m for r in rows) for g in "ab" for m in range(3)}
    assert all(r["n"] == count.get((r["path"], r["movie_id"])) for r in found)
    assert with_frequency(ratings.limit(0), "movie_id", "n").isEmpty()


def test_ratings_are_joined_to_users_without_titles(spark, capsys):
    """A shuffle by user must not carry the films' texts along."""
    ratings = spark.range(10).selectExpr("id AS rating_id", "id % 3 AS user_id", "id % 2 AS movie_id", "3.0D AS rating", "id AS rated_at")
    films = spark.range(2).selectExpr("id AS movie_id", "'A (1990)' AS title", "'Drama' AS genres")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        enrich(ratings, films).explain(mode="formatted")
    nodes = [n for n in capsys.readouterr().out.split("\n\n") if "Exchange" in n and "hashpartitioning(user_id" in n]
    assert nodes and not any("title" in n for n in nodes)


def test_ratings_are_not_shuffled_for_small_tables(spark, capsys):
    """Counts per user and film are broadcast, whatever size Spark expects them to have."""
    ratings = spark.range(500).selectExpr(
        "id AS rating_id", "IF(id % 7 = 0, NULL, id % 30) AS user_id", "id % 20 AS movie_id", "3.0D AS rating", "id AS rated_at"
    )
    films = spark.range(15).selectExpr("id AS movie_id", "'A (1990)' AS title", "'Drama' AS genres")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        found = enrich(ratings, films, workspace=Workspace.create(spark, "test"))
        found.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        key = lambda row: row["rating_id"]
        assert sorted(found.collect(), key=key) == sorted(enrich(ratings, films).collect(), key=key)


def test_features_are_joined_in_shares_of_bounded_size(spark, scratch, monkeypatch):
    """With more ratings there must be more tasks, not larger ones."""
    monkeypatch.setattr(prepare, "ROWS_PER_TASK", 100)
    ratings = spark.range(4000).selectExpr("id AS rating_id", "id % 300 AS user_id", "id % 50 AS movie_id", "3.0D AS rating", "id AS rated_at")
    ratings.withColumn("loaded_at", F.col("rated_at")).write.parquet(f"{scratch}/ratings.parquet")
    spark.range(50).selectExpr("id AS movie_id", "'A (1990)' AS title", "'Drama' AS genres").write.parquet(f"{scratch}/movies.parquet")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        features = prepare.prepared(spark, scratch).features()
    shares = [r["count"] for r in features.groupBy(F.input_file_name()).count().collect()]
    assert sum(shares) == 4000 and max(shares) < 400
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
