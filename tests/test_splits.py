"""Stratified sampling and coverage splits: exact sizes, laws and independence
from partitioning."""

from __future__ import annotations

import hashlib
import math
import random

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelstats.operators import ratings
from reelstats.operators.sampling import stratified_sample
from reelstats.operators.splits import holdout_split, uncovered_values
from reelstats.session import Workspace


def _rows(n=3000, seed=5):
    rng = random.Random(seed)
    return [(i, rng.randint(1, 40), rng.randint(1, 25), rng.choice([0.5, 1.0, 2.0, 3.0, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0]), rng.choice([None, 1990, 2000]))
            for i in range(1, n + 1)]


SCHEMA = "rating_id long, user_id long, movie_id long, rating double, item_year int"


def _expected_sample(rows, p, seed):
    """Brute force: quartile cuts, right-closed strata, ceil(p*n) smallest hashes."""
    vals = sorted(r[3] for r in rows)

    def q(prob):
        pos = prob * (len(vals) - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, len(vals) - 1)
        return vals[lo] + (pos - lo) * (vals[hi] - vals[lo])

    cuts = sorted(set(q(x) for x in [0, 0.25, 0.5, 0.75, 1]))
    strata = {}
    for r in rows:
        s = max(1, sum(1 for c in cuts if c < r[3]))
        strata.setdefault(s, []).append(r[0])
    chosen = set()
    for ids in strata.values():
        k = -(-len(ids) * round(p * 10) // 10)
        ids.sort(key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))
        chosen.update(ids[:k])
    return chosen


def test_sample_matches_brute_force_and_partitioning(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    want = _expected_sample(rows, 0.1, 1)
    for parts in (1, 7):
        got = {r[0] for r in stratified_sample(df.repartition(parts), 0.1, 1).where("sampled").select("rating_id").collect()}
        assert got == want


def test_sample_refinement_gives_same_rows(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    coarse = {r[0] for r in stratified_sample(df, 0.1, 1).where("sampled").select("rating_id").collect()}
    fine = {r[0] for r in stratified_sample(df, 0.1, 1, rank_limit=1).where("sampled").select("rating_id").collect()}
    assert coarse == fine


def test_sample_per_group(spark):
    rows = _rows(800)
    df = spark.createDataFrame([(g,) + r for g in ("a", "b") for r in rows], "path string, " + SCHEMA)
    got = stratified_sample(df, 0.1, 1, group=["path"]).where("sampled")
    want = _expected_sample(rows, 0.1, 1)
    for g in ("a", "b"):
        assert {r[0] for r in got.where(F.col("path") == g).select("rating_id").collect()} == want


def test_holdout_laws(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    keys = ["movie_id", "user_id", "item_year"]
    split = holdout_split(df, 0.1, 1, keys, "dev", "validation").cache()
    assert split.count() == df.count()
    assert split.select("rating_id").distinct().count() == df.count()
    dev = split.where(F.col("split") == "dev")
    val = split.where(F.col("split") == "validation")
    for k in keys:
        assert val.join(dev, dev[k].eqNullSafe(val[k]), "left_anti").count() == 0
    sampled = stratified_sample(df, 0.1, 1).where("sampled").select("rating_id")
    assert val.join(sampled, "rating_id", "left_anti").count() == 0


def test_drop_uncovered(spark):
    rows = [(1, 1, 1, 4.0, None), (2, 1, 1, 4.0, None), (3, 2, 1, 4.0, None), (4, 99, 1, 4.0, None)]
    df = spark.createDataFrame(rows * 1, SCHEMA)
    out = holdout_split(df, 0.5, 1, ["user_id"], "train", "test", uncovered="drop")
    labels = {r["rating_id"]: r["split"] for r in out.collect()}
    sampled = {r[0] for r in stratified_sample(df, 0.5, 1).where("sampled").select("rating_id").collect()}
    kept_users = {r[1] for r in rows if r[0] not in sampled}
    for r in rows:
        if r[0] not in sampled:
            assert labels[r[0]] == "train"
        elif r[1] in kept_users:
            assert labels[r[0]] == "test"
        else:
            assert r[0] not in labels


def test_null_key_covers_null(spark):
    rows = [(i, 1, 1, 3.0, None) for i in range(1, 21)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = holdout_split(df, 0.1, 1, ["item_year"], "dev", "validation")
    assert out.where(F.col("split") == "validation").count() == 2


def test_shuffled_coverage_matches_broadcast(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    keys = ["movie_id", "user_id", "item_year"]
    fast = holdout_split(df, 0.1, 1, keys, "train", "test", uncovered="drop")
    slow = holdout_split(df, 0.1, 1, keys, "train", "test", uncovered="drop", broadcast_limit=0)
    assert sorted(fast.select("rating_id", "split").collect()) == sorted(slow.select("rating_id", "split").collect())


def test_keys_aggregated_together_have_the_same_uncovered_values(spark):
    sampled = stratified_sample(spark.createDataFrame(_rows(), SCHEMA), 0.3, 1)
    keys = ["movie_id", "user_id", "item_year", "rating_id"]
    alone = uncovered_values(sampled, keys).collect()
    together = uncovered_values(sampled, keys, together=[["movie_id", "item_year", "other"], ["user_id", "rating_id"]]).collect()
    assert alone and sorted(alone, key=str) == sorted(together, key=str)


def test_splits_are_written_side_by_side(spark, monkeypatch):
    """With several folders open at once a task needn't sort its rows by folder; the session's own setting comes back."""
    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(int(spark.conf.get(name))), write(self, path)))
    before = spark.conf.get(name)
    rows = spark.range(100).selectExpr("id", "IF(id % 3 = 0, 'a', 'b') AS split")
    back = Workspace.create(spark, "test").write(rows, "splits", partition_by="split")
    assert seen[0] >= 4 and spark.conf.get(name) == before
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_copies_are_looked_for_among_few_rows_at_a_time(spark, monkeypatch):
    """Made-up history: 2,000 ratings, every fourth delivered twice."""
    monkeypatch.setattr(ratings, "ROWS_PER_TASK", 100)
    history = spark.range(2000).selectExpr("id AS rating_id", "id % 7 AS user_id", "id % 5 AS movie_id", "3.5D AS rating", "id AS rated_at")
    found = ratings.usable_ratings(history.union(history.where("rating_id % 4 = 0")))
    sizes = found.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count"), F.count("*")).first()
    assert sizes[0] == found.select("rating_id").distinct().count() == 2000 and sizes[1] < 200 and sizes[2] == 25
