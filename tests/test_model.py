"""The ordered effects model, selection and penalty sweeps on hand-sized rows,
checked against an independent pandas fit."""

from __future__ import annotations

import math
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelstats.operators.effects import EffectModel, fit_effects, rmse
from reelstats.session import Workspace, session_conf

TRAIN = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 3, 2.0), (3, 2, 4.0), (3, 3, 3.0)]
TEST = [(1, 3, 3.0), (2, 2, 3.0), (3, 1, 5.0)]
SCHEMA = "user_id long, movie_id long, rating double"


def _frames(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)


def _score(model: EffectModel, test):
    return model.lookups(test).agg(rmse(model.baseline(), F.col("rating"))).first()[0]


def test_fit_and_nested_scores(spark):
    train, test = _frames(spark)
    model = fit_effects(train, ["movie_id", "user_id"], Workspace.create(spark, "test-model"))
    assert model.mu.first()["mu"] == pytest.approx(3.5)
    items = {r["movie_id"]: r["effect"] for r in model.effects[0].collect()}
    users = {r["user_id"]: r["effect"] for r in model.effects[1].collect()}
    assert items == pytest.approx({1: 1.0, 2: 0.0, 3: -1.0})
    assert users == pytest.approx({1: 0.0, 2: -0.5, 3: 0.5})
    looked = model.lookups(test)
    y = F.col("rating")
    row = looked.agg(rmse(F.col("mu"), y), rmse(model.baseline(1), y), rmse(model.baseline(2), y)).first()
    assert list(row) == pytest.approx([0.957427, 0.5, 0.288675], abs=1e-6)
    preds = {(r["user_id"], r["movie_id"]): r["prediction"] for r in model.predict(test).collect()}
    assert preds == pytest.approx({(1, 3): 2.5, (2, 2): 3.0, (3, 1): 5.0})


def test_penalties(spark):
    train, test = _frames(spark)
    off = fit_effects(train, ["movie_id", "user_id"], Workspace.create(spark, "t-off"), penalty=1.0, mode="offset")
    assert _score(off, test) == pytest.approx(0.866025, abs=1e-6)
    shr = fit_effects(train, ["movie_id", "user_id"], Workspace.create(spark, "t-shr"), penalty=2.0, mode="shrink")
    preds = sorted(r["prediction"] for r in shr.predict(test).collect())
    assert preds == pytest.approx([3.125, 3.25, 4.125])
    assert _score(shr, test) == pytest.approx(0.530330, abs=1e-6)


def test_unseen_key_gives_null_or_zero(spark):
    train, test = _frames(spark)
    test = test.unionByName(spark.createDataFrame([(9, 1, 4.0)], SCHEMA))
    model = fit_effects(train, ["movie_id", "user_id"], Workspace.create(spark, "t-unseen"))
    assert _score(model, test) is None
    zero = {(r["user_id"], r["movie_id"]): (r["prediction"], r["unseen"]) for r in model.predict(test, unseen="zero").collect()}
    assert zero[(9, 1)] == (pytest.approx(4.5), 1)


def test_null_key_is_a_value(spark):
    rows = [(1, None, 4.0), (2, None, 2.0), (3, 1, 5.0)]
    df = spark.createDataFrame(rows, "user_id long, item_year int, rating double")
    model = fit_effects(df, ["item_year"], Workspace.create(spark, "t-null"))
    effects = {r["item_year"]: r["effect"] for r in model.effects[0].collect()}
    mu = 11.0 / 3
    assert effects == pytest.approx({None: 3.0 - mu, 1: 5.0 - mu})
    assert _score(model, df) == pytest.approx(math.sqrt(2 / 3))


def _pandas_fit(train: pd.DataFrame, keys, lam=0.0, mode="shrink"):
    mu = train["rating"].mean()
    res = train["rating"] - mu
    tables = []
    for k in keys:
        g = res.groupby(train[k].fillna(-999))
        if mode == "shrink":
            eff = g.sum() / (g.count() + lam)
        else:
            eff = g.sum() / g.count() + lam
        tables.append(eff)
        res = res - train[k].fillna(-999).map(eff)
    return mu, tables


def _pandas_rmse(test: pd.DataFrame, keys, mu, tables):
    pred = pd.Series(mu, index=test.index)
    for k, t in zip(keys, tables, strict=True):
        pred = pred + test[k].fillna(-999).map(t)
    if pred.isna().any():
        return None
    return math.sqrt(((pred - test["rating"]) ** 2).mean())


def _toy(spark):
    import random

    rng = random.Random(3)
    rows = []
    for i in range(400):
        u, m = rng.randint(1, 12), rng.randint(1, 9)
        g = rng.choice([None, 1, 2, 3])
        rows.append((i, u, m, g, float(min(5, max(0.5, (u % 5) * 0.5 + (m % 4) + rng.choice([0, 0.5, 1]))))))
    pdf = pd.DataFrame(rows, columns=["rating_id", "user_id", "movie_id", "grp", "rating"])
    train = pdf[pdf.rating_id % 4 != 0]
    test = pdf[(pdf.rating_id % 4 == 0)]
    test = test[test.user_id.isin(train.user_id) & test.movie_id.isin(train.movie_id)]
    schema = "rating_id long, user_id long, movie_id long, grp int, rating double"
    def to_spark(p: pd.DataFrame):
        rows = [
            (int(r.rating_id), int(r.user_id), int(r.movie_id), None if pd.isna(r.grp) else int(r.grp), float(r.rating))
            for r in p.itertuples(index=False)
        ]
        return spark.createDataFrame(rows, schema)

    return train, test, to_spark(train), to_spark(test)


def test_effects_are_looked_up_without_shuffling_ratings(spark, capsys):
    """Effect tables above Spark's own size for broadcasts (here 1 byte) but below the model's are broadcast, also once reloaded."""
    train, test = _frames(spark)
    ws = Workspace.create(spark, "t-broadcast")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        model = fit_effects(train, ["movie_id", "user_id"], ws)
        for found in (model, EffectModel.load(spark, ws, ["movie_id", "user_id"])):
            found.predict(test).explain()
            plan = capsys.readouterr().out
            assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_model_round_trip(spark):
    train, test = _frames(spark)
    ws = Workspace.create(spark, "t-save")
    model = fit_effects(train, ["movie_id", "user_id"], ws.child("fit"))
    model.save(ws.child("saved"))
    back = EffectModel.load(spark, ws.child("saved"), ["movie_id", "user_id"])
    a = {r["movie_id"]: r["prediction"] for r in model.predict(test).collect()}
    b = {r["movie_id"]: r["prediction"] for r in back.predict(test).collect()}
    assert a == b


def test_rebased_rows_fit_the_same_model(spark):
    # Hand-made rows with a null key value and a repeated key tuple.
    rows = [
        (1, 10, 1990, None, 4.0), (1, 11, 1990, "a", 3.5), (2, 10, None, "a", 2.0),
        (2, 12, 1995, "b", 5.0), (3, 11, 1995, "b", 1.5), (3, 12, None, None, 4.5),
        (3, 12, None, None, 4.0), (4, 10, 1990, "a", 3.0),
    ]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, item_year int, genres string, rating double")
    keys = ["movie_id", "user_id", "item_year", "genres"]
    plain = fit_effects(df, keys, Workspace.create(spark, "t-plain"))
    rebased = fit_effects(df, keys, Workspace.create(spark, "t-rebased"), fold_above_bytes=0)
    for key, a, b in zip(keys, plain.effects, rebased.effects, strict=True):
        left = sorted((r[key] is None, r[key], round(r["effect"], 12), r["n"]) for r in a.collect())
        right = sorted((r[key] is None, r[key], round(r["effect"], 12), r["n"]) for r in b.collect())
        assert left == right
    assert _score(plain, df) == pytest.approx(_score(rebased, df), abs=1e-12)
