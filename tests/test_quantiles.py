"""Distributed exact quantiles against Spark's exact percentile aggregate."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelstats.operators import quantiles
from reelstats.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def _data(spark):
    rng = random.Random(11)
    rows = []
    for g in ("a", "b", "c"):
        for _ in range({"a": 3000, "b": 17, "c": 1}[g]):
            kind = rng.random()
            if kind < 0.3:
                v = 4.0
            elif kind < 0.35:
                v = None
            else:
                v = rng.uniform(-1e6, 1e6) if g == "a" else rng.choice([1.0, 2.5, -3.0])
            rows.append((g, v))
    return spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("limit", [1, 50, 200_000])
@pytest.mark.parametrize("few", [0, 50_000])
@pytest.mark.parametrize("case_ranges", [0, 128])
def test_matches_percentile(spark, monkeypatch, limit, few, case_ranges):
    monkeypatch.setattr(quantiles, "CASE_RANGES", case_ranges)
    df = _data(spark)
    q = exact_quantiles(df, "v", PROBS, ["g"], rank_limit=limit, few_distinct=few)
    got = {(r["g"], r["p"]): r["value"] for r in q.collect()}
    want = df.groupBy("g").agg(F.percentile("v", PROBS).alias("q")).collect()
    for r in want:
        for p, v in zip(PROBS, r["q"], strict=True):
            assert got[(r["g"], p)] == pytest.approx(v, rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("few", [0, 50_000])
def test_example_and_no_group(spark, few):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    q = exact_quantiles(df, "x", [0.1, 0.5, 0.9], rank_limit=1, few_distinct=few)
    assert {r["p"]: r["value"] for r in q.collect()} == pytest.approx({0.1: 1.3, 0.5: 3.0, 0.9: 8.2})
