"""Exact, linearly interpolated quantiles by distributed rank selection.

The p quantile of n values sits at position p * (n - 1) of the sorted values,
interpolated between the order statistics at its floor and ceiling.  Those
order statistics are found without sorting the data or holding all distinct
values in one task:

1. per group, count the values in equal-width buckets over [min, max] and
   keep each bucket's own min and max;
2. running totals over that small table name the bucket holding each wanted
   rank; bucket assignment is monotone in the value, so the bucket's rows are
   exactly the values in [bucket min, bucket max];
3. buckets still larger than ``rank_limit`` are split again the same way; a
   bucket whose min equals its max answers its ranks at once;
4. the remaining small ranges are ranked with a window of at most
   ``rank_limit`` rows each.

Only the bounded tables of wanted ranks and their ranges (a few rows per
group and probability) come back to the driver between levels.

Columns with few distinct values (ratings, years, ages) skip the levels: when
the HyperLogLog estimate taken in the first pass shows at most
``FEW_DISTINCT`` values in every group, one aggregate counts each value and
running totals over that bounded frequency table locate every wanted rank.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

BUCKETS = 1024
# Groups estimated to hold at most this many distinct values are answered
# from one frequency table (the estimate errs by a few percent, so a group
# ranked in one task stays well bounded).
FEW_DISTINCT = 50_000
# Up to this many search ranges are tested by one compiled CASE expression.
CASE_RANGES = 128


def _per_group(df: DataFrame, table: DataFrame, group: list[str], name: str) -> DataFrame:
    """Attach the one-row-per-group column ``name`` of ``table``: an equi-join
    on the group columns, or a scalar subquery when there are none."""
    if group:
        return df.join(F.broadcast(table), group)
    return df.withColumn(name, table.select(name).scalar())


def _inside_ranges(values: DataFrame, ranges: list[tuple], group: list[str], schema: StructType) -> DataFrame:
    """Values lying in one of their group's ranges, tagged with its lo and hi.

    ``ranges`` holds (group..., lo, hi) tuples; the ranges of a group are
    disjoint, so a value lies in at most one and one row comes out per value
    inside, never a row per (value, range) pair.  A few ranges become one
    compiled CASE expression; many travel as one sorted array per group,
    where a value finds its range by counting the lower ends at or below it.
    """
    v = F.col("__v")
    if len(ranges) <= CASE_RANGES:
        hit = None
        for r in ranges:
            cond = v.between(F.lit(r[-2]), F.lit(r[-1]))
            for c, value in zip(group, r[: len(group)], strict=True):
                cond = cond & F.col(c).eqNullSafe(F.lit(value))
            tag = F.struct(F.lit(float(r[-2])).alias("lo"), F.lit(float(r[-1])).alias("hi"))
            hit = F.when(cond, tag) if hit is None else hit.when(cond, tag)
        tagged = values.withColumn("__r", hit if hit is not None else F.lit(None))
    else:
        table = values.sparkSession.createDataFrame(ranges, schema)
        arrays = table.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("lo", "hi"))).alias("__rs"))
        below = F.size(F.filter(F.col("__rs"), lambda r: r["lo"] <= v))
        tagged = _per_group(values, arrays, group, "__rs").withColumn("__r", F.get(F.col("__rs"), below - 1))
    return tagged.where(F.col("__r").isNotNull() & (v <= F.col("__r.hi"))).select(
        *group, "__v", F.col("__r.lo").alias("lo"), F.col("__r.hi").alias("hi")
    )


def _range_rows(
    values: DataFrame, ranges: list[tuple], group: list[str], schema: StructType, buckets: int
) -> DataFrame:
    """Histogram of the values inside each range: (group, lo, hi, b, cnt, bmin, bmax)."""
    inside = _inside_ranges(values, ranges, group, schema)
    width = F.col("hi") - F.col("lo")
    raw = F.floor((F.col("__v") - F.col("lo")) / width * F.lit(buckets))
    bucket = F.when(width == 0, F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)))
    return inside.groupBy(*group, "lo", "hi", bucket.alias("b")).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("__v").alias("bmin"), F.max("__v").alias("bmax")
    )


def value_stats(values: DataFrame, group: Sequence[str]) -> list:
    """(group, n, lo, hi) per group of ``values`` (one row per group)."""
    g = list(group)
    return values.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("__v").alias("lo"),
        F.max("__v").alias("hi"),
        F.approx_count_distinct("__v").alias("nd"),
    ).collect()


def _from_frequencies(values: DataFrame, wanted: list[tuple], group: list[str], key_schema: StructType) -> dict[tuple, float]:
    """Order statistics from per-value counts: a value covers the ranks
    [running total - count, running total)."""
    spark: SparkSession = values.sparkSession
    freq = values.groupBy(*group, "__v").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy(*group).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = freq.withColumn("upto", F.sum("cnt").over(w))
    picks = spark.createDataFrame(wanted, StructType([*key_schema.fields, StructField("k", LongType())]))
    ranks = picks.groupBy(*group).agg(F.collect_list("k").alias("__ks"))
    start, end = F.col("upto") - F.col("cnt"), F.col("upto")
    mine = F.filter(F.col("__ks"), lambda k: (k >= start) & (k < end))
    found = _per_group(cum, ranks, group, "__ks").select(*group, "__v", F.explode(mine).alias("k"))
    return {tuple(r[c] for c in group) + (r["k"],): r["__v"] for r in found.collect()}


def order_statistics(
    values: DataFrame,
    wanted: dict[tuple, list[int]],
    group: Sequence[str],
    stats: list | None = None,
    rank_limit: int = 200_000,
    buckets: int = BUCKETS,
    few_distinct: int = FEW_DISTINCT,
) -> dict[tuple, float]:
    """Values at 0-based ranks.  ``values`` has (group, __v) without nulls,
    ``wanted`` maps a group key tuple to its ranks; returns {(group..., k): value}."""
    spark: SparkSession = values.sparkSession
    g = list(group)
    stats = stats if stats is not None else value_stats(values, g)
    # Each wanted rank with its current search range and its rank inside that range.
    state = []
    for r in stats:
        key = tuple(r[c] for c in g)
        for k in sorted(set(wanted.get(key, []))):
            state.append({**{c: r[c] for c in g}, "k": k, "lo": r["lo"], "hi": r["hi"], "kr": k, "cnt": r["n"]})
    done: list[dict] = []
    group_fields = [f for f in values.schema.fields if f.name in g]
    range_schema = StructType([*group_fields, StructField("lo", DoubleType()), StructField("hi", DoubleType())])
    if stats and all(r["nd"] <= few_distinct for r in stats):
        ranks = [tuple(s[c] for c in g) + (s["k"],) for s in state]
        return _from_frequencies(values, ranks, g, StructType(group_fields)) if ranks else {}

    while True:
        for s in state:
            if s["lo"] == s["hi"]:
                done.append({**{c: s[c] for c in g}, "k": s["k"], "value": s["lo"]})
        state = [s for s in state if s["lo"] != s["hi"]]
        big = [s for s in state if s["cnt"] > rank_limit]
        if not big:
            break
        keys = sorted({tuple(s[c] for c in g) + (s["lo"], s["hi"]) for s in big}, key=repr)
        hist = _range_rows(values, keys, g, range_schema, buckets)
        w = Window.partitionBy(*g, "lo", "hi").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = hist.withColumn("cum", F.sum("cnt").over(w)).collect()
        by_range: dict[tuple, list] = {}
        for r in rows:
            by_range.setdefault(tuple(r[c] for c in g) + (r["lo"], r["hi"]), []).append(r)
        for s in big:
            key = tuple(s[c] for c in g) + (s["lo"], s["hi"])
            for r in sorted(by_range[key], key=lambda x: x["b"]):
                if r["cum"] > s["kr"]:
                    s.update(lo=r["bmin"], hi=r["bmax"], kr=s["kr"] - (r["cum"] - r["cnt"]), cnt=r["cnt"])
                    break

    if state:
        keys = sorted({tuple(s[c] for c in g) + (s["lo"], s["hi"]) for s in state}, key=repr)
        w = Window.partitionBy(*g, "lo", "hi").orderBy("__v")
        ranked = _inside_ranges(values, keys, g, range_schema).withColumn("__rn", F.row_number().over(w) - 1)
        picks = spark.createDataFrame(
            [tuple(s[c] for c in g) + (s["lo"], s["hi"], s["kr"], s["k"]) for s in state],
            StructType([*range_schema.fields, StructField("__rn", LongType()), StructField("k", LongType())]),
        )
        found = ranked.join(F.broadcast(picks), [*g, "lo", "hi", "__rn"]).select(*g, "k", F.col("__v").alias("value"))
        done.extend({**{c: r[c] for c in g}, "k": r["k"], "value": r["value"]} for r in found.collect())

    return {tuple(d[c] for c in g) + (d["k"],): d["value"] for d in done}


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group: Sequence[str] = (),
    rank_limit: int = 200_000,
    few_distinct: int = FEW_DISTINCT,
) -> DataFrame:
    """(group, p, value): the p quantiles of non-null ``value`` per group,
    linearly interpolated at position p * (n - 1)."""
    g = list(group)
    values = df.select(*g, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    stats = value_stats(values, g)
    targets = []
    for r in stats:
        n = r["n"]
        for p in probs:
            pos = p * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            targets.append((tuple(r[c] for c in g), p, lo, hi, pos - lo))
    group_fields = [f for f in values.schema.fields if f.name in g]
    spark = df.sparkSession
    wanted: dict[tuple, list[int]] = {}
    for key, _, lo, hi, _ in targets:
        wanted.setdefault(key, []).extend([lo, hi])
    found = order_statistics(values, wanted, g, stats, rank_limit, few_distinct=few_distinct)
    rows = []
    for key, p, lo, hi, frac in targets:
        a, b = found[key + (lo,)], found[key + (hi,)]
        rows.append(key + (float(p), a + frac * (b - a)))
    return spark.createDataFrame(rows, StructType([*group_fields, StructField("p", DoubleType()), StructField("value", DoubleType())]))
