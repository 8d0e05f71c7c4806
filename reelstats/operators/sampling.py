"""Exact-size, seeded, stratified sampling that does not depend on partitioning.

Strata are cut at the distinct 0/25/50/75/100% quantiles of the target
(intervals closed on the right, the lowest value in the first stratum).  From a
stratum of n rows the ceil(p * n) rows whose MD5 of ``"<seed>:<id>"`` sorts
first (ties by id) are taken.

Selecting the k smallest hashes per stratum without a per-stratum window (at
most four strata would mean at most four tasks) works on hash prefixes:
rows are counted per (stratum, prefix), running totals over that small table
locate the one prefix bucket that straddles the cut, and only that bucket is
ranked.  When the straddling bucket is still large the prefix is lengthened.
The result is a per-stratum threshold (hash, id); a row is sampled when it
sorts at or before its threshold, a map-side comparison with no shuffle of the
facts.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.quantiles import exact_quantiles
from reelstats.operators.util import join_per_group
from reelstats.session import checkpoint_root

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
_HEX_STEP = 4  # hex digits added per refinement level (65,536 buckets)


def sample_hash(id_col: Column, seed: int) -> Column:
    """Lowercase hex MD5 of ``"<seed>:<id>"``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))


def stratum_cuts(df: DataFrame, target: str, group: Sequence[str] = ()) -> DataFrame:
    """Distinct quartile cut points of ``target`` per group (exact, interpolated),
    found by distributed rank selection."""
    q = exact_quantiles(df, target, QUARTILES, group)
    cuts = q.groupBy(*group).agg(F.array_sort(F.collect_list("value")).alias("__q"))
    return cuts.select(*group, F.array_distinct(F.col("__q")).alias("__cuts"))


def with_stratum(df: DataFrame, target: str, group: Sequence[str] = ()) -> DataFrame:
    cuts = stratum_cuts(df, target, group)
    # There is a cut for each quartile at most; compared one by one, they stay compiled code.
    below = reduce(Column.__add__, [F.coalesce(F.get("__cuts", F.lit(i)) < F.col(target), F.lit(False)).cast("int") for i in range(len(QUARTILES))])
    return join_per_group(df, cuts, group).withColumn("stratum", F.greatest(F.lit(1), below).cast("int")).drop(
        "__cuts"
    )


def sample_size(n: Column, fraction: float) -> Column:
    """ceil(fraction * n) in exact arithmetic."""
    f = Fraction(str(fraction))
    return ((n * F.lit(f.numerator) + F.lit(f.denominator - 1)) / F.lit(f.denominator)).cast("long")


def _bucket_counts(hashed: DataFrame, keys: list[str], digits: int) -> DataFrame:
    """Rows per stratum and hash prefix, counted in one pass and written: at most 65,536 rows per stratum."""
    checkpoint_root(hashed.sparkSession)
    return hashed.groupBy(*keys, F.substring("__h", 1, digits).alias("__bucket")).agg(F.count(F.lit(1)).alias("__cnt")).checkpoint()


def _straddle(counts: DataFrame, quota: DataFrame, keys: list[str]) -> DataFrame:
    """Per stratum, the hash-prefix bucket holding the row at rank ``__need`` of ``quota``.

    Returns (keys, prefix, need within that bucket, bucket size).
    """
    w = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.withColumn("__cum", F.sum("__cnt").over(w)).join(quota.select(*keys, "__need"), keys)
    return running.where((F.col("__cum") - F.col("__cnt") < F.col("__need")) & (F.col("__cum") >= F.col("__need"))).select(
        *keys,
        F.col("__bucket").alias("__prefix"),
        (F.col("__need") - (F.col("__cum") - F.col("__cnt"))).alias("__need"),
        F.col("__cnt"),
    )


def stratified_sample(
    df: DataFrame,
    fraction: float,
    seed: int,
    id_col: str = "rating_id",
    target: str = "rating",
    group: Sequence[str] = (),
    rank_limit: int = 2_000_000,
) -> DataFrame:
    """Add ``stratum`` and ``sampled`` to every row of ``df``.

    ``id_col`` must be unique within a group.  ``rank_limit`` bounds the rows
    ranked in one task; buckets above it are refined by a longer hash prefix.
    """
    keys = [*group, "stratum"]
    rows = with_stratum(df, target, group).withColumn("__h", sample_hash(F.col(id_col), seed))
    hashed = rows.select(*keys, "__h", F.col(id_col).alias("__id"))

    digits = _HEX_STEP
    counts = _bucket_counts(hashed, keys, digits)
    quota = counts.groupBy(*keys).agg(sample_size(F.sum("__cnt"), fraction).alias("__need"))
    while True:
        # At most one bucket per stratum comes back: a bounded, tiny result.
        straddle = _straddle(counts, quota, keys).collect()
        quota = df.sparkSession.createDataFrame(
            [tuple(r[k] for k in keys) + (r["__prefix"], r["__need"]) for r in straddle],
            hashed.select(*keys, F.col("__h").alias("__prefix")).schema.add("__need", "long"),
        )
        inside = hashed.withColumn("__prefix", F.substring("__h", 1, digits)).join(F.broadcast(quota), [*keys, "__prefix"])
        if not straddle or max(r["__cnt"] for r in straddle) <= rank_limit or digits >= 32:
            break
        digits += _HEX_STEP
        counts = _bucket_counts(inside, keys, digits)

    w = Window.partitionBy(*keys).orderBy("__h", "__id")
    # One threshold row per stratum, written once so that later jobs reading
    # the sample broadcast it instead of re-ranking the straddling buckets.
    ranked = (
        inside.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == F.col("__need"))
        .select(*keys, F.col("__h").alias("__th"), F.col("__id").alias("__tid"))
        .checkpoint()
    )
    h, rid = F.col("__h"), F.col(id_col)
    picked = (h < F.col("__th")) | ((h == F.col("__th")) & (rid <= F.col("__tid")))
    out = rows.join(F.broadcast(ranked), keys, "left").withColumn("sampled", F.coalesce(picked, F.lit(False)))
    return out.drop("__h", "__th", "__tid")
