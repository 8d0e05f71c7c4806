"""Join and ranking helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import Workspace


def join_per_group(df: DataFrame, per_group: DataFrame, group: Sequence[str], how: str = "inner") -> DataFrame:
    """Attach a table holding one row per data set.

    Without group columns the table is a one-row aggregate; each of its
    columns is attached as a scalar subquery, which Spark evaluates once and
    inlines as a value.  With group columns it has one row per data set and
    Spark's own size check decides whether to broadcast it.
    """
    if not group:
        return df.select("*", *[scalar(per_group, c) for c in per_group.columns])
    return df.join(per_group, list(group), how)


def scalar(one_row: DataFrame, name: str) -> Column:
    """Column ``name`` of a one-row table as a value usable in any row."""
    return one_row.select(name).scalar().alias(name)


def null_safe_join(
    df: DataFrame,
    other: DataFrame,
    group: Sequence[str],
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join on ``group`` (plain equality) and ``keys`` (null matches null).

    The right side's join columns are dropped from the result.  Null-safe
    equality is still planned as an equi-join, so hash and sort-merge joins
    (and AQE's broadcast conversion) apply.
    """
    renamed = other
    cond: Column | None = None
    for i, c in enumerate([*group, *keys]):
        alias = f"__j{i}"
        renamed = renamed.withColumnRenamed(c, alias)
        term = (df[c] == F.col(alias)) if c in group else df[c].eqNullSafe(F.col(alias))
        cond = term if cond is None else cond & term
    out = df.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"__j{i}" for i in range(len(group) + len(keys))])


def spread_join(df: DataFrame, per_key: DataFrame, keys: Sequence[str], count: str, spread_by: str, most: int = 100) -> DataFrame:
    """Left join to a table with one row per value of ``keys``, whose ``count`` is the value's number of rows in ``df``.

    A value with more than one in ``most`` of all rows is joined in several
    parts, told apart by a hash of ``spread_by``, so a shuffle deals its rows to
    several tasks.  There are fewer than ``most`` such values.
    """
    key = F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)
    total = per_key.agg(F.sum(count).alias("total"))
    parts = F.ceil(F.col(count) * F.lit(most) / scalar(total, "total")).alias("parts")
    frequent = per_key.select(key.alias("key"), parts).where("parts > 1 AND key IS NOT NULL")
    frequent = frequent.agg(F.map_from_entries(F.collect_list(F.struct("key", "parts"))).alias("frequent"))
    parts = F.coalesce(F.try_element_at(scalar(frequent, "frequent"), key), F.lit(1))
    one_each = per_key.withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return df.withColumn("__part", F.pmod(F.xxhash64(spread_by), parts)).join(one_each, [*keys, "__part"], "left").drop("__part")


def rank_over_ranges(df: DataFrame, order: Sequence[Column], workspace: Workspace, name: str = "rank") -> DataFrame:
    """1-based position in ``order`` without a single-task window over all
    rows: rows are dealt into ranges of that order and written, then numbered
    within their range after all earlier ranges."""
    ranges = workspace.write(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("__range").agg(F.count(F.lit(1)).alias("__k"))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__range", F.coalesce(F.sum("__k").over(earlier), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return ranges.join(offsets, "__range").withColumn(name, F.col("__before") + within).drop("__before", "__range")
