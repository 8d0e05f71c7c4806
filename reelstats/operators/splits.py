"""Hold-out splits whose held-out feature values all occur in the kept rows.

A stratified sample is drawn; a sampled row stays held out only if, for each
coverage key taken one at a time, its value (null matching null) occurs among
the unsampled rows.  Uncovered sampled rows either return to the kept side
(``uncovered="return"``) or are dropped (``uncovered="drop"``).

Coverage is decided on aggregates, not on joins of the rows: one
grouping-sets aggregation over all rows (combined map-side) finds, per key,
the values that occur only on sampled rows.  That table of uncovered values is
small in practice, so the joins that flag held-out rows are planned as
broadcasts when its measured size allows (AQE), and the rows themselves are
never shuffled; when it is large Spark falls back to a shuffled join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.sampling import stratified_sample
from reelstats.operators.util import null_safe_join
from reelstats.session import checkpoint_root

# Most uncovered values per key that are broadcast to every task (a few MB);
# beyond it the sampled rows are joined to them by shuffle instead.
BROADCAST_VALUES_LIMIT = 1_000_000


def uncovered_values(
    sampled: DataFrame, keys: Sequence[str], group: Sequence[str] = (), together: Sequence[Sequence[str]] = ()
) -> DataFrame:
    """Per key, the values (null included) found on no unsampled row.

    Returns (group, keys, ``__g<i>``): the row for key i has ``__g<i>`` = 0
    and its value in column ``keys[i]``.

    ``together`` lists keys that take few values side by side, such as those of
    a film: the rows are then aggregated once for them all.
    """
    sets = [s for s in ([k for k in t if k in keys] for t in together) if s]
    sets += [[k] for k in keys if not any(k in s for s in sets)]
    number = {k: i for i, s in enumerate(sets) for k in s}
    combined = sampled.groupingSets([[*group, *s] for s in sets], *group, *keys).agg(
        *[F.grouping(s[0]).alias(f"__s{i}") for i, s in enumerate(sets)], F.max((~F.col("sampled")).cast("int")).alias("__kept")
    )
    own = F.coalesce(*[F.when(F.col(f"__s{i}") == 0, F.lit(i)) for i in range(len(sets))]).alias("__set")
    agg = combined.select(*group, *keys, own, "__kept").groupingSets([[*group, "__set", k] for k in keys], *group, "__set", *keys).agg(
        *[F.grouping(k).alias(f"__g{i}") for i, k in enumerate(keys)],
        F.max("__kept").alias("__kept"),
    )
    of_set = reduce(Column.__or__, [(F.col(f"__g{i}") == 0) & (F.col("__set") == number[k]) for i, k in enumerate(keys)])
    return agg.where((F.col("__kept") == 0) & of_set).drop("__kept", "__set")


def coverage_flags(
    candidates: DataFrame,
    uncovered: DataFrame,
    keys: Sequence[str],
    group: Sequence[str] = (),
    broadcast: bool = False,
    sizes: Sequence[int] | None = None,
) -> DataFrame:
    """Add ``covered``: no key value of the row is among ``uncovered``.

    ``sizes`` has the number of uncovered values of each key, if known; keys without any need no lookup."""
    out = candidates
    covered = F.lit(True)
    for i, key in enumerate(keys):
        if sizes is not None and not sizes[i]:
            continue
        name = f"__unc{i}"
        values = uncovered.where(F.col(f"__g{i}") == 0).select(*group, key).withColumn(name, F.lit(True))
        out = null_safe_join(out, F.broadcast(values) if broadcast else values, group, [key], "left")
        covered = covered & F.col(name).isNull()
    return out.withColumn("covered", covered).drop(*[f"__unc{i}" for i in range(len(keys))])


def holdout_split(
    df: DataFrame,
    fraction: float,
    seed: int,
    cover: Sequence[str],
    keep_label: str,
    holdout_label: str,
    uncovered: str = "return",
    id_col: str = "rating_id",
    target: str = "rating",
    group: Sequence[str] = (),
    broadcast_limit: int = BROADCAST_VALUES_LIMIT,
    together: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Label rows of ``df`` with ``split`` = ``keep_label`` or ``holdout_label``.

    With ``uncovered="drop"`` the uncovered sampled rows are left out.  When
    every key has at most ``broadcast_limit`` uncovered values, they are
    broadcast and all rows are labelled in one map-side pass; otherwise only
    the sampled rows are joined to them by shuffle.  ``together`` is as in
    ``uncovered_values``.
    """
    if uncovered not in ("return", "drop"):
        raise ValueError("uncovered must be 'return' or 'drop'")
    sampled = stratified_sample(df, fraction, seed, id_col=id_col, target=target, group=group)
    cols = df.columns
    held_flag = F.col("sampled") & F.col("covered")
    if not cover:
        flagged = sampled.withColumn("covered", F.lit(True))
    else:
        checkpoint_root(df.sparkSession)
        # Small aggregate written to the checkpoint folder: counted here, then joined.
        unc = uncovered_values(sampled, cover, group, together).checkpoint()
        sizes = unc.agg(*[F.count_if(F.col(f"__g{i}") == 0) for i in range(len(cover))]).first()
        if max(sizes) <= broadcast_limit:
            flagged = coverage_flags(sampled, unc, cover, group, broadcast=True, sizes=sizes)
        else:
            kept = sampled.where(~F.col("sampled")).withColumn("covered", F.lit(True))
            held = coverage_flags(sampled.where(F.col("sampled")), unc, cover, group, sizes=sizes)
            flagged = kept.unionByName(held)
    if uncovered == "drop":
        flagged = flagged.where(~F.col("sampled") | F.col("covered"))
    label = F.when(held_flag, F.lit(holdout_label)).otherwise(F.lit(keep_label))
    return flagged.select(*cols, label.alias("split"))
