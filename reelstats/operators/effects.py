"""Additive rating model: a mean plus one effect per feature key, fitted in order.

    prediction = mu + b_1[key_1] + b_2[key_2] + ... + b_k[key_k]

Stage s takes, per value of its key (null being a value), the mean residual
left by mu and the stages before it; earlier stages are never revisited.  A
penalty ``lam`` either shrinks each effect to ``sum / (n + lam)`` or, in
``"offset"`` mode, adds ``lam`` to every effect mean.

Each fitted effect table is written to the job's workspace and read back, so
the plan of stage s joins s small materialised tables instead of re-deriving
all earlier stages (which would double the plan at every stage).  Lookups are
null-safe equi-joins; tables of up to ``FOLD_ABOVE_BYTES`` are broadcast, so
the rating rows aren't shuffled for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.util import join_per_group, null_safe_join
from reelstats.session import Workspace

# Effect tables larger than this on storage (compressed Parquet, some
# millions of key values) are not broadcast; fitting past one re-bases the
# training rows once (see fit_effects).
FOLD_ABOVE_BYTES = 64 * 1024 * 1024


def lookup_table(ws: Workspace, name: str, most_bytes: int = FOLD_ABOVE_BYTES) -> DataFrame:
    """A written effect table, marked for broadcasting if it has at most ``most_bytes`` on storage."""
    return F.broadcast(ws.read(name)) if ws.size_bytes(name) <= most_bytes else ws.read(name)


def rmse(prediction: Column, target: Column) -> Column:
    """Root mean squared error; null when any row has no prediction."""
    err = prediction - target
    return F.when(F.count_if(prediction.isNull()) > 0, F.lit(None).cast("double")).otherwise(
        F.sqrt(F.avg(err * err))
    )


def effect_value(total: Column, n: Column, penalty: float = 0.0, mode: str = "shrink") -> Column:
    if mode == "shrink":
        return total / (n + F.lit(float(penalty)))
    if mode == "offset":
        return total / n + F.lit(float(penalty))
    raise ValueError("mode must be 'shrink' or 'offset'")


def fit_mean(train: DataFrame, target: str = "rating", group: Sequence[str] = ()) -> DataFrame:
    return train.groupBy(*group).agg(F.avg(target).alias("mu"), F.count(F.lit(1)).alias("n"))


@dataclass
class EffectModel:
    """``mu`` per data set and an ordered list of (key, effect table)."""

    mu: DataFrame
    keys: list[str] = field(default_factory=list)
    effects: list[DataFrame] = field(default_factory=list)
    group: tuple[str, ...] = ()

    def with_stage(self, key: str, table: DataFrame) -> EffectModel:
        return EffectModel(self.mu, [*self.keys, key], [*self.effects, table], self.group)

    def lookups(self, df: DataFrame, stages: int | None = None, start: int = 0) -> DataFrame:
        """Attach ``mu`` and one ``__e<i>`` column per stage (null when unseen).

        With ``start`` > 0, ``df`` already carries ``__base`` (mu plus the
        first ``start`` effects) and only the later stages are joined.
        """
        upto = len(self.keys) if stages is None else stages
        out = df if start else join_per_group(df, self.mu.select(*self.group, "mu"), self.group, "left")
        for i in range(start, upto):
            key, table = self.keys[i], self.effects[i]
            out = null_safe_join(out, table.select(*self.group, key, F.col("effect").alias(f"__e{i}")), self.group, [key])
        return out

    def baseline(self, stages: int | None = None, start: int = 0) -> Column:
        """mu plus the looked-up effects (null if any is missing)."""
        upto = len(self.keys) if stages is None else stages
        total = F.col("__base") if start else F.col("mu")
        for i in range(start, upto):
            total = total + F.col(f"__e{i}")
        return total

    def predict(self, df: DataFrame, unseen: str = "null", name: str = "prediction") -> DataFrame:
        """Add the prediction; ``unseen="zero"`` counts a missing effect as 0
        and adds ``unseen``, the number of missing effects."""
        looked = self.lookups(df)
        cols = [f"__e{i}" for i in range(len(self.keys))]
        if unseen == "zero":
            total = F.col("mu")
            missing = F.lit(0)
            for c in cols:
                total = total + F.coalesce(F.col(c), F.lit(0.0))
                missing = missing + F.col(c).isNull().cast("int")
            looked = looked.withColumn(name, total).withColumn("unseen", missing)
        elif unseen == "null":
            looked = looked.withColumn(name, self.baseline())
        else:
            raise ValueError("unseen must be 'null' or 'zero'")
        return looked.drop("mu", *cols)

    def save(self, ws: Workspace) -> None:
        ws.write(self.mu, "mu")
        for i, (key, table) in enumerate(zip(self.keys, self.effects, strict=True)):
            ws.write(table, f"stage={i + 1:02d}-{key}")

    @classmethod
    def load(cls, spark: SparkSession, ws: Workspace, keys: Sequence[str], group: Sequence[str] = ()) -> EffectModel:
        mu = ws.read("mu")
        effects = [lookup_table(ws, f"stage={i + 1:02d}-{key}") for i, key in enumerate(keys)]
        return cls(mu, list(keys), effects, tuple(group))


def fit_stage(
    rows: DataFrame,
    model: EffectModel,
    key: str,
    target: str = "rating",
    penalty: float = 0.0,
    mode: str = "shrink",
    start: int = 0,
) -> DataFrame:
    """Effect table (group, key, effect, n) of ``key`` on the residual of ``model``.

    ``start`` stages are already folded into the ``__base`` column of ``rows``.
    """
    looked = model.lookups(rows, start=start)
    res = F.col(target) - model.baseline(start=start)
    agg = looked.groupBy(*model.group, key).agg(F.sum(res).alias("__sum"), F.count(F.lit(1)).alias("n"))
    return agg.select(*model.group, key, effect_value(F.col("__sum"), F.col("n"), penalty, mode).alias("effect"), "n")


def fit_effects(
    train: DataFrame,
    keys: Sequence[str],
    ws: Workspace,
    target: str = "rating",
    group: Sequence[str] = (),
    penalty: float = 0.0,
    mode: str = "shrink",
    fold_above_bytes: int = FOLD_ABOVE_BYTES,
) -> EffectModel:
    """Fit mu and the ordered effects; every table is materialised in ``ws``.

    Small effect tables are broadcast into every later stage.  After a stage
    whose written table exceeds ``fold_above_bytes`` (a per-user effect on a
    large service), the training rows are written once with their running
    prediction ``__base``, so later stages join only their own small tables
    instead of shuffling the rows to that large table again at every stage.
    """
    g = tuple(group)
    model = EffectModel(ws.write(fit_mean(train, target, g), "mu"), group=g)
    rows, start = train, 0
    for i, key in enumerate(keys):
        name = f"stage={i + 1:02d}-{key}"
        ws.write(fit_stage(rows, model, key, target, penalty, mode, start), name)
        model = model.with_stage(key, lookup_table(ws, name, fold_above_bytes))
        later = list(keys[i + 1 :])
        if later and ws.size_bytes(name) > fold_above_bytes:
            looked = model.lookups(rows, start=start)
            based = looked.select(*g, *later, target, model.baseline(start=start).alias("__base"))
            rows, start = ws.write(based, f"rows-after-{i + 1:02d}"), i + 1
    return model


def key_text(key: str) -> Column:
    """A key value as text: decimal digits for integers, strings unchanged."""
    return F.col(key).cast("string")
