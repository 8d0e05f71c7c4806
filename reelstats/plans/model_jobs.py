"""Modelling jobs: baselines, effect fits, predictions, selection, penalty
sweeps and the final hold-out score.  Each takes (spark, folder of tables).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.effects import EffectModel, fit_effects, fit_mean, key_text, rmse
from reelstats.operators.features import MODEL_KEYS
from reelstats.operators.selection import candidate_effects, forward_select, score_candidates
from reelstats.operators.sweep import best_penalty, offset_sweep_one_fit, penalty_grid, sweep_penalty
from reelstats.operators.util import scalar
from reelstats.plans.prepare import Prepared, prepared
from reelstats.session import Workspace

# Candidate order of the selection rounds (earlier wins near-ties).
SELECTION_CANDIDATES = ["movie_id", "user_id", "item_age", "item_year", "genres", "user_freq", "item_freq"]
PENALTY_GRID = penalty_grid(0.0, 3.0, 0.1)
TARGET_RMSE = 0.86490


def rows_of(schema: str, *rows: tuple) -> Column:
    """Turn a one-row aggregate into rows: ``schema`` is "name type, ..." and
    each row a tuple of column expressions in that order."""
    fields = [f.strip().split() for f in schema.split(",")]
    structs = [
        F.struct(*[(v if isinstance(v, Column) else F.lit(v)).cast(t).alias(n) for v, (n, t) in zip(row, fields, strict=True)])
        for row in rows
    ]
    return F.inline(F.array(*structs))


def nested_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation RMSE of the mean, mean + film and mean + film + user models."""
    prep = prepared(spark, base_dir)
    model = fit_effects(prep.dev(), ["movie_id", "user_id"], Workspace.create(spark, "nested_model_scores"))
    looked = model.lookups(prep.validation())
    y = F.col("rating")
    scores = looked.agg(
        rmse(F.col("mu"), y).alias("m0"),
        rmse(model.baseline(1), y).alias("m1"),
        rmse(model.baseline(2), y).alias("m2"),
    )
    return scores.select(
        rows_of(
            "model string, rmse double, difference double",
            ("mean", F.col("m0"), 0.0),
            ("movie", F.col("m1"), F.col("m0") - F.col("m1")),
            ("movie_user", F.col("m2"), F.col("m1") - F.col("m2")),
        )
    )


def final_model(spark: SparkSession, base_dir: str, job: str) -> EffectModel:
    """Seven-term model refitted on all development rows, written to storage."""
    prep = prepared(spark, base_dir)
    return fit_effects(prep.dev(), MODEL_KEYS, Workspace.create(spark, job))


def final_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the validation rows once with the mean and the seven-term model."""
    return validation_scores(prepared(spark, base_dir))


def validation_scores(prep: Prepared) -> DataFrame:
    """RMSE on validation rows of the mean and of the seven-term model fitted on development rows."""
    model = fit_effects(prep.dev(), MODEL_KEYS, Workspace.create(prep.spark, "final_holdout"))
    looked = model.lookups(prep.validation())
    y = F.col("rating")
    return looked.agg(
        F.count(F.lit(1)).alias("validation_rows"),
        rmse(F.col("mu"), y).alias("mean_rmse"),
        rmse(model.baseline(), y).alias("rmse"),
    )


def objective_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The target RMSE and the achieved one, with the margin (positive = beaten)."""
    return compare_with_target(prepared(spark, base_dir))


def compare_with_target(prep: Prepared) -> DataFrame:
    """(model, rmse, difference) of the target and of the final model."""
    final = validation_scores(prep)
    target = F.lit(TARGET_RMSE)
    return final.select(
        rows_of(
            "model string, rmse double, difference double",
            ("target", target, None),
            ("final", F.col("rmse"), target - F.col("rmse")),
        )
    )


def model_snapshot_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the final model, reload it from storage and score validation rows with the copy."""
    prep = prepared(spark, base_dir)
    ws = Workspace.create(spark, "model_snapshot")
    model = fit_effects(prep.dev(), MODEL_KEYS, ws.child("fit"))
    model.save(ws.child("saved"))
    reloaded = EffectModel.load(spark, ws.child("saved"), MODEL_KEYS)
    return reloaded.predict(prep.validation()).select("rating_id", "rating", "prediction")


def rmse_mean_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training mean scored as a constant predictor on the test rows."""
    prep = prepared(spark, base_dir)
    mu = fit_mean(prep.train())
    test = prep.test().withColumn("mu", scalar(mu, "mu"))
    return test.agg(
        F.lit("mean").alias("model"),
        F.first("mu").alias("mu"),
        rmse(F.col("mu"), F.col("rating")).alias("rmse"),
        F.count(F.lit(1)).alias("test_rows"),
    )


def single_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key alone: mean residual from the training mean per key value (one pass)."""
    prep = prepared(spark, base_dir)
    ws = Workspace.create(spark, "single_effects")
    model = EffectModel(ws.write(fit_mean(prep.train()), "mu"))
    effects = candidate_effects(prep.train(), model, MODEL_KEYS, ws, "effects")
    parts = [
        t.select(F.lit(k).alias("key_name"), key_text(k).alias("key_value"), "effect", "n") for k, t in effects.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def residual_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """User effect fitted on the residual of the film effect."""
    prep = prepared(spark, base_dir)
    model = fit_effects(prep.train(), ["movie_id", "user_id"], Workspace.create(spark, "residual_effect"))
    return model.effects[1].select("user_id", "effect", "n")


def fit_effects_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted seven-term model as rows: stage 0 is the mean."""
    prep = prepared(spark, base_dir)
    model = fit_effects(prep.train(), MODEL_KEYS, Workspace.create(spark, "fit_effects"))
    out = model.mu.select(
        F.lit(0).alias("stage"),
        F.lit("mean").alias("key_name"),
        F.lit(None).cast("string").alias("key_value"),
        F.col("mu").alias("effect"),
        F.col("n"),
    )
    for i, (k, t) in enumerate(zip(model.keys, model.effects, strict=True)):
        out = out.unionByName(
            t.select(F.lit(i + 1).alias("stage"), F.lit(k).alias("key_name"), key_text(k).alias("key_value"), "effect", "n")
        )
    return out


def predict_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict test rows with the seven-term model fitted on training rows."""
    prep = prepared(spark, base_dir)
    model = fit_effects(prep.train(), MODEL_KEYS, Workspace.create(spark, "predict_ratings"))
    return model.predict(prep.test()).select("rating_id", "rating", "prediction")


def score_candidates_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """First selection round: the mean alone, and the mean plus each key alone."""
    prep = prepared(spark, base_dir)
    ws = Workspace.create(spark, "score_candidates")
    model = EffectModel(ws.write(fit_mean(prep.train()), "mu"))
    effects = candidate_effects(prep.train(), model, SELECTION_CANDIDATES, ws, "round=01")
    incumbent, scores = score_candidates(prep.test(), model, effects)
    rows = [("mean", incumbent, 0.0)]
    rows += [(c, s, None if s is None or incumbent is None else incumbent - s) for c, s in scores.items()]
    return spark.createDataFrame(rows, "model string, rmse double, difference double")


def _selection(prep: Prepared, job: str):
    return forward_select(prep.train(), prep.test(), SELECTION_CANDIDATES, Workspace.create(prep.spark, job))


def forward_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted keys, one row per round (round 0 is the mean model)."""
    _, rounds = _selection(prepared(spark, base_dir), "forward_selection")
    rows = [(0, None, rounds[0].incumbent if rounds else None)]
    for r in rounds:
        if r.chosen is not None:
            rows.append((r.number, r.chosen, r.scores[r.chosen]))
    return spark.createDataFrame(rows, "round int, key_added string, rmse double")


def selection_round_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate score of every round, with the incumbent and the choice."""
    return selection_scores(prepared(spark, base_dir))


def selection_scores(prep: Prepared) -> DataFrame:
    """(round, candidate, rmse, difference, chosen) of a forward selection on the train and test rows."""
    _, rounds = _selection(prep, "selection_round_scores")
    rows = []
    for r in rounds:
        rows.append((r.number, "incumbent", r.incumbent, 0.0, False))
        for c, s in r.scores.items():
            diff = None if s is None or r.incumbent is None else r.incumbent - s
            rows.append((r.number, c, s, diff, c == r.chosen))
    return prep.spark.createDataFrame(rows, "round int, candidate string, rmse double, difference double, chosen boolean")


def offset_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE when every effect mean carries an added constant lambda."""
    prep = prepared(spark, base_dir)
    ws = Workspace.create(spark, "offset_sweep")
    return offset_sweep_one_fit(spark, prep.train(), prep.test(), MODEL_KEYS, PENALTY_GRID, ws)


def shrinkage_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE with effects shrunk to sum / (n + lambda), whole grid in one fit."""
    return shrinkage_scores(prepared(spark, base_dir))


def shrinkage_scores(prep: Prepared) -> DataFrame:
    """(penalty, rmse) on test rows over the whole grid of penalties."""
    ws = Workspace.create(prep.spark, "shrinkage_sweep")
    return sweep_penalty(prep.spark, prep.train(), prep.test(), MODEL_KEYS, PENALTY_GRID, ws, mode="shrink")


def best_shrinkage_penalty(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shrinkage penalty with the lowest test RMSE."""
    return best_penalty(shrinkage_sweep(spark, base_dir))
