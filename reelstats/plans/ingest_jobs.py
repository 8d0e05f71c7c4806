"""Ingestion jobs: delivered rating and catalogue lines, zip exports, the
nightly merge and the per-archive main job.  Each takes (spark, folder of
tables); invalid input is written to a quarantine table, never dropped
silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.catalogue import upsert_catalogue
from reelstats.operators.effects import fit_effects, rmse
from reelstats.operators.features import KEYS_TOGETHER, MODEL_KEYS, enrich
from reelstats.operators.merge import merge_ratings
from reelstats.operators.ratings import RATING_COLUMNS, usable_ratings
from reelstats.operators.splits import holdout_split
from reelstats.plans.prepare import HOLDOUT_FRACTION, HOLDOUT_SEED
from reelstats.session import Workspace
from reelstats.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER, unpack_archives
from reelstats.sources.movie_lines import FILM_COLUMNS, classify_movie_lines, repair_lines, split_film_text
from reelstats.sources.rating_lines import classify_rating_lines, rejected_rating_lines, valid_rating_lines
from reelstats.sources.tables import ARCHIVES, MOVIE_LINES, RATING_LINES, read_movies, read_ratings, read_table

LINE_KEYS = ["file", "line_no"]


# ---------------------------------------------------------------- rating lines


def checked_rating_lines(spark: SparkSession, base_dir: str, ws: Workspace) -> DataFrame:
    """Classify every delivered rating line; rejected lines go to quarantine."""
    classified = classify_rating_lines(read_table(spark, base_dir, RATING_LINES))
    ws.write(rejected_rating_lines(classified, LINE_KEYS), "quarantine-rating_lines")
    return classified


def load_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ratings of the valid delivered lines."""
    ws = Workspace.create(spark, "load_rating_lines")
    return valid_rating_lines(checked_rating_lines(spark, base_dir, ws), LINE_KEYS)


def reject_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid delivered lines, unchanged, with the first failed check."""
    ws = Workspace.create(spark, "reject_rating_lines")
    checked_rating_lines(spark, base_dir, ws)
    return ws.read("quarantine-rating_lines")


def merged_history(spark: SparkSession, base_dir: str, ws: Workspace) -> DataFrame:
    """Usable history plus new distinct valid delivered ratings, written to ``ws``."""
    incoming = valid_rating_lines(checked_rating_lines(spark, base_dir, ws), LINE_KEYS)
    loaded = read_ratings(spark, base_dir)
    return ws.write(merge_ratings(usable_ratings(loaded), incoming, loaded), "ratings")


def merge_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return merged_history(spark, base_dir, Workspace.create(spark, "merge_rating_lines"))


# ------------------------------------------------------------- catalogue lines


def checked_movie_lines(spark: SparkSession, base_dir: str, ws: Workspace) -> DataFrame:
    """Repair and split every catalogue line; lines that are no film go to quarantine."""
    classified = classify_movie_lines(read_table(spark, base_dir, MOVIE_LINES))
    ws.write(classified.where(~F.col("valid")).select(*LINE_KEYS, "raw"), "quarantine-movie_lines")
    return classified


def load_movie_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "load_movie_lines")
    checked = checked_movie_lines(spark, base_dir, ws)
    return checked.where(F.col("valid")).select(*LINE_KEYS, *FILM_COLUMNS, "repaired")


def reject_movie_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "reject_movie_lines")
    checked_movie_lines(spark, base_dir, ws)
    return ws.read("quarantine-movie_lines")


def repair_title_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalogue line with its invalid UTF-8 bytes deleted, and how many."""
    return repair_lines(read_table(spark, base_dir, MOVIE_LINES)).select(*LINE_KEYS, "fixed", "removed")


def invalid_utf8_count(spark: SparkSession, base_dir: str) -> DataFrame:
    repaired = repair_lines(read_table(spark, base_dir, MOVIE_LINES))
    counts = repaired.agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("removed") > 0).alias("invalid_lines"))
    return counts.withColumn("valid_lines", F.col("lines") - F.col("invalid_lines"))


def updated_catalogue(spark: SparkSession, base_dir: str, ws: Workspace) -> DataFrame:
    updates = checked_movie_lines(spark, base_dir, ws).where(F.col("valid"))
    return ws.write(upsert_catalogue(read_movies(spark, base_dir), updates), "movies")


def upsert_movie_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return updated_catalogue(spark, base_dir, Workspace.create(spark, "upsert_movie_catalogue"))


# -------------------------------------------------------------- nightly merge


def nightly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge delivered ratings and catalogue lines, then rebuild the feature table."""
    return refreshed_features(spark, base_dir, Workspace.create(spark, "nightly_refresh"))


def refreshed_features(spark: SparkSession, base_dir: str, ws: Workspace) -> DataFrame:
    """The rebuilt feature table; ``ws`` then also has the merged ``ratings`` and ``movies``."""
    ratings = merged_history(spark, base_dir, ws)
    films = updated_catalogue(spark, base_dir, ws)
    return ws.write(enrich(ratings.select(*RATING_COLUMNS), films, workspace=ws), "features")


def score_incoming_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict each new delivered rating from film and user effects of the history;
    an effect missing for a new film or user counts as 0."""
    ws = Workspace.create(spark, "score_incoming_ratings")
    history = usable_ratings(read_ratings(spark, base_dir))
    model = fit_effects(history, ["movie_id", "user_id"], ws.child("model"))
    new = merged_history(spark, base_dir, ws).where(F.col("is_new"))
    scored = model.predict(new, unseen="zero")
    return scored.select(
        "user_id", "movie_id", "rated_at", "rating", "prediction",
        (F.col("prediction") - F.col("rating")).alias("error"), "unseen",
    )


# --------------------------------------------------------------- zip exports


def unpacked_archives(spark: SparkSession, base_dir: str, ws: Workspace) -> DataFrame:
    """Member lines of every archive, unpacked once into a columnar table."""
    return ws.write(unpack_archives(read_table(spark, base_dir, ARCHIVES)), "archive_lines", partition_by="member")


def archive_rating_lines(lines: DataFrame, ws: Workspace) -> DataFrame:
    classified = classify_rating_lines(lines.where(F.col("member") == RATINGS_MEMBER).drop("member"))
    ws.write(rejected_rating_lines(classified, ["path", "line_no"]), "quarantine-archive_ratings")
    return classified


def archive_movies(lines: DataFrame) -> DataFrame:
    films = lines.where(F.col("member") == MOVIES_MEMBER).select("path", "line_no", *split_film_text("line"))
    return films.where(F.col("movie_id").isNotNull())


def read_archive_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "read_archive_ratings")
    classified = archive_rating_lines(unpacked_archives(spark, base_dir, ws), ws)
    return ws.write(valid_rating_lines(classified, ["path", "line_no"]), "ratings")


def read_archive_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "read_archive_movies")
    return ws.write(archive_movies(unpacked_archives(spark, base_dir, ws)), "movies")


def archive_to_final_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main job, one independent data set per zip export: parse, build features,
    hold out validation rows, fit the seven-term model on the development rows
    and score the validation rows.  Every step is grouped by archive path, so
    all archives are processed by the same distributed jobs."""
    ws = Workspace.create(spark, "archive_to_final_rmse")
    group = ["path"]
    lines = unpacked_archives(spark, base_dir, ws)
    classified = archive_rating_lines(lines, ws)
    ratings = valid_rating_lines(classified, ["path", "line_no"]).withColumn("rating_id", F.col("line_no"))
    films = (
        archive_movies(lines)
        .groupBy("path", "movie_id")
        .agg(F.min_by(F.struct("title", "genres"), F.col("line_no")).alias("f"))
        .select("path", "movie_id", "f.title", "f.genres")
    )
    features = ws.write(enrich(ws.write(ratings, "ratings"), films, group, ws), "features")
    labelled = holdout_split(
        features, HOLDOUT_FRACTION, HOLDOUT_SEED, MODEL_KEYS, "dev", "validation", uncovered="return", group=group, together=KEYS_TOGETHER
    )
    splits = ws.write(labelled, "splits", partition_by="split")
    dev = splits.where(F.col("split") == "dev").drop("split")
    validation = splits.where(F.col("split") == "validation").drop("split")
    model = fit_effects(dev, MODEL_KEYS, ws.child("model"), group=group)
    scores = model.lookups(validation).groupBy("path").agg(
        F.count(F.lit(1)).alias("validation_rows"),
        rmse(F.col("mu"), F.col("rating")).alias("mean_rmse"),
        rmse(model.baseline(), F.col("rating")).alias("rmse"),
    )
    counts = classified.groupBy("path").agg(
        F.count_if(F.col("reason").isNull()).alias("ratings"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    )
    paths = read_table(spark, base_dir, ARCHIVES).select("path")
    out = paths.join(counts, "path", "left").join(scores, "path", "left")
    return out.select(
        "path",
        F.coalesce(F.col("ratings"), F.lit(0)).alias("ratings"),
        F.coalesce(F.col("rejected"), F.lit(0)).alias("rejected"),
        F.coalesce(F.col("validation_rows"), F.lit(0)).alias("validation_rows"),
        "mean_rmse",
        "rmse",
    )
