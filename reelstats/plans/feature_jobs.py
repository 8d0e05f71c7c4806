"""Feature, cleanup and split jobs.  Each takes (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.time import utc_day
from reelstats.operators.features import (
    explode_genres,
    genre_vocabulary,
    multi_hot_genres,
    parse_titles,
    with_frequency,
    with_review_week,
)
from reelstats.operators.ratings import dedupe_ratings, usable_ratings
from reelstats.operators.sampling import stratified_sample
from reelstats.operators.splits import holdout_split
from reelstats.plans.prepare import HOLDOUT_FRACTION, HOLDOUT_SEED, TEST, TRAIN, VALIDATION, prepared
from reelstats.session import Workspace
from reelstats.sources.tables import read_movies, read_ratings

LATE_AFTER_SECONDS = 7 * 86400


def parse_movie_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each film's name (title without the year bracket) and release year."""
    return parse_titles(read_movies(spark, base_dir))


def week_round_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest Sunday (UTC) of each distinct rating and that week's year."""
    ratings = read_ratings(spark, base_dir).select("rating_id", "rated_at").dropDuplicates(["rating_id"])
    return with_review_week(ratings).select("rating_id", "review_date", "review_year")


def enrich_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table of usable ratings, written to the workspace."""
    return prepared(spark, base_dir).features()


def user_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of usable ratings of each row's user."""
    usable = usable_ratings(read_ratings(spark, base_dir))
    return with_frequency(usable, "user_id", "user_freq").select("rating_id", "user_id", "user_freq")


def item_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of usable ratings of each row's film."""
    usable = usable_ratings(read_ratings(spark, base_dir))
    return with_frequency(usable, "movie_id", "item_freq").select("rating_id", "movie_id", "item_freq")


def explode_movie_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per genre element of each film."""
    return explode_genres(read_movies(spark, base_dir))


def multi_hot_movie_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows with one 0/1 column per genre instead of the genre list."""
    features = prepared(spark, base_dir).features()
    return multi_hot_genres(features, genre_vocabulary(features))


def dedupe_rating_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rating_ids with a usable flag; writes the table and quarantines unusable rows."""
    ws = Workspace.create(spark, "dedupe_ratings")
    deduped = ws.write(dedupe_ratings(read_ratings(spark, base_dir)), "ratings")
    ws.write(deduped.where(~F.col("usable")), "quarantine")
    return deduped.select("rating_id", "user_id", "movie_id", "rating", "rated_at", "loaded_at", "usable")


def global_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean of all usable ratings."""
    usable = usable_ratings(read_ratings(spark, base_dir))
    return usable.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC load day: rows, rows later than a week, largest delay and first rating time."""
    ratings = read_ratings(spark, base_dir)
    first = ratings.groupBy("rating_id").agg(F.min("loaded_at").alias("loaded_at"), F.min("rated_at").alias("rated_at"))
    delay = F.unix_seconds(F.col("loaded_at")) - F.col("rated_at")
    return (
        first.withColumn("load_day", utc_day(F.col("loaded_at")))
        .withColumn("delay", delay)
        .groupBy("load_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late"),
            (F.max("delay") / 86400.0).alias("max_delay_days"),
            F.min("rated_at").alias("first_rated"),
        )
    )


def late_copy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC load day: re-delivered copies of rating ids that arrived that
    day and how long after the id's first load they came.

    Sizes the id-dedupe state of the weekly stream: if copies never come
    later than some bound, state older than that bound could be expired.
    Copies sharing an id and a load second are combined map-side before any
    shuffle, so an id re-delivered very often stays one small group per load.
    """
    loads = read_ratings(spark, base_dir).select("rating_id", F.unix_seconds("loaded_at").alias("t"))
    per_time = loads.groupBy("rating_id", "t").agg(F.count(F.lit(1)).alias("k"))
    first = per_time.groupBy("rating_id").agg(F.min("t").alias("t0"))
    copies = per_time.join(first, "rating_id").select(
        "rating_id",
        "t",
        (F.col("k") - F.when(F.col("t") == F.col("t0"), 1).otherwise(0)).alias("c"),
        ((F.col("t") - F.col("t0")) / 86400.0).alias("lag"),
    )
    c, lag = F.col("c"), F.col("lag")
    return (
        copies.where(c > 0)
        .groupBy(utc_day(F.timestamp_seconds("t")).alias("load_day"))
        .agg(
            F.sum(c).alias("copies"),
            F.count_distinct("rating_id").alias("ids"),
            F.coalesce(F.sum(F.when(lag > LATE_AFTER_SECONDS / 86400, c)), F.lit(0)).alias("late_copies"),
            (F.sum(c * lag) / F.sum(c)).alias("mean_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def stratified_rating_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seeded 10% rating-stratified sample flag of every usable rating."""
    usable = usable_ratings(read_ratings(spark, base_dir))
    return stratified_sample(usable, HOLDOUT_FRACTION, HOLDOUT_SEED).select("rating_id", "stratum", "sampled")


def holdout_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """dev / validation label of every usable rating (seven-key coverage)."""
    return prepared(spark, base_dir).holdout().select("rating_id", "split")


def quiz_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """dev / validation label checking only user and film coverage."""
    usable = usable_ratings(read_ratings(spark, base_dir))
    labelled = holdout_split(
        usable, HOLDOUT_FRACTION, HOLDOUT_SEED, ["movie_id", "user_id"], "dev", VALIDATION, uncovered="return"
    )
    return labelled.select("rating_id", "split")


def train_test_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """train / test label of each kept development row."""
    return prepared(spark, base_dir).train_test().select("rating_id", "split")


def labelled_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows labelled validation, train or test (dropped rows excluded)."""
    prep = prepared(spark, base_dir)
    return prep.validation().withColumn("split", F.lit(VALIDATION)).unionByName(prep.train_test())


def split_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the labelled splits partitioned by split, read them back and summarise."""
    ws = Workspace.create(spark, "split_snapshot")
    back = ws.write(labelled_splits(spark, base_dir), "splits", partition_by="split")
    return back.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("rating").alias("rating_sum"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
    )


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per split and rows whose user or film is unseen in the fitting rows."""
    prep = prepared(spark, base_dir)
    tt = prep.train_test()
    dropped = prep.dev().join(tt.select("rating_id"), "rating_id", "left_anti").withColumn("split", F.lit("dropped"))
    train = tt.where(F.col("split") == TRAIN)
    dev = prep.dev()

    def unseen(rows: DataFrame, pool: DataFrame) -> DataFrame:
        users = pool.select("user_id").distinct().withColumn("__u", F.lit(True))
        movies = pool.select("movie_id").distinct().withColumn("__m", F.lit(True))
        flagged = rows.select("split", "user_id", "movie_id").join(users, "user_id", "left").join(movies, "movie_id", "left")
        return flagged.groupBy("split").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("__u").isNull()).alias("unseen_users"),
            F.count_if(F.col("__m").isNull()).alias("unseen_movies"),
        )

    against_train = tt.where(F.col("split").isin(TRAIN, TEST)).select("split", "user_id", "movie_id").unionByName(
        dropped.select("split", "user_id", "movie_id")
    )
    validation = prep.validation().withColumn("split", F.lit(VALIDATION))
    return unseen(validation, dev).unionByName(unseen(against_train, train))
