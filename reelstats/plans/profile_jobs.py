"""Descriptive profiles of the development set: counts, rankings, quantiles,
summaries and histograms.  Each takes (spark, folder of tables).

Every profile aggregates first and ranks or reshapes the small aggregated
table afterwards; nothing sorts the rating rows themselves except the
top-k preview, which Spark plans as a distributed take-ordered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.bins import bin_centre, bin_index
from reelstats.functions.time import days_since_epoch
from reelstats.operators.features import FEATURE_COLUMNS, with_review_week
from reelstats.operators.quantiles import exact_quantiles
from reelstats.operators.ratings import usable_ratings
from reelstats.operators.util import rank_over_ranges, scalar
from reelstats.plans.prepare import prepared
from reelstats.session import Workspace
from reelstats.sources.tables import read_ratings

DECILES = [round(i / 10, 1) for i in range(11)]
QUARTILES = [0.25, 0.5, 0.75]
# Genre names counted as text matches in the genre strings.
MENTIONED_GENRES = ["Drama", "Comedy", "Thriller", "Romance"]
TOP_FILMS = 10
TEXT_COLUMNS = {"title", "genres"}
DATE_COLUMNS = {"review_date"}


def _dev(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepared(spark, base_dir).dev()


def rank_rows(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """1-based position in ``order`` over a small aggregated table."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_by_count(df: DataFrame, count_col: str, tie: str, workspace: Workspace, name: str = "rank") -> DataFrame:
    """Rank by ``count_col`` descending, then ``tie`` ascending, so that ranges
    also cut between ties and a count that most rows share is spread."""
    return rank_over_ranges(df, [F.desc(count_col), F.asc(tie)], workspace, name)


def whole_vs_half_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    r = F.col("rating")
    whole = F.count_if(r.isin(1.0, 2.0, 3.0, 4.0, 5.0))
    half = F.count_if(r.isin(0.5, 1.5, 2.5, 3.5, 4.5))
    return _dev(spark, base_dir).agg(whole.alias("whole"), half.alias("half")).withColumn(
        "whole_more", F.col("whole") > F.col("half")
    )


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten development rows by film, user and rating id."""
    top = _dev(spark, base_dir).orderBy("movie_id", "user_id", "rating_id").limit(10)
    return rank_rows(top, F.col("movie_id"), F.col("user_id"), F.col("rating_id"), name="row_no").select(
        "row_no", *FEATURE_COLUMNS
    )


def _item_counts(dev: DataFrame) -> DataFrame:
    return dev.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.any_value("title").alias("title"))


def _rating_counts(dev: DataFrame) -> DataFrame:
    return dev.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def _one_decimal(x: Column) -> Column:
    return F.format_string("%.1f", x)


def top_items_and_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    dev = _dev(spark, base_dir)
    best = _item_counts(dev).agg(F.min_by(F.struct("movie_id", "title", "n"), F.struct(-F.col("n"), F.col("movie_id"))).alias("b"))
    movie = best.select(
        F.lit("movie").alias("part"),
        F.lit(1).alias("rank"),
        F.col("b.title").alias("label"),
        F.col("b.movie_id").cast("double").alias("value"),
        F.col("b.n").alias("n"),
    ).where(F.col("n").isNotNull())
    top = _rating_counts(dev).orderBy(F.desc("n"), F.desc("rating")).limit(5)
    ratings = rank_rows(top, F.desc("n"), F.desc("rating")).select(
        F.lit("rating").alias("part"), "rank", _one_decimal(F.col("rating")).alias("label"), F.col("rating").alias("value"), "n"
    )
    return movie.unionByName(ratings)


def genre_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = _dev(spark, base_dir).groupBy("genres").agg(F.count(F.lit(1)).alias("n"))
    return rank_rows(counts, F.desc("n"), F.col("genres").asc_nulls_last())


def quiz_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The descriptive questions about the development set, answers as text."""
    dev = _dev(spark, base_dir)
    r = F.col("rating")
    g = F.col("genres")
    main = dev.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(r == 0).alias("zeros"),
        F.count_if(r == 3).alias("threes"),
        F.count_distinct("movie_id").alias("movies"),
        F.count_distinct("user_id").alias("users"),
        *[F.coalesce(F.sum(F.regexp_count(g, F.lit(name))), F.lit(0)).alias(name.lower()) for name in MENTIONED_GENRES],
        F.count_if(r.isin(1.0, 2.0, 3.0, 4.0, 5.0)).alias("__whole"),
        F.count_if(r.isin(0.5, 1.5, 2.5, 3.5, 4.5)).alias("__half"),
    )
    top_movie = _item_counts(dev).agg(F.min_by("movie_id", F.struct(-F.col("n"), F.col("movie_id"))).alias("top_movie"))
    ranked = _rating_counts(dev).agg(
        F.array_sort(F.collect_list(F.struct(-F.col("n"), -F.col("rating"), F.col("rating")))).alias("__r")
    )
    top_ratings = ranked.select(
        F.array_join(F.transform(F.slice("__r", 1, 5), lambda s: _one_decimal(s["rating"])), ",").alias("top_ratings")
    )
    row = main.select("*", scalar(top_movie, "top_movie"), scalar(top_ratings, "top_ratings"))
    answers = [
        ("rows", F.col("rows")),
        ("columns", F.lit(len(FEATURE_COLUMNS))),
        ("zeros", F.col("zeros")),
        ("threes", F.col("threes")),
        ("movies", F.col("movies")),
        ("users", F.col("users")),
        *[(name.lower(), F.col(name.lower())) for name in MENTIONED_GENRES],
        ("top_movie", F.col("top_movie")),
        ("top_ratings", F.col("top_ratings")),
        ("whole_more", F.when(F.col("__whole") > F.col("__half"), "true").otherwise("false")),
    ]
    structs = [F.struct(F.lit(q).alias("question"), v.cast("string").alias("answer")) for q, v in answers]
    return row.select(F.inline(F.array(*structs)))


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    n = _dev(spark, base_dir).agg(F.count(F.lit(1)).alias("rows"))
    names = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name")) for i, c in enumerate(FEATURE_COLUMNS)]
    return n.select(F.inline(F.array(*names)), "rows", F.lit(len(FEATURE_COLUMNS)).alias("columns")).select(
        "position", "column_name", "rows", "columns"
    )


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dev(spark, base_dir).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
        F.count(F.lit(1)).alias("ratings"),
    )


def count_rating_value(spark: SparkSession, base_dir: str) -> DataFrame:
    r = F.col("rating")
    return _dev(spark, base_dir).agg(F.count_if(r == 0).alias("zeros"), F.count_if(r == 3).alias("threes"))


def _entity_means(dev: DataFrame, key: str) -> DataFrame:
    return dev.groupBy(key).agg(F.count(F.lit(1)).alias("n"), (F.sum("rating") / F.count(F.lit(1))).alias("mean_rating"))


def item_mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return _entity_means(_dev(spark, base_dir), "movie_id")


def user_mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return _entity_means(_dev(spark, base_dir), "user_id")


def most_rated_items(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = _item_counts(_dev(spark, base_dir))
    ws = Workspace.create(spark, "most_rated_items")
    return rank_by_count(counts, "n", "movie_id", ws).select(F.col("rank").cast("long"), "movie_id", "title", "n")


def rating_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_rows(_rating_counts(_dev(spark, base_dir)), F.desc("n"), F.desc("rating"))


def _value_counts(dev: DataFrame, col: str) -> DataFrame:
    counts = dev.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return rank_rows(counts, F.desc("n"), F.col(col).asc_nulls_last())


def release_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _value_counts(_dev(spark, base_dir), "item_year")


def item_age_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _value_counts(_dev(spark, base_dir), "item_age")


def _both_entity_means(dev: DataFrame) -> DataFrame:
    movie = _entity_means(dev, "movie_id").select(F.lit("movie").alias("entity"), "mean_rating")
    user = _entity_means(dev, "user_id").select(F.lit("user").alias("entity"), "mean_rating")
    return movie.unionByName(user)


def mean_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    means = _both_entity_means(_dev(spark, base_dir))
    return means.groupBy("entity", "mean_rating").agg(F.count(F.lit(1)).alias("entities"))


def column_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    dev = _dev(spark, base_dir)
    long = dev.select(
        F.inline(
            F.array(
                F.struct(F.lit("item_year").alias("column_name"), F.col("item_year").cast("double").alias("v")),
                F.struct(F.lit("item_age").alias("column_name"), F.col("item_age").cast("double").alias("v")),
            )
        )
    )
    return exact_quantiles(long, "v", DECILES, ["column_name"])


def mean_rating_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    return exact_quantiles(_both_entity_means(_dev(spark, base_dir)), "mean_rating", DECILES, ["entity"])


def column_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, quartiles, mean, max and nulls per column (text: nulls only)."""
    dev = _dev(spark, base_dir)
    numeric = [c for c in FEATURE_COLUMNS if c not in TEXT_COLUMNS]

    def as_double(c: str) -> Column:
        return (days_since_epoch(F.col(c)) if c in DATE_COLUMNS else F.col(c)).cast("double")

    long = dev.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), as_double(c).alias("v")) for c in numeric])))
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.min("v").alias("min"),
        F.avg("v").alias("mean"),
        F.max("v").alias("max"),
    )
    q = exact_quantiles(long, "v", QUARTILES, ["column_name"]).groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    kind = F.when(F.col("column_name").isin(*DATE_COLUMNS), "date").otherwise("number")
    nums = stats.join(q, "column_name", "left").withColumn("kind", kind)
    text = dev.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in sorted(TEXT_COLUMNS)]
    ).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in sorted(TEXT_COLUMNS)])),
        "rows",
    )
    null = F.lit(None).cast("double")
    text = text.select(
        "column_name", F.lit("text").alias("kind"), "rows", "nulls",
        *[null.alias(c) for c in ("min", "q1", "median", "mean", "q3", "max")],
    )
    cols = ["column_name", "kind", "rows", "nulls", "min", "q1", "median", "mean", "q3", "max"]
    return nums.select(*cols).unionByName(text.select(*cols))


def histogram(values: DataFrame, value: str, width: float, group: list[str] | None = None, keep_nulls: bool = False) -> DataFrame:
    """Counts per centred bin from the lowest to the highest occupied bin,
    empty interior bins included; optionally one null-centre row for nulls."""
    g = group or []
    binned = values.select(*g, bin_index(F.col(value), width).alias("__i"))
    counts = binned.where(F.col("__i").isNotNull()).groupBy(*g, "__i").agg(F.count(F.lit(1)).alias("n"))
    span = counts.groupBy(*g).agg(F.min("__i").alias("lo"), F.max("__i").alias("hi"))
    bins = span.select(*g, F.explode(F.sequence("lo", "hi")).alias("__i"))
    filled = bins.join(counts, [*g, "__i"], "left").select(
        *g, bin_centre(F.col("__i"), width).alias("centre"), F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )
    if keep_nulls:
        nulls = binned.where(F.col("__i").isNull()).groupBy(*g).agg(F.count(F.lit(1)).alias("n")).where("n > 0")
        filled = filled.unionByName(nulls.select(*g, F.lit(None).cast("double").alias("centre"), "n"))
    return filled


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram(_dev(spark, base_dir), "rating", 0.25)


def year_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram(_dev(spark, base_dir), "item_year", 1.0, keep_nulls=True)


def age_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram(_dev(spark, base_dir), "item_age", 1.0, keep_nulls=True)


def mean_rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram(_both_entity_means(_dev(spark, base_dir)), "mean_rating", 0.1, ["entity"])


def genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per single genre: count whole strings first, then split the few distinct strings."""
    per_string = _dev(spark, base_dir).groupBy("genres").agg(F.count(F.lit(1)).alias("m"))
    split = per_string.select(F.explode_outer(F.split(F.col("genres"), r"\|")).alias("genre"), "m")
    counts = split.groupBy("genre").agg(F.sum("m").alias("n"))
    return rank_rows(counts, F.desc("n"), F.col("genre").asc_nulls_last())


def genre_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    per_string = _dev(spark, base_dir).groupBy("genres").agg(F.count(F.lit(1)).alias("m"))
    sums = per_string.agg(
        *[F.coalesce(F.sum(F.regexp_count(F.col("genres"), F.lit(g)) * F.col("m")), F.lit(0)).alias(g) for g in MENTIONED_GENRES]
    )
    return sums.select(F.inline(F.array(*[F.struct(F.lit(g).alias("genre"), F.col(g).cast("long").alias("mentions")) for g in MENTIONED_GENRES])))


def approx_user_mean_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles of per-user means (rank error far below 1% of users);
    the end points are the exact minimum and maximum."""
    usable = usable_ratings(read_ratings(spark, base_dir))
    means = usable.groupBy("user_id").agg(F.avg("rating").alias("m"))
    agg = means.agg(
        F.percentile_approx("m", DECILES, 10000).alias("q"), F.min("m").alias("lo"), F.max("m").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    exploded = agg.select(F.posexplode("q").alias("i", "v"), "lo", "hi", "n")
    p = F.element_at(F.array(*[F.lit(x) for x in DECILES]), F.col("i") + 1)
    value = F.when(F.col("i") == 0, F.col("lo")).when(F.col("i") == len(DECILES) - 1, F.col("hi")).otherwise(F.col("v"))
    return exploded.select(p.alias("p"), value.alias("value"), "n")


def exact_user_mean_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact deciles of per-user mean ratings over all usable ratings, each user
    once, linearly interpolated; the exact counterpart of the approximate job.

    Found by distributed rank selection, so no task ever holds all users'
    means: only a few bucket counts per decile reach the driver.
    """
    usable = usable_ratings(read_ratings(spark, base_dir))
    means = usable.groupBy("user_id").agg(F.avg("rating").alias("m"))
    q = exact_quantiles(means, "m", DECILES)
    n = means.agg(F.count(F.lit(1)).alias("n"))
    return q.select("p", "value", scalar(n, "n"))


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per review year: exact rating count, HyperLogLog++ estimates of users and films."""
    usable = with_review_week(usable_ratings(read_ratings(spark, base_dir)))
    return usable.groupBy("review_year").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.approx_count_distinct("user_id", 0.01).alias("users"),
        F.approx_count_distinct("movie_id", 0.01).alias("movies"),
    )


def profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All descriptive profiles as one long table (section, label, value, n).

    ``value`` is the measured or counted value where it is a number, ``n`` the
    rows (or films and users) behind it; what a profile does not have is null.
    Films are listed up to the ``TOP_FILMS`` most rated.
    """
    none = F.lit(None)

    def section(name: str, profile: DataFrame, label: Column, value: Column = none, n: Column = none) -> DataFrame:
        return profile.select(
            F.lit(name).alias("section"), label.cast("string").alias("label"), value.cast("double").alias("value"), n.cast("long").alias("n")
        )

    def at(key: str, place: str) -> Column:
        return F.concat_ws("@", F.col(key), F.col(place).cast("string"))

    n = F.col("n")
    totals = distinct_counts(spark, base_dir).unpivot([], ["users", "movies", "ratings"], "what", "n")
    columns = column_summary(spark, base_dir)
    summary = columns.unpivot(
        ["column_name", "rows"], ["min", "q1", "median", "mean", "q3", "max"], "statistic", "value"
    )
    films = _item_counts(_dev(spark, base_dir)).orderBy(F.desc("n"), "movie_id").limit(TOP_FILMS)
    sections = [
        section("distinct_counts", totals, F.col("what"), n=n),
        section("column_summary", summary.where("value IS NOT NULL"), at("column_name", "statistic"), F.col("value"), F.col("rows")),
        section("column_nulls", columns, F.col("column_name"), n=F.col("nulls")),
        section("top_films", films, F.col("title"), F.col("movie_id"), n),
        section("rating_value_counts", rating_value_counts(spark, base_dir), _one_decimal(F.col("rating")), F.col("rating"), n),
        section("release_year_counts", release_year_counts(spark, base_dir), F.col("item_year"), F.col("item_year"), n),
        section("item_age_counts", item_age_counts(spark, base_dir), F.col("item_age"), F.col("item_age"), n),
        section("genre_counts", genre_counts(spark, base_dir), F.col("genre"), n=n),
        section("genre_strings", genre_rank(spark, base_dir), F.col("genres"), n=n),
        section("genre_mentions", genre_mentions(spark, base_dir), F.col("genre"), n=F.col("mentions")),
        section("mean_rating_counts", mean_rating_counts(spark, base_dir), F.col("entity"), F.col("mean_rating"), F.col("entities")),
        section("column_deciles", column_deciles(spark, base_dir), at("column_name", "p"), F.col("value")),
        section("mean_rating_deciles", mean_rating_deciles(spark, base_dir), at("entity", "p"), F.col("value")),
        section("rating_histogram", rating_histogram(spark, base_dir), F.col("centre"), F.col("centre"), n),
        section("year_histogram", year_histogram(spark, base_dir), F.col("centre"), F.col("centre"), n),
        section("age_histogram", age_histogram(spark, base_dir), F.col("centre"), F.col("centre"), n),
        section("mean_rating_histogram", mean_rating_histogram(spark, base_dir), at("entity", "centre"), F.col("centre"), n),
    ]
    return reduce(DataFrame.unionByName, sections)
