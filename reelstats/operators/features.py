"""Feature pipeline: film titles and years, week-rounded review time, film age,
user and film activity, and genre reshaping.

Every operator takes ``group`` columns naming independent data sets (for
instance one per zip export); counts and joins then stay within a data set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import title_name, title_year
from reelstats.functions.time import nearest_sunday
from reelstats.operators.effects import FOLD_ABOVE_BYTES, lookup_table
from reelstats.operators.util import spread_join
from reelstats.session import Workspace

FEATURE_COLUMNS = [
    "rating_id",
    "user_id",
    "movie_id",
    "rating",
    "rated_at",
    "title",
    "genres",
    "item_year",
    "review_date",
    "review_year",
    "item_age",
    "user_freq",
    "item_freq",
]

# Feature keys of the additive model, in the order the effects are fitted.
MODEL_KEYS = ["movie_id", "user_id", "item_freq", "item_age", "item_year", "user_freq", "genres"]

# Keys that follow from the film alone, or from the user alone.
KEYS_TOGETHER = [["movie_id", "item_freq", "item_year", "genres"], ["user_id", "user_freq"]]


def parse_titles(movies: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per film: ``name`` (title without the year bracket, trimmed) and ``item_year``."""
    return movies.select(
        *group,
        "movie_id",
        title_name(F.col("title")).alias("name"),
        title_year(F.col("title")).alias("item_year"),
    )


def with_review_week(ratings: DataFrame) -> DataFrame:
    """Add ``review_date`` (nearest Sunday, UTC) and ``review_year`` (its year)."""
    week = nearest_sunday(F.col("rated_at"))
    return ratings.withColumn("review_date", week).withColumn("review_year", F.year("review_date"))


def entity_counts(ratings: DataFrame, key: str, name: str, group: Sequence[str] = ()) -> DataFrame:
    """Rows per key value; partial aggregation keeps a hot key cheap."""
    return ratings.groupBy(*group, key).agg(F.count(F.lit(1)).alias(name))


def with_frequency(ratings: DataFrame, key: str, name: str, group: Sequence[str] = ()) -> DataFrame:
    """Attach the number of rows sharing ``key`` to every row.

    Aggregate-then-join rather than a window: a window would send every row of
    a hot key (one film holds a tenth of the table) to a single task, while
    the aggregate is combined map-side and the join back splits such a key.
    """
    return spread_join(ratings, entity_counts(ratings, key, name, group), [*group, key], name, "rating_id")


def enrich(ratings: DataFrame, movies: DataFrame, group: Sequence[str] = (), workspace: Workspace | None = None) -> DataFrame:
    """Build the denormalised feature table of ``ratings`` (already cleaned).

    Titles are parsed, and a film's frequency counted, once per film before the
    join, not once per rating.  ``ratings`` is read for the counts too, so pass a written table.
    Users are joined before films: a shuffle for them then carries no titles.

    With a ``workspace``, the tables of users and films are written there first,
    and broadcast unless they are large, so the ratings aren't shuffled for them.
    """
    base = ratings.select(*group, "rating_id", "user_id", "movie_id", "rating", "rated_at")
    items = movies.select(
        *group, "movie_id", title_name(F.col("title")).alias("title"), title_year(F.col("title")).alias("item_year"), "genres"
    )
    users = entity_counts(base, "user_id", "user_freq", group)
    films = entity_counts(base, "movie_id", "item_freq", group).join(items, [*group, "movie_id"], "left")
    small = False
    if workspace:
        workspace.write(users, "users-rated")
        workspace.write(films, "films-rated")
        users, films = lookup_table(workspace, "users-rated"), lookup_table(workspace, "films-rated")
        small = workspace.size_bytes("films-rated") <= FOLD_ABOVE_BYTES
    joined = base.join(users, [*group, "user_id"], "left")
    if small:
        joined = joined.join(films, [*group, "movie_id"], "left")
    else:
        joined = spread_join(joined, films, [*group, "movie_id"], "item_freq", "rating_id")
    timed = with_review_week(joined).withColumn("item_age", F.col("review_year") - F.col("item_year"))
    return timed.select(*group, *FEATURE_COLUMNS)


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per '|'-separated genre element, with its 1-based position.

    Null genres give one row (position 1, null genre); elements are neither
    trimmed nor case-folded.
    """
    parts = F.split(F.col("genres"), r"\|")
    return movies.select("movie_id", F.posexplode_outer(parts).alias("pos", "genre")).select(
        "movie_id", (F.coalesce(F.col("pos"), F.lit(0)) + 1).cast("int").alias("position"), "genre"
    )


def genre_vocabulary(df: DataFrame) -> list[str]:
    """Distinct genre elements of ``df.genres``, alphabetical; they become column names.

    The distinct genre strings are aggregated first (map-side, so rating rows
    are never exploded), then split; only the distinct names reach the driver.
    """
    names = df.select("genres").distinct().select(F.explode(F.split(F.col("genres"), r"\|")).alias("genre"))
    return sorted(r["genre"] for r in names.distinct().collect())


def genre_columns(vocabulary: Sequence[str], others: Sequence[str] = ()) -> list[str]:
    """A column name for each genre; an empty one is named ``(empty)``.

    Tables can't hold names that differ only in case: a genre whose name an
    earlier genre or one of the ``others`` has gets a number, as in ``action (2)``.
    """
    taken, names = {c.lower() for c in others}, []
    for genre in vocabulary:
        name, number = genre or "(empty)", 1
        while name.lower() in taken:
            number += 1
            name = f"{genre or '(empty)'} ({number})"
        taken.add(name.lower())
        names.append(name)
    return names


def multi_hot_genres(df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Replace ``genres`` with one 0/1 int column per vocabulary entry.

    A pure projection: the row count is unchanged and the facts are not
    shuffled.  Columns are alphabetical and named by ``genre_columns``.
    Null genres give 0 in every column.
    """
    parts = F.split(F.col("genres"), r"\|")
    others = [c for c in df.columns if c != "genres"]
    flags = [
        F.coalesce(F.array_contains(parts, g), F.lit(False)).cast("int").alias(name)
        for g, name in zip(vocabulary, genre_columns(vocabulary, others), strict=True)
    ]
    return df.select(*others, *flags)
