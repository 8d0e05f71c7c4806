"""Decoding, repair and splitting of delivered catalogue lines ``movie_id::title::genres``.

Bytes that are not part of a well-formed UTF-8 sequence are deleted (a real
U+FFFD character stays), one trailing carriage return is removed, and the text
is split into exactly three fields: surplus separators stay in the last field,
missing fields are empty.  A line becomes a film row when its first field is a
non-empty digit string and its title is non-empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import repair_utf8, split_fields, strip_one_trailing_cr

FILM_COLUMNS = ["movie_id", "title", "genres"]


def repair_lines(lines: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Add ``fixed`` (repaired bytes) and ``removed`` (bytes deleted)."""
    fixed = repair_utf8(F.col(raw_col))
    return lines.withColumn("fixed", fixed).withColumn(
        "removed", (F.octet_length(F.col(raw_col)) - F.octet_length(F.col("fixed"))).cast("int")
    )


def classify_movie_lines(lines: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Add movie_id, title, genres, ``repaired`` and ``valid`` to every line."""
    repaired = repair_lines(lines, raw_col)
    text = strip_one_trailing_cr(F.col("fixed").cast("string"))
    ident, title, genres = split_fields(text, "::", 3)
    movie_id = F.when(ident.rlike(r"^[0-9]+\z"), ident).try_cast("long")
    return repaired.select(
        "*",
        movie_id.alias("movie_id"),
        title.alias("title"),
        genres.alias("genres"),
        (F.col("removed") > 0).alias("repaired"),
        (movie_id.isNotNull() & (title != "")).alias("valid"),
    )


def split_film_text(text_col: str = "line") -> list:
    """movie_id (digits only, else null), title and genres of a ``::`` line."""
    ident, title, genres = split_fields(F.col(text_col), "::", 3)
    movie_id = F.when(ident.rlike(r"^[0-9]+\z"), ident).try_cast("long")
    return [movie_id.alias("movie_id"), title.alias("title"), genres.alias("genres")]
