"""Scalar expressions: title parsing, week rounding, UTF-8 repair, bins, line splitting."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from reelstats.functions.bins import bin_centre, bin_index
from reelstats.functions.text import repair_utf8, split_fields, title_name, title_year, trim_unicode
from reelstats.functions.time import nearest_sunday, utc_day
from reelstats.operators.features import genre_vocabulary, multi_hot_genres


def test_title_and_year(spark):
    cases = [
        ("A (1995)", "A", 1995),
        ("B (Le B) (1987)", "B (Le B)", 1987),
        ("C", "C", None),
        ("D ()", "D", None),
        ("E (2005-2007)", "E", 2005),
        ("F(1999)", "F(1999)", None),
        (" \tG ( 1990 ) ", "G", 1990),
        ("Été Ж 映画 (2001)", "Été Ж 映画", 2001),
        ('"Quoted" (1950)', '"Quoted"', 1950),
        ("H (19 95)", "H", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "title string")
    rows = df.select("title", title_name(F.col("title")).alias("n"), title_year(F.col("title")).alias("y")).collect()
    got = {r["title"]: (r["n"], r["y"]) for r in rows}
    for title, name, year in cases:
        assert got[title] == (name, year), title


def test_trim_unicode_keeps_inner_spaces(spark):
    df = spark.createDataFrame([("　 a b \t",)], "t string")
    assert df.select(trim_unicode(F.col("t"))).first()[0] == "a b"


def test_nearest_sunday(spark):
    utc = dt.timezone.utc
    cases = [
        (dt.datetime(2003, 1, 1, 11, 59, 59, tzinfo=utc), dt.date(2002, 12, 29)),
        (dt.datetime(2003, 1, 1, 12, 0, 0, tzinfo=utc), dt.date(2003, 1, 5)),
        (dt.datetime(2005, 12, 29, tzinfo=utc), dt.date(2006, 1, 1)),
        (dt.datetime(2006, 1, 1, tzinfo=utc), dt.date(2006, 1, 1)),
        (dt.datetime(1969, 12, 30, tzinfo=utc), dt.date(1969, 12, 28)),
    ]
    df = spark.createDataFrame([(int(t.timestamp()), d) for t, d in cases], "t long, d date")
    rows = df.select(nearest_sunday(F.col("t")).alias("w"), "d", F.year(nearest_sunday(F.col("t"))).alias("y")).collect()
    for r in rows:
        assert r["w"] == r["d"]
        assert r["y"] == r["d"].year


def test_week_rounding_ignores_session_time_zone(spark):
    t = int(dt.datetime(2003, 1, 1, 12, 0, tzinfo=dt.timezone.utc).timestamp())
    df = spark.createDataFrame([(t,)], "t long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(nearest_sunday(F.col("t"))).first()[0] == dt.date(2003, 1, 5)
        ts = spark.createDataFrame([(dt.datetime(2003, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert ts.select(utc_day(F.col("ts"))).first()[0] == dt.date(2003, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_utf8_repair_examples(spark):
    cases = ["436166E92078", "41EFBFBD42FF43", "0D", "", "EDA080", "F4908080", "C080", "F09F9880"]
    df = spark.createDataFrame([(bytes.fromhex(h),) for h in cases], "b binary")
    got = [bytes(r[0]).hex().upper() for r in df.select(repair_utf8(F.col("b"))).collect()]
    assert got[0] == "4361662078"
    assert got[1] == "41EFBFBD4243"
    assert got[2] == "0D"
    assert got[7] == "F09F9880"


def test_utf8_repair_matches_python_decoder(spark):
    rng = random.Random(7)
    pool = [b"a", b"\xc3\xa9", b"\xe2\x82\xac", b"\xf0\x9f\x98\x80", b"\xef\xbf\xbd", b"\r"]
    samples = []
    for _ in range(2000):
        parts = []
        for _ in range(rng.randint(0, 12)):
            if rng.random() < 0.4:
                parts.append(bytes([rng.randint(0x80, 0xFF)]))
            elif rng.random() < 0.2:
                parts.append(bytes([rng.randint(0, 255)]))
            else:
                parts.append(rng.choice(pool))
        samples.append(b"".join(parts))
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, b binary")
    got = {r["i"]: bytes(r["f"]) for r in df.select("i", repair_utf8(F.col("b")).alias("f")).collect()}
    for i, s in enumerate(samples):
        assert got[i] == s.decode("utf-8", errors="ignore").encode("utf-8"), s.hex()


def test_split_exactly_three_fields(spark):
    df = spark.createDataFrame([("2::x::y::z",), ("3::only",), ('4::"Open (2000)::C',), ("",)], "t string")
    rows = df.select(*[c.alias(f"f{i}") for i, c in enumerate(split_fields(F.col("t"), "::", 3))]).collect()
    assert [tuple(r) for r in rows] == [("2", "x", "y::z"), ("3", "only", ""), ("4", '"Open (2000)', "C"), ("", "", "")]


def test_histogram_bins(spark):
    df = spark.createDataFrame([(x,) for x in [3.1, 3.15, 3.25, 3.26, 3.35]], "x double")
    rows = df.groupBy(bin_centre(bin_index(F.col("x"), 0.1), 0.1).alias("c")).count().orderBy("c").collect()
    assert [(r["c"], r["count"]) for r in rows] == [(3.1, 2), (3.2, 1), (3.3, 2)]


def test_multi_hot_genres_flags_every_genre(spark):
    """Made-up films: no genres, an empty one, one named twice, and one whose name begins like another's."""
    rows = [(1, "Comedy|Drama"), (2, None), (3, ""), (4, "Dramatic|Comedy|Comedy")]
    films = spark.createDataFrame(rows, "movie_id long, genres string")
    names = genre_vocabulary(films)
    assert names == ["", "Comedy", "Drama", "Dramatic"]
    flags = multi_hot_genres(films, names)
    assert flags.columns == ["movie_id", "(empty)", "Comedy", "Drama", "Dramatic"]
    assert sorted(map(tuple, flags.collect())) == [(1, 0, 1, 1, 0), (2, 0, 0, 0, 0), (3, 1, 0, 0, 0), (4, 0, 1, 0, 1)]


def test_genres_that_differ_only_in_case_can_be_written(spark, scratch):
    """Made-up films: one genre in three spellings, one named like another column, and one like the empty genre's column."""
    rows = [(1, "Action|action"), (2, "ACTION"), (3, "Movie_ID|(empty)"), (4, "")]
    films = spark.createDataFrame(rows, "movie_id long, genres string")
    multi_hot_genres(films, genre_vocabulary(films)).write.parquet(f"{scratch}/flags")
    flags = spark.read.parquet(f"{scratch}/flags")
    assert flags.columns == ["movie_id", "(empty)", "(empty) (2)", "ACTION", "Action (2)", "Movie_ID (2)", "action (3)"]
    assert sorted(map(tuple, flags.collect())) == [(1, 0, 0, 0, 1, 0, 1), (2, 0, 0, 1, 0, 0, 0), (3, 0, 1, 0, 0, 1, 0), (4, 1, 0, 0, 0, 0, 0)]
