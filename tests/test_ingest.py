"""Delivered lines, catalogue updates, merges and zip exports, checked against
plain-Python brute force on rows the tests build (all made up for the tests)."""

from __future__ import annotations

import io
import random
import re
import zipfile

import duckdb
import pytest
from pyspark.sql import functions as F
from reelstats.plans.ingest_jobs import archive_to_final_rmse
from reelstats.plans.model_sql import FINAL_HOLDOUT_SQL
from reelstats.sources.archives import unpack_archives
from reelstats.sources.movie_lines import classify_movie_lines

# Invented delivery lines, valid and broken on purpose.
RATING_LINES = [
    "1::2::4::1230768000",
    "1::2::4.0::1230768000",
    " 3 ::\t4\t:: 3.5 ::1230768001",
    "5::6::4,5::1230768002",
    "5::6::NaN::1230768002",
    "5::6::4.25::1230768002",
    "5::6::0::1230768002",
    "5::6::5.5::1230768002",
    "5::6::-1::1230768002",
    "5::6::+4::1230768002",
    "x5::6::4::1230768002",
    "5::6x::4::1230768002",
    "5::6::4::1230768002000",
    "5::6::4",
    "5::6::4::1::2",
    "",
    "99999999999999999999::6::4::1",
    "7::8::5.00::0",
    "7::8::.5::1",
]


def _python_valid(line: str):
    parts = line.split("::")
    if line == "" or len(parts) != 4:
        return None
    u, m, r, t = (p.strip(" \t") for p in parts)
    if not re.fullmatch(r"[0-9]+", u) or int(u) >= 2**63:
        return None
    if not re.fullmatch(r"[0-9]+", m) or int(m) >= 2**63:
        return None
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", r):
        return None
    v = float(r)
    if not (0.5 <= v <= 5.0 and v * 2 == int(v * 2)):
        return None
    if not re.fullmatch(r"[0-9]{1,10}", t):
        return None
    return (int(u), int(m), v, int(t))


# Invented catalogue lines, some with broken bytes on purpose.
MOVIE_LINES = [
    b"10::Alpha (1999)::Drama",
    b"11\xe9::Beta (2000)::Comedy",
    b"12::Gamma \xef\xbf\xbd (2001)::Action\r",
    b"13::Delta (2002)",
    b"14::Eps::x::y|z",
    b"",
    b"m15::Zeta::Drama",
    b"16::::Drama",
    b"17::Caf\xc3\xa9 (1990)::Drama\r\r",
]


def _python_movie(raw: bytes):
    text = raw.decode("utf-8", errors="ignore")
    if text.endswith("\r"):
        text = text[:-1]
    parts = text.split("::", 2)
    parts += [""] * (3 - len(parts))
    ident, title, genres = parts
    if not re.fullmatch(r"[0-9]+", ident) or title == "":
        return None
    return (int(ident), title, genres, len(text.encode()) != len(raw.decode("utf-8", errors="ignore").encode()) or raw != raw.decode("utf-8", errors="ignore").encode())


def test_movie_line_parsing(spark):
    df = spark.createDataFrame([("f", i + 1, b) for i, b in enumerate(MOVIE_LINES)], "file string, line_no long, raw binary")
    rows = {r["line_no"]: r for r in classify_movie_lines(df).collect()}
    for i, raw in enumerate(MOVIE_LINES):
        want = _python_movie(raw)
        r = rows[i + 1]
        if want is None:
            assert not r["valid"], raw
        else:
            assert r["valid"], raw
            assert (r["movie_id"], r["title"], r["genres"]) == want[:3]
            assert r["repaired"] == (raw != raw.decode("utf-8", errors="ignore").encode())
    assert rows[3]["title"] == "Gamma � (2001)"
    assert rows[5]["genres"] == "x::y|z"
    assert rows[9]["genres"] == "Drama\r"


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_archive_unpack_round_trip(spark):
    ratings = b"1::10::4::1000\n2::10::3.5\n3::11::5::3000\n"
    movies = '10::Film (1999)::Drama\n11::"Open (2000)::Comedy::Extra\n12::Ça va (2001)::Drama'.encode()
    archives = spark.createDataFrame(
        [
            ("landing/a.zip", _zip({"export/README.txt": b"x", "export/ratings.dat": ratings, "export/movies.dat": movies})),
            ("landing/b.zip", _zip({"export/ratings.dat": b"", "export/movies.dat": b"1::A::B\n"})),
        ],
        "path string, content binary",
    )
    lines = {(r["path"], r["member"], r["line_no"]): r["line"] for r in unpack_archives(archives).collect()}
    assert lines[("landing/a.zip", "export/ratings.dat", 2)] == "2::10::3.5"
    assert ("landing/a.zip", "export/ratings.dat", 4) not in lines
    assert lines[("landing/a.zip", "export/movies.dat", 3)] == "12::Ça va (2001)::Drama"
    assert ("landing/a.zip", "export/README.txt", 1) not in lines
    assert sum(1 for k in lines if k[0] == "landing/b.zip") == 1


def test_blocks_of_any_size_give_the_same_lines(spark):
    # Made-up members: empty lines, a broken byte, letters of several bytes, a line longer than a block, no last line feed.
    members = [b"", b"\n", b"a\n\n\nb", "é\nÇa va\n".encode(), b"x\xe9\ny" + b"z" * 50 + b"\n\n"]
    archives = spark.createDataFrame([(f"{i}.zip", _zip({"export/ratings.dat": data})) for i, data in enumerate(members)], "path string, content binary")
    want = []
    for i, data in enumerate(members):
        lines = data.split(b"\n")
        lines = lines[:-1] if lines[-1] == b"" else lines
        want += [(f"{i}.zip", no, line.decode("utf-8", errors="replace")) for no, line in enumerate(lines, 1)]
    for size in (1, 7, 1000):
        found = unpack_archives(archives, block_bytes=size).select("path", "line_no", "line").collect()
        assert sorted(map(tuple, found)) == sorted(want)


def test_main_job_scores_each_archive_as_a_data_set_of_its_own(spark, scratch):
    """Two made-up exports with held-out rows; the expected scores come from reference SQL over each export's rows."""
    rng, contents, want = random.Random(5), [], {}
    for name, users in (("a.zip", 30), ("b.zip", 45)):
        films = [(m, f"Film {m} ({1990 + m % 3})", "Drama" if m % 2 else "Comedy") for m in range(8)]
        rows = [(u, m, rng.randint(1, 10) / 2, 1_000_000_000 + rng.randint(0, 9) * 1000) for u in range(users) for m in range(8)]
        lines = ["::".join(map(str, r)) for r in rows]
        data = {"export/ratings.dat": "\n".join([*lines, "1::2::3"]).encode(), "export/movies.dat": "\n".join("::".join(map(str, f)) for f in films).encode()}
        contents.append((name, _zip(data)))
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.execute("CREATE TABLE ratings (rating_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT)")
        con.execute("CREATE TABLE movies (movie_id BIGINT, title VARCHAR, genres VARCHAR)")
        con.executemany("INSERT INTO ratings VALUES (?, ?, ?, ?, ?)", [(i, *r) for i, r in enumerate(rows, 1)])
        con.executemany("INSERT INTO movies VALUES (?, ?, ?)", films)
        want[name] = (len(rows), 1, *con.sql(FINAL_HOLDOUT_SQL).fetchall()[0])
    spark.createDataFrame(contents, "path string, content binary").write.parquet(f"{scratch}/archives.parquet")
    found = {r["path"]: tuple(r)[1:] for r in archive_to_final_rmse(spark, scratch).collect()}
    assert found.keys() == want.keys() and all(w[2] > 0 for w in want.values())
    for name, scores in want.items():
        assert found[name] == pytest.approx(scores, abs=1e-9)


def test_each_archive_unpacks_in_its_own_task(spark):
    archives = spark.createDataFrame(
        [(f"landing/{i}.zip", _zip({"export/ratings.dat": f"{i}::1::4::100\n".encode()})) for i in range(5)],
        "path string, content binary",
    )
    placed = unpack_archives(archives).select("path", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(placed) == 5
    assert len({r["task"] for r in placed}) == 5


def test_prepared_data_follows_a_table_behind_a_url(spark, scratch):
    from reelstats.plans.feature_jobs import enrich_ratings

    spark.createDataFrame([(1, "A (1999)", "Drama")], "movie_id long, title string, genres string").write.parquet(f"{scratch}/movies.parquet")
    rows = [(i, i, 1, 4.0, 1_000_000_000 + i) for i in range(40)]
    for n in (40, 7):
        table = spark.createDataFrame(rows[:n], "rating_id long, user_id long, movie_id long, rating double, rated_at long")
        table.selectExpr("*", "timestamp_seconds(rated_at) AS loaded_at").write.mode("overwrite").parquet(f"{scratch}/ratings.parquet")
        assert enrich_ratings(spark, f"file://{scratch}").count() == n
