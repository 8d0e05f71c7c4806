"""Profiles on small rows whose results are worked out by hand or in plain Python."""

from __future__ import annotations

from given_tables import data_dir

from reelstats.plans.profile_jobs import histogram, profile_report, rank_by_count
from reelstats.session import Workspace


def test_rank_by_count_spreads_ties_and_keeps_order(spark, scratch):
    rows = [(i, 1 if i % 10 else i) for i in range(1, 501)]  # nine tenths share one count
    ranked = rank_by_count(spark.createDataFrame(rows, "id long, n long"), "n", "id", Workspace(spark, scratch)).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r["id"], r["n"]) for r in sorted(ranked, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in ranked) == list(range(1, 501))


def test_histogram_has_a_null_row_only_for_nulls(spark):
    def bins(values):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        return {(r["centre"], r["n"]) for r in histogram(df, "v", 1.0, keep_nulls=True).collect()}

    assert bins([1.0, 1.0, 3.0]) == {(1.0, 2), (2.0, 0), (3.0, 1)}
    assert bins([1.0, None, None]) == {(1.0, 1), (None, 2)}
    assert bins([]) == set()


def test_report_agrees_with_itself(spark):
    rows = profile_report(spark, data_dir("sf0.001")).collect()
    by_section: dict[str, list] = {}
    for r in rows:
        by_section.setdefault(r["section"], []).append(r)
    assert len(by_section) == 17
    total = next(r["n"] for r in by_section["distinct_counts"] if r["label"] == "ratings")
    assert total > 0
    for name in ("rating_value_counts", "release_year_counts", "genre_strings", "rating_histogram", "year_histogram", "age_histogram"):
        assert sum(r["n"] for r in by_section[name]) == total, name
    assert len(by_section["top_films"]) == 10
