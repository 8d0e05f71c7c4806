"""Every job that has reference SQL gives the same rows as DuckDB running it."""

from __future__ import annotations

import pytest
from given_tables import data_dir
from oracle_compare import compare, duck

from reelstats.plans import feature_jobs as fj
from reelstats.plans import feature_sql, ingest_sql, model_sql, profile_sql
from reelstats.plans import ingest_jobs as ij
from reelstats.plans import model_jobs as mj
from reelstats.plans import profile_jobs as pj

CASES = {
    "nested_model_scores": (mj.nested_model_scores, model_sql.NESTED_MODEL_SCORES_SQL),
    "final_holdout": (mj.final_holdout, model_sql.FINAL_HOLDOUT_SQL),
    "objective_report": (mj.objective_report, model_sql.OBJECTIVE_REPORT_SQL),
    "rmse_mean_baseline": (mj.rmse_mean_baseline, model_sql.RMSE_MEAN_BASELINE_SQL),
    "predict_ratings": (mj.predict_ratings, model_sql.PREDICT_RATINGS_SQL),
    "model_snapshot_roundtrip": (mj.model_snapshot_roundtrip, model_sql.MODEL_SNAPSHOT_ROUNDTRIP_SQL),
    "fit_effects": (mj.fit_effects_table, model_sql.FIT_EFFECTS_SQL),
    "residual_effect": (mj.residual_effect, model_sql.RESIDUAL_EFFECT_SQL),
    "single_effects": (mj.single_effects, model_sql.SINGLE_EFFECTS_SQL),
    "score_candidates": (mj.score_candidates_round, model_sql.SCORE_CANDIDATES_SQL),
    "parse_movie_titles": (fj.parse_movie_titles, feature_sql.PARSE_MOVIE_TITLES_SQL),
    "week_round_reviews": (fj.week_round_reviews, feature_sql.WEEK_ROUND_REVIEWS_SQL),
    "enrich_ratings": (fj.enrich_ratings, feature_sql.ENRICH_RATINGS_SQL),
    "user_frequency": (fj.user_frequency, feature_sql.USER_FREQUENCY_SQL),
    "item_frequency": (fj.item_frequency, feature_sql.ITEM_FREQUENCY_SQL),
    "explode_genres": (fj.explode_movie_genres, feature_sql.EXPLODE_GENRES_SQL),
    "global_mean": (fj.global_mean, feature_sql.GLOBAL_MEAN_SQL),
    "late_arrivals": (fj.late_arrivals, feature_sql.LATE_ARRIVALS_SQL),
    "late_copy_report": (fj.late_copy_report, feature_sql.LATE_COPY_REPORT_SQL),
    "stratified_sample": (fj.stratified_rating_sample, feature_sql.STRATIFIED_SAMPLE_SQL),
    "holdout_split": (fj.holdout_labels, feature_sql.HOLDOUT_SPLIT_SQL),
    "quiz_holdout_split": (fj.quiz_holdout_split, feature_sql.QUIZ_HOLDOUT_SPLIT_SQL),
    "train_test_split": (fj.train_test_labels, feature_sql.TRAIN_TEST_SPLIT_SQL),
    "split_snapshot": (fj.split_snapshot, feature_sql.SPLIT_SNAPSHOT_SQL),
    "split_summary": (fj.split_summary, feature_sql.SPLIT_SUMMARY_SQL),
    "load_rating_lines": (ij.load_rating_lines, ingest_sql.LOAD_RATING_LINES_SQL),
    "reject_rating_lines": (ij.reject_rating_lines, ingest_sql.REJECT_RATING_LINES_SQL),
    "merge_rating_lines": (ij.merge_rating_lines, ingest_sql.MERGE_RATING_LINES_SQL),
}
PROFILES = {
    "whole_vs_half_stars": pj.whole_vs_half_stars,
    "preview_rows": pj.preview_rows,
    "top_items_and_ratings": pj.top_items_and_ratings,
    "genre_rank": pj.genre_rank,
    "quiz_answers": pj.quiz_answers,
    "table_shape": pj.table_shape,
    "distinct_counts": pj.distinct_counts,
    "count_rating_value": pj.count_rating_value,
    "item_mean_rating": pj.item_mean_rating,
    "user_mean_rating": pj.user_mean_rating,
    "most_rated_items": pj.most_rated_items,
    "rating_value_counts": pj.rating_value_counts,
    "release_year_counts": pj.release_year_counts,
    "item_age_counts": pj.item_age_counts,
    "mean_rating_counts": pj.mean_rating_counts,
    "column_deciles": pj.column_deciles,
    "mean_rating_deciles": pj.mean_rating_deciles,
    "exact_user_mean_deciles": pj.exact_user_mean_deciles,
    "column_summary": pj.column_summary,
    "rating_histogram": pj.rating_histogram,
    "year_histogram": pj.year_histogram,
    "age_histogram": pj.age_histogram,
    "mean_rating_histogram": pj.mean_rating_histogram,
    "genre_counts": pj.genre_counts,
    "genre_mentions": pj.genre_mentions,
}
CASES.update({name: (fn, profile_sql.ORACLE[name]) for name, fn in PROFILES.items()})


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    ok, msg = compare(job(spark, folder), con, sql)
    assert ok, msg
