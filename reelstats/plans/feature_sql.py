"""Reference SQL (DuckDB dialect) for the jobs of ``feature_jobs``."""

from __future__ import annotations

from reelstats.plans.prepare_sql import (
    ENRICHED_CTE,
    FEATURE_COLUMNS_SQL,
    ITEMS_CTE,
    PREPARED_CTES,
    REVIEW_DATE_SQL,
    USABLE_CTE,
    covered_sql,
    sample_ctes,
)

PARSE_MOVIE_TITLES_SQL = f"""WITH {ITEMS_CTE}
SELECT movie_id, title AS name, item_year FROM items"""

WEEK_ROUND_REVIEWS_SQL = f"""WITH ids AS (SELECT DISTINCT rating_id, rated_at FROM ratings),
w AS (SELECT rating_id, {REVIEW_DATE_SQL} AS review_date FROM ids)
SELECT rating_id, review_date, CAST(year(review_date) AS INTEGER) AS review_year FROM w"""

ENRICH_RATINGS_SQL = f"""WITH {ENRICHED_CTE}
SELECT {FEATURE_COLUMNS_SQL} FROM enriched"""

USER_FREQUENCY_SQL = f"""WITH {USABLE_CTE}
SELECT rating_id, user_id, count(*) OVER (PARTITION BY user_id) AS user_freq FROM usable"""

ITEM_FREQUENCY_SQL = f"""WITH {USABLE_CTE}
SELECT rating_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS item_freq FROM usable"""

EXPLODE_GENRES_SQL = """SELECT movie_id, CAST(t.pos AS INTEGER) AS position, t.genre
FROM movies, unnest(string_split(genres, '|')) WITH ORDINALITY AS t(genre, pos)
WHERE genres IS NOT NULL
UNION ALL SELECT movie_id, 1, NULL FROM movies WHERE genres IS NULL"""

GLOBAL_MEAN_SQL = f"""WITH {USABLE_CTE}
SELECT count(*) AS n, avg(rating) AS mean_rating FROM usable"""

LATE_ARRIVALS_SQL = """WITH firsts AS (
    SELECT rating_id, CAST(floor(epoch(min(loaded_at))) AS BIGINT) AS loaded, min(rated_at) AS rated_at
    FROM ratings GROUP BY rating_id
),
d AS (
    SELECT DATE '1970-01-01' + CAST(floor(loaded / 86400) AS INTEGER) AS load_day, loaded - rated_at AS delay, rated_at
    FROM firsts
)
SELECT load_day, count(*) AS rows, count(*) FILTER (WHERE delay > 604800) AS late,
    max(delay) / 86400.0 AS max_delay_days, min(rated_at) AS first_rated
FROM d GROUP BY load_day"""

LATE_COPY_REPORT_SQL = """WITH per_time AS (
    SELECT rating_id, CAST(floor(epoch(loaded_at)) AS BIGINT) AS t, count(*) AS k FROM ratings GROUP BY rating_id, t
),
firsts AS (SELECT rating_id, min(t) AS t0 FROM per_time GROUP BY rating_id),
copies AS (
    SELECT p.rating_id, p.t, k - CASE WHEN p.t = f.t0 THEN 1 ELSE 0 END AS c, (p.t - f.t0) / 86400.0 AS lag
    FROM per_time p JOIN firsts f USING (rating_id)
)
SELECT DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS load_day, sum(c) AS copies,
    count(DISTINCT rating_id) AS ids, coalesce(sum(c) FILTER (WHERE lag > 7), 0) AS late_copies,
    sum(c * lag) / sum(c) AS mean_lag_days, max(lag) AS max_lag_days
FROM copies WHERE c > 0 GROUP BY load_day"""

STRATIFIED_SAMPLE_SQL = f"""WITH {USABLE_CTE},
{sample_ctes("s", "usable", 0.1, 1)}
SELECT rating_id, stratum, sampled FROM s"""

HOLDOUT_SPLIT_SQL = f"""WITH {PREPARED_CTES}
SELECT rating_id, split FROM holdout"""

QUIZ_HOLDOUT_SPLIT_SQL = f"""WITH {USABLE_CTE},
{sample_ctes("s", "usable", 0.1, 1)},
kept AS (SELECT * FROM s WHERE NOT sampled)
SELECT rating_id,
    CASE WHEN sampled AND {covered_sql("x", "kept", ["movie_id", "user_id"])} THEN 'validation' ELSE 'dev' END AS split
FROM s x"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {PREPARED_CTES}
SELECT rating_id, split FROM train_test"""

SPLIT_SNAPSHOT_SQL = f"""WITH {PREPARED_CTES},
labelled AS (
    SELECT {FEATURE_COLUMNS_SQL}, 'validation' AS split FROM validation
    UNION ALL SELECT {FEATURE_COLUMNS_SQL}, split FROM train_test
)
SELECT split, count(*) AS rows, sum(rating) AS rating_sum, count(DISTINCT user_id) AS users,
    count(DISTINCT movie_id) AS movies
FROM labelled GROUP BY split"""

SPLIT_SUMMARY_SQL = f"""WITH {PREPARED_CTES},
dropped AS (SELECT * FROM dev WHERE rating_id NOT IN (SELECT rating_id FROM train_test)),
labelled AS (
    SELECT 'validation' AS split, user_id, movie_id,
        user_id NOT IN (SELECT user_id FROM dev) AS nu, movie_id NOT IN (SELECT movie_id FROM dev) AS nm
    FROM validation
    UNION ALL
    SELECT split, user_id, movie_id,
        user_id NOT IN (SELECT user_id FROM train), movie_id NOT IN (SELECT movie_id FROM train)
    FROM (SELECT split, user_id, movie_id FROM train_test UNION ALL SELECT 'dropped', user_id, movie_id FROM dropped)
)
SELECT split, count(*) AS rows, count(*) FILTER (WHERE nu) AS unseen_users, count(*) FILTER (WHERE nm) AS unseen_movies
FROM labelled GROUP BY split"""

ORACLE = {
    "parse_movie_titles": PARSE_MOVIE_TITLES_SQL,
    "week_round_reviews": WEEK_ROUND_REVIEWS_SQL,
    "enrich_ratings": ENRICH_RATINGS_SQL,
    "user_frequency": USER_FREQUENCY_SQL,
    "item_frequency": ITEM_FREQUENCY_SQL,
    "explode_genres": EXPLODE_GENRES_SQL,
    "global_mean": GLOBAL_MEAN_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "late_copy_report": LATE_COPY_REPORT_SQL,
    "stratified_sample": STRATIFIED_SAMPLE_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "quiz_holdout_split": QUIZ_HOLDOUT_SPLIT_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "split_snapshot": SPLIT_SNAPSHOT_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
}
