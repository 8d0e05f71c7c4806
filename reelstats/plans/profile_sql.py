"""Reference SQL (DuckDB dialect) for the jobs of ``profile_jobs``, over the
development rows defined in ``prepare_sql``."""

from __future__ import annotations

from reelstats.plans.prepare_sql import FEATURE_COLUMNS_SQL, PREPARED_CTES, USABLE_CTE

_W = f"WITH {PREPARED_CTES}"
_DECILES = "[0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]"
_WHOLE = "rating IN (1, 2, 3, 4, 5)"
_HALF = "rating IN (0.5, 1.5, 2.5, 3.5, 4.5)"
_GENRES = ["Drama", "Comedy", "Thriller", "Romance"]


def _mentions(name: str) -> str:
    """Non-overlapping occurrences of ``name`` in genres (null counts 0)."""
    return f"coalesce((length(genres) - length(replace(genres, '{name}', ''))) // {len(name)}, 0)"


WHOLE_VS_HALF_STARS_SQL = f"""{_W}
SELECT count(*) FILTER (WHERE {_WHOLE}) AS whole, count(*) FILTER (WHERE {_HALF}) AS half,
    count(*) FILTER (WHERE {_WHOLE}) > count(*) FILTER (WHERE {_HALF}) AS whole_more
FROM dev"""

PREVIEW_ROWS_SQL = f"""{_W}
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY movie_id, user_id, rating_id) AS INTEGER) AS row_no, {FEATURE_COLUMNS_SQL}
    FROM dev
) WHERE row_no <= 10"""

TOP_ITEMS_AND_RATINGS_SQL = f"""{_W},
ic AS (SELECT movie_id, count(*) AS n, any_value(title) AS title FROM dev GROUP BY movie_id),
rc AS (SELECT rating, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, rating DESC) AS INTEGER) AS rank
       FROM dev GROUP BY rating)
SELECT * FROM (SELECT 'movie' AS part, 1 AS rank, title AS label, CAST(movie_id AS DOUBLE) AS value, n
               FROM ic ORDER BY n DESC, movie_id LIMIT 1)
UNION ALL SELECT 'rating', rank, printf('%.1f', rating), rating, n FROM rc WHERE rank <= 5"""

GENRE_RANK_SQL = f"""{_W}
SELECT genres, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, genres ASC NULLS LAST) AS INTEGER) AS rank
FROM dev GROUP BY genres"""

QUIZ_ANSWERS_SQL = f"""{_W},
m AS (
    SELECT count(*) AS rows, count(*) FILTER (WHERE rating = 0) AS zeros, count(*) FILTER (WHERE rating = 3) AS threes,
        count(DISTINCT movie_id) AS movies, count(DISTINCT user_id) AS users,
        {", ".join(f"sum({_mentions(g)}) AS {g.lower()}" for g in _GENRES)},
        count(*) FILTER (WHERE {_WHOLE}) > count(*) FILTER (WHERE {_HALF}) AS whole_more
    FROM dev
),
tm AS (SELECT movie_id FROM dev GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1),
tr AS (SELECT string_agg(printf('%.1f', rating), ',' ORDER BY n DESC, rating DESC) AS s
       FROM (SELECT rating, count(*) AS n FROM dev GROUP BY rating ORDER BY n DESC, rating DESC LIMIT 5))
SELECT 'rows' AS question, CAST(rows AS VARCHAR) AS answer FROM m
UNION ALL SELECT 'columns', '13'
UNION ALL SELECT 'zeros', CAST(zeros AS VARCHAR) FROM m
UNION ALL SELECT 'threes', CAST(threes AS VARCHAR) FROM m
UNION ALL SELECT 'movies', CAST(movies AS VARCHAR) FROM m
UNION ALL SELECT 'users', CAST(users AS VARCHAR) FROM m
{"".join(f"UNION ALL SELECT '{g.lower()}', CAST({g.lower()} AS VARCHAR) FROM m " for g in _GENRES)}
UNION ALL SELECT 'top_movie', CAST(movie_id AS VARCHAR) FROM tm
UNION ALL SELECT 'top_ratings', s FROM tr
UNION ALL SELECT 'whole_more', CASE WHEN whole_more THEN 'true' ELSE 'false' END FROM m"""

_COLUMNS = [c.strip() for c in FEATURE_COLUMNS_SQL.split(",")]

TABLE_SHAPE_SQL = f"""{_W},
cols(position, column_name) AS (VALUES {", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(_COLUMNS))})
SELECT CAST(position AS INTEGER) AS position, column_name, (SELECT count(*) FROM dev) AS rows, 13 AS columns FROM cols"""

DISTINCT_COUNTS_SQL = f"""{_W}
SELECT count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies, count(*) AS ratings FROM dev"""

COUNT_RATING_VALUE_SQL = f"""{_W}
SELECT count(*) FILTER (WHERE rating = 0) AS zeros, count(*) FILTER (WHERE rating = 3) AS threes FROM dev"""

ITEM_MEAN_RATING_SQL = f"""{_W}
SELECT movie_id, count(*) AS n, sum(rating) / count(*) AS mean_rating FROM dev GROUP BY movie_id"""

USER_MEAN_RATING_SQL = f"""{_W}
SELECT user_id, count(*) AS n, sum(rating) / count(*) AS mean_rating FROM dev GROUP BY user_id"""

MOST_RATED_ITEMS_SQL = f"""{_W}
SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id) AS rank, movie_id, any_value(title) AS title, count(*) AS n
FROM dev GROUP BY movie_id"""

RATING_VALUE_COUNTS_SQL = f"""{_W}
SELECT rating, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, rating DESC) AS INTEGER) AS rank
FROM dev GROUP BY rating"""


def _value_counts(col: str) -> str:
    return f"""{_W}
SELECT {col}, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, {col} ASC NULLS LAST) AS INTEGER) AS rank
FROM dev GROUP BY {col}"""


RELEASE_YEAR_COUNTS_SQL = _value_counts("item_year")
ITEM_AGE_COUNTS_SQL = _value_counts("item_age")

_MEANS = """means AS (
    SELECT 'movie' AS entity, sum(rating) / count(*) AS mean_rating FROM dev GROUP BY movie_id
    UNION ALL SELECT 'user', sum(rating) / count(*) FROM dev GROUP BY user_id
)"""

MEAN_RATING_COUNTS_SQL = f"""{_W},
{_MEANS}
SELECT entity, mean_rating, count(*) AS entities FROM means GROUP BY entity, mean_rating"""

COLUMN_DECILES_SQL = f"""{_W},
q AS (
    SELECT 'item_year' AS column_name, quantile_cont(item_year, {_DECILES}) AS qs FROM dev
    UNION ALL SELECT 'item_age', quantile_cont(item_age, {_DECILES}) FROM dev
)
SELECT column_name, (t.i - 1) / 10.0 AS p, CAST(t.v AS DOUBLE) AS value
FROM q, unnest(qs) WITH ORDINALITY AS t(v, i)"""

MEAN_RATING_DECILES_SQL = f"""{_W},
{_MEANS},
q AS (SELECT entity, quantile_cont(mean_rating, {_DECILES}) AS qs FROM means GROUP BY entity)
SELECT entity, (t.i - 1) / 10.0 AS p, CAST(t.v AS DOUBLE) AS value
FROM q, unnest(qs) WITH ORDINALITY AS t(v, i)"""

EXACT_USER_MEAN_DECILES_SQL = f"""WITH {USABLE_CTE},
user_means AS (SELECT user_id, avg(rating) AS m FROM usable GROUP BY user_id),
q AS (SELECT quantile_cont(m, {_DECILES}) AS qs, count(*) AS n FROM user_means)
SELECT (t.i - 1) / 10.0 AS p, CAST(t.v AS DOUBLE) AS value, n
FROM q, unnest(qs) WITH ORDINALITY AS t(v, i)"""


def _summary_row(col: str) -> str:
    v = f"date_diff('day', DATE '1970-01-01', {col})" if col == "review_date" else col
    kind = "date" if col == "review_date" else "number"
    return (
        f"SELECT '{col}' AS column_name, '{kind}' AS kind, count(*) AS rows, count(*) FILTER (WHERE {col} IS NULL) AS nulls, "
        f"CAST(min({v}) AS DOUBLE) AS min, CAST(quantile_cont({v}, 0.25) AS DOUBLE) AS q1, "
        f"CAST(quantile_cont({v}, 0.5) AS DOUBLE) AS median, CAST(avg({v}) AS DOUBLE) AS mean, "
        f"CAST(quantile_cont({v}, 0.75) AS DOUBLE) AS q3, CAST(max({v}) AS DOUBLE) AS max FROM dev"
    )


COLUMN_SUMMARY_SQL = (
    f"{_W}\n"
    + "\nUNION ALL ".join(
        _summary_row(c)
        if c not in ("title", "genres")
        else (
            f"SELECT '{c}', 'text', count(*), count(*) FILTER (WHERE {c} IS NULL), NULL::DOUBLE, NULL::DOUBLE, "
            f"NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM dev"
        )
        for c in _COLUMNS
    )
)


def _histogram(source: str, value: str, width: float, group: str | None = None, nulls: bool = False) -> str:
    g = f"{group}, " if group else ""
    gb = f"GROUP BY {group}" if group else ""
    join_g = f"b.{group} = c.{group} AND " if group else ""
    sql = f"""binned AS (SELECT {g}CAST(ceil({value} / {width} - 0.5 - 1e-8) AS BIGINT) AS i FROM {source}),
counts AS (SELECT {g}i, count(*) AS n FROM binned WHERE i IS NOT NULL GROUP BY {g}i),
span AS (SELECT {g}min(i) AS lo, max(i) AS hi FROM counts {gb}),
bins AS (SELECT {g}unnest(range(lo, hi + 1)) AS i FROM span)
SELECT {"b." + group + ", " if group else ""}round(b.i * {width}, 9) AS centre, coalesce(c.n, 0) AS n
FROM bins b LEFT JOIN counts c ON {join_g}b.i = c.i"""
    if nulls:
        sql += f"\nUNION ALL SELECT NULL, count(*) FROM binned WHERE i IS NULL HAVING count(*) > 0"
    return sql


RATING_HISTOGRAM_SQL = f"{_W},\n" + _histogram("dev", "rating", 0.25)
YEAR_HISTOGRAM_SQL = f"{_W},\n" + _histogram("dev", "item_year", 1.0, nulls=True)
AGE_HISTOGRAM_SQL = f"{_W},\n" + _histogram("dev", "item_age", 1.0, nulls=True)
MEAN_RATING_HISTOGRAM_SQL = f"{_W},\n{_MEANS},\n" + _histogram("means", "mean_rating", 0.1, group="entity")

GENRE_COUNTS_SQL = f"""{_W},
split AS (
    SELECT unnest(string_split(genres, '|')) AS genre FROM dev WHERE genres IS NOT NULL
    UNION ALL SELECT NULL FROM dev WHERE genres IS NULL
)
SELECT genre, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, genre ASC NULLS LAST) AS INTEGER) AS rank
FROM split GROUP BY genre"""

GENRE_MENTIONS_SQL = f"{_W}\n" + "\nUNION ALL ".join(
    f"SELECT '{g}' AS genre, CAST(sum({_mentions(g)}) AS BIGINT) AS mentions FROM dev" for g in _GENRES
)

ORACLE = {
    "whole_vs_half_stars": WHOLE_VS_HALF_STARS_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "top_items_and_ratings": TOP_ITEMS_AND_RATINGS_SQL,
    "genre_rank": GENRE_RANK_SQL,
    "quiz_answers": QUIZ_ANSWERS_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "distinct_counts": DISTINCT_COUNTS_SQL,
    "count_rating_value": COUNT_RATING_VALUE_SQL,
    "item_mean_rating": ITEM_MEAN_RATING_SQL,
    "user_mean_rating": USER_MEAN_RATING_SQL,
    "most_rated_items": MOST_RATED_ITEMS_SQL,
    "rating_value_counts": RATING_VALUE_COUNTS_SQL,
    "release_year_counts": RELEASE_YEAR_COUNTS_SQL,
    "item_age_counts": ITEM_AGE_COUNTS_SQL,
    "mean_rating_counts": MEAN_RATING_COUNTS_SQL,
    "column_deciles": COLUMN_DECILES_SQL,
    "mean_rating_deciles": MEAN_RATING_DECILES_SQL,
    "exact_user_mean_deciles": EXACT_USER_MEAN_DECILES_SQL,
    "column_summary": COLUMN_SUMMARY_SQL,
    "rating_histogram": RATING_HISTOGRAM_SQL,
    "year_histogram": YEAR_HISTOGRAM_SQL,
    "age_histogram": AGE_HISTOGRAM_SQL,
    "mean_rating_histogram": MEAN_RATING_HISTOGRAM_SQL,
    "genre_counts": GENRE_COUNTS_SQL,
    "genre_mentions": GENRE_MENTIONS_SQL,
}
