"""Reference SQL (DuckDB dialect) for the delivered-rating-line jobs of ``ingest_jobs``."""

from __future__ import annotations

from reelstats.plans.prepare_sql import USABLE_CTE

_TRIM = "regexp_replace({x}, '^[ \\t]+|[ \\t]+$', '', 'g')"

CHECKED_LINES_CTE = f"""split_lines AS (
    SELECT file, line_no, line, string_split(line, '::') AS parts FROM rating_lines
),
fields AS (
    SELECT *, len(parts) AS nf,
        {_TRIM.format(x="parts[1]")} AS u, {_TRIM.format(x="parts[2]")} AS m,
        {_TRIM.format(x="parts[3]")} AS r, {_TRIM.format(x="parts[4]")} AS t
    FROM split_lines
),
checked AS (
    SELECT file, line_no, line,
        TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(m AS BIGINT) AS movie_id,
        TRY_CAST(r AS DOUBLE) AS rating, TRY_CAST(t AS BIGINT) AS rated_at,
        CASE
            WHEN line IS NULL OR line = '' THEN 'empty'
            WHEN nf <> 4 THEN 'field count'
            WHEN NOT regexp_full_match(u, '[0-9]+') OR TRY_CAST(u AS BIGINT) IS NULL THEN 'bad user_id'
            WHEN NOT regexp_full_match(m, '[0-9]+') OR TRY_CAST(m AS BIGINT) IS NULL THEN 'bad movie_id'
            WHEN NOT regexp_full_match(r, '[0-9]+(\\.[0-9]+)?')
                 OR NOT coalesce(TRY_CAST(r AS DOUBLE) * 2 = floor(TRY_CAST(r AS DOUBLE) * 2)
                                 AND TRY_CAST(r AS DOUBLE) BETWEEN 0.5 AND 5.0, false) THEN 'bad rating'
            WHEN NOT regexp_full_match(t, '[0-9]{{1,10}}') THEN 'bad rated_at'
        END AS reason
    FROM fields
)"""

LOAD_RATING_LINES_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT file, line_no, user_id, movie_id, rating, rated_at FROM checked WHERE reason IS NULL"""

REJECT_RATING_LINES_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT file, line_no, line, reason FROM checked WHERE reason IS NOT NULL"""

MERGE_RATING_LINES_SQL = f"""WITH {CHECKED_LINES_CTE},
{USABLE_CTE},
valid AS (SELECT * FROM checked WHERE reason IS NULL),
files AS (SELECT file, row_number() OVER (ORDER BY file) - 1 AS f FROM (SELECT DISTINCT file FROM valid)),
firsts AS (
    SELECT user_id, movie_id, rating, rated_at, file, line_no FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at ORDER BY file, line_no) AS k
        FROM valid
    ) WHERE k = 1
),
fresh AS (
    SELECT * FROM firsts x WHERE NOT EXISTS (
        SELECT 1 FROM usable h WHERE h.user_id = x.user_id AND h.movie_id = x.movie_id
            AND h.rating = x.rating AND h.rated_at = x.rated_at)
)
SELECT rating_id, user_id, movie_id, rating, rated_at, false AS is_new FROM usable
UNION ALL
SELECT (SELECT coalesce(max(rating_id), 0) FROM ratings) + 1 + (files.f << 32) + fresh.line_no,
    user_id, movie_id, rating, rated_at, true
FROM fresh JOIN files USING (file)"""

ORACLE = {
    "load_rating_lines": LOAD_RATING_LINES_SQL,
    "reject_rating_lines": REJECT_RATING_LINES_SQL,
    "merge_rating_lines": MERGE_RATING_LINES_SQL,
}
