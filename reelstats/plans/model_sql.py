"""Reference SQL (DuckDB dialect) for the modelling jobs of ``model_jobs``."""

from __future__ import annotations

from reelstats.plans.prepare_sql import MODEL_KEYS_SQL, PREPARED_CTES, fit_chain_ctes, prediction_sql, rmse_sql


def _final_holdout() -> str:
    joins, pred = prediction_sql("f", "v", MODEL_KEYS_SQL)
    return f"""WITH {PREPARED_CTES},
{fit_chain_ctes("f", "dev", MODEL_KEYS_SQL)}
SELECT count(*) AS validation_rows, {rmse_sql("m.mu")} AS mean_rmse, {rmse_sql(pred)} AS rmse
FROM validation v {joins}"""


FINAL_HOLDOUT_SQL = _final_holdout()

OBJECTIVE_REPORT_SQL = f"""WITH final AS ({FINAL_HOLDOUT_SQL})
SELECT 'target' AS model, 0.86490::DOUBLE AS rmse, NULL::DOUBLE AS difference
UNION ALL SELECT 'final', rmse, 0.86490 - rmse FROM final"""


def _nested_model_scores() -> str:
    keys = ["movie_id", "user_id"]
    joins, _ = prediction_sql("f", "v", keys)
    return f"""WITH {PREPARED_CTES},
{fit_chain_ctes("f", "dev", keys)},
scores AS (
    SELECT {rmse_sql("m.mu")} AS m0, {rmse_sql("m.mu + e1.b")} AS m1, {rmse_sql("m.mu + e1.b + e2.b")} AS m2
    FROM validation v {joins}
)
SELECT 'mean' AS model, m0 AS rmse, 0.0::DOUBLE AS difference FROM scores
UNION ALL SELECT 'movie', m1, m0 - m1 FROM scores
UNION ALL SELECT 'movie_user', m2, m1 - m2 FROM scores"""


NESTED_MODEL_SCORES_SQL = _nested_model_scores()

RMSE_MEAN_BASELINE_SQL = f"""WITH {PREPARED_CTES},
m AS (SELECT avg(rating) AS mu FROM train)
SELECT 'mean' AS model, any_value(m.mu) AS mu, {rmse_sql("m.mu")} AS rmse, count(*) AS test_rows
FROM test, m"""


def _predict(source: str, target: str, prefix: str) -> str:
    joins, pred = prediction_sql(prefix, "t", MODEL_KEYS_SQL)
    return f"""WITH {PREPARED_CTES},
{fit_chain_ctes(prefix, source, MODEL_KEYS_SQL)}
SELECT t.rating_id, t.rating, {pred} AS prediction FROM {target} t {joins}"""


PREDICT_RATINGS_SQL = _predict("train", "test", "f")
MODEL_SNAPSHOT_ROUNDTRIP_SQL = _predict("dev", "validation", "f")


def _fit_effects() -> str:
    unions = ["SELECT 0 AS stage, 'mean' AS key_name, NULL::VARCHAR AS key_value, mu AS effect, "
              "(SELECT count(*) FROM train) AS n FROM f_mu"]
    for i, k in enumerate(MODEL_KEYS_SQL, start=1):
        unions.append(f"SELECT {i}, '{k}', CAST(k AS VARCHAR), b, n FROM f_e{i}")
    return f"""WITH {PREPARED_CTES},
{fit_chain_ctes("f", "train", MODEL_KEYS_SQL)}
""" + "\nUNION ALL ".join(unions)


FIT_EFFECTS_SQL = _fit_effects()

RESIDUAL_EFFECT_SQL = f"""WITH {PREPARED_CTES},
{fit_chain_ctes("f", "train", ["movie_id", "user_id"])}
SELECT k AS user_id, b AS effect, n FROM f_e2"""


def _single_effects() -> str:
    unions = [
        f"SELECT '{k}' AS key_name, CAST({k} AS VARCHAR) AS key_value, avg(rating - m.mu) AS effect, count(*) AS n "
        f"FROM train, m GROUP BY {k}"
        for k in MODEL_KEYS_SQL
    ]
    return f"""WITH {PREPARED_CTES},
m AS (SELECT avg(rating) AS mu FROM train)
""" + "\nUNION ALL ".join(unions)


SINGLE_EFFECTS_SQL = _single_effects()

SELECTION_CANDIDATES_SQL = ["movie_id", "user_id", "item_age", "item_year", "genres", "user_freq", "item_freq"]


def _score_candidates() -> str:
    unions = [f"SELECT 'mean' AS model, {rmse_sql('m.mu')} AS rmse, 0.0::DOUBLE AS difference FROM test, m"]
    for k in SELECTION_CANDIDATES_SQL:
        unions.append(
            f"SELECT '{k}', {rmse_sql('m.mu + e.b')}, (SELECT rmse FROM base) - {rmse_sql('m.mu + e.b')} "
            f"FROM test t CROSS JOIN m LEFT JOIN (SELECT {k} AS k, avg(rating - m.mu) AS b FROM train, m GROUP BY {k}) e "
            f"ON t.{k} IS NOT DISTINCT FROM e.k"
        )
    return f"""WITH {PREPARED_CTES},
m AS (SELECT avg(rating) AS mu FROM train),
base AS (SELECT {rmse_sql('m.mu')} AS rmse FROM test, m)
""" + "\nUNION ALL ".join(unions)


SCORE_CANDIDATES_SQL = _score_candidates()
