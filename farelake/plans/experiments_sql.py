"""DuckDB reference queries for the experiment tracking reports."""

LATEST_READINGS = """
SELECT run_id, metric, reading, logged_at FROM tracked_metrics WHERE reading IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY logged_at DESC, reading DESC) = 1"""

_TRACKING_CTES = f"""
latest AS ({LATEST_READINGS}),
settings AS (
    SELECT run_id, entry.param, entry.setting
    FROM (SELECT run_id, unnest(params) AS entry, generate_subscripts(params, 1) AS place
          FROM tracked_runs)
    QUALIFY place = min(place) OVER (PARTITION BY run_id, entry.param)),
scored AS (
    SELECT tracked_runs.*, coalesce(r2.reading, accuracy.reading) AS score
    FROM tracked_runs
    LEFT JOIN (FROM latest WHERE metric = 'r2_score') AS r2 USING (run_id)
    LEFT JOIN (FROM latest WHERE metric = 'accuracy') AS accuracy USING (run_id))"""

_PARAM_COLUMNS = ", ".join(
    f"(SELECT setting FROM settings WHERE run_id = run.run_id AND param = '{name}') AS {name}"
    for name in ("model_type", "n_estimators", "max_depth")
)
_METRIC_COLUMNS = ", ".join(
    f"""(SELECT reading FROM latest WHERE run_id = run.run_id AND metric = '{name}') AS "{name}" """
    for name in (
        "rmse",
        "mae",
        "r2_score",
        "accuracy",
        "precision",
        "recall",
        "f1_score",
    )
)

RUN_COMPARISON = f"""
WITH {_TRACKING_CTES},
ranks AS (
    SELECT run_id, row_number() OVER (PARTITION BY experiment ORDER BY score DESC, run_id) AS rank
    FROM scored WHERE run_status = 'FINISHED' AND score IS NOT NULL)
SELECT run_id, experiment, run_name, run_status, {_PARAM_COLUMNS}, {_METRIC_COLUMNS}, rank::INT AS rank
FROM tracked_runs AS run LEFT JOIN ranks USING (run_id)"""

SETTING_SUMMARY = f"""
WITH {_TRACKING_CTES}
SELECT experiment, param, setting, metric, count(*) AS runs, min(reading) AS min_reading,
       avg(reading) AS mean_reading, max(reading) AS max_reading
FROM tracked_runs JOIN settings USING (run_id) JOIN latest USING (run_id)
WHERE run_status = 'FINISHED' AND param IS NOT NULL AND setting IS NOT NULL
GROUP BY ALL"""

MODEL_VERSIONS = f"""
WITH {_TRACKING_CTES}
SELECT registered_name, (row_number() OVER history)::INT AS version, run_id, model_path,
       lead(run_id) OVER history IS NULL AS is_latest, score,
       lag(score) OVER history AS previous_score
FROM scored
WHERE run_status = 'FINISHED' AND registered_name IS NOT NULL AND ended_at IS NOT NULL
WINDOW history AS (PARTITION BY registered_name ORDER BY ended_at, run_id)"""
