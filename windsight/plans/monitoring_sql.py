"""Reference SQL (DuckDB dialect) for the monitoring jobs, over views named like
the tables.  It is as plain as possible: range windows, range joins and one
comparison for every value."""

from __future__ import annotations

from windsight.plans.reference_sql import _ALERTS_CTE, _FEATURES, _READINGS_CTE

_TURBINE = r"upper(regexp_replace(Turbine_ID, '^\s+|\s+$', '', 'g'))"

ROLLING_FEATURES = f"""
WITH one AS (SELECT DISTINCT ON (reading_id) *, {_TURBINE} AS turbine FROM readings),
known AS (SELECT reading_id, turbine, ts, {', '.join(f"CASE WHEN isfinite({s}) THEN {s} END AS {s}" for s in _FEATURES)}
          FROM one WHERE turbine IS NOT NULL),
times AS (SELECT turbine, ts, lag(ts) OVER (PARTITION BY turbine ORDER BY ts) AS previous FROM (SELECT DISTINCT turbine, ts FROM known)),
rolled AS (
    SELECT reading_id, turbine, ts, count(*) OVER day AS readings_24h,
           {', '.join(f"avg({s}) OVER day AS {s}_mean_24h, max({s}) OVER day AS {s}_max_24h" for s in _FEATURES)}
    FROM known WINDOW day AS (PARTITION BY turbine ORDER BY ts RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW)
)
SELECT reading_id, readings_24h, epoch_us(ts - previous) / 3.6e9 AS hours_since_previous,
       {', '.join(f"{s}_mean_24h, {s}_max_24h" for s in _FEATURES)}
FROM one LEFT JOIN (rolled JOIN times USING (turbine, ts)) USING (reading_id)"""

EPISODE_LEAD_TIMES = "WITH" + _ALERTS_CTE + f""",
positive AS (SELECT {_TURBINE} AS turbine, ts FROM labelled WHERE label = 1 AND Turbine_ID IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY turbine ORDER BY ts) > INTERVAL 24 HOURS, true) AS new FROM positive),
numbered AS (SELECT *, sum(new::INT) OVER (PARTITION BY turbine ORDER BY ts ROWS UNBOUNDED PRECEDING) AS episode FROM marked),
episodes AS (
    SELECT turbine, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS positives,
           lag(max(ts)) OVER (PARTITION BY turbine ORDER BY min(ts)) AS previous_end
    FROM numbered GROUP BY turbine, episode
),
alerted AS (SELECT {_TURBINE} AS alerted_turbine, ts FROM combined)
SELECT turbine, episode_start, episode_end, positives, min(ts) FILTER (WHERE ts < episode_start) AS first_alert,
       epoch_us(episode_start - min(ts) FILTER (WHERE ts < episode_start)) / 3.6e9 AS lead_hours, count(ts) FILTER (WHERE ts >= episode_start) AS alerts_during
FROM episodes LEFT JOIN alerted ON alerted_turbine = turbine AND ts <= episode_end AND ts >= episode_start - INTERVAL 7 DAYS
     AND (previous_end IS NULL OR ts > previous_end)
GROUP BY turbine, episode_start, episode_end, positives"""

WEEKLY_DRIFT = """
WITH kept AS (
    SELECT r.model, date_trunc('week', h.scored_at)::DATE AS week, r.model_version, h.score
    FROM (SELECT DISTINCT reading_id, run_key, score, scored_at FROM score_history) h JOIN (SELECT DISTINCT run_key, model, model_version FROM scoring_runs) r USING (run_key)
    WHERE isfinite(h.score)
),
weeks AS (
    SELECT model, week, string_agg(DISTINCT model_version, ',' ORDER BY model_version) AS releases, count(*) AS rows,
           quantile_cont(score, [0.05, 0.25, 0.5, 0.75, 0.95]) AS q
    FROM kept GROUP BY ALL
),
firsts AS (SELECT model, min(week) AS first_week, arg_min(q[3], week) AS first_median, arg_min(rows, week) AS first_rows FROM weeks GROUP BY model),
points AS (
    SELECT w.model, w.week, k.score, count(*) FILTER (WHERE k.week = w.week) AS n, count(*) FILTER (WHERE k.week = f.first_week) AS first_n
    FROM weeks w JOIN firsts f USING (model) JOIN kept k ON k.model = w.model AND k.week IN (w.week, f.first_week) GROUP BY ALL
),
gaps AS (
    SELECT model, week, max(abs(share)) AS max_gap
    FROM (SELECT model, week, sum(n) OVER up / rows - sum(first_n) OVER up / first_rows AS share
          FROM points JOIN weeks USING (model, week) JOIN firsts USING (model) WINDOW up AS (PARTITION BY model, week ORDER BY score))
    GROUP BY ALL
)
SELECT model, week, releases, rows, q[1] AS p05, q[2] AS p25, q[3] AS p50, q[4] AS p75, q[5] AS p95, q[3] - first_median AS median_shift, max_gap
FROM weeks JOIN firsts USING (model) JOIN gaps USING (model, week)"""

SITE_DAYS = "WITH" + _ALERTS_CTE + f""",
sensors AS (SELECT reading_id, any_value(power_kw) AS power_kw, any_value(vibration_rms_mm_s) AS vibration FROM readings GROUP BY reading_id),
scored_by_both AS (SELECT reading_id FROM scored WHERE model IN ('RandomForest', 'GBDT') GROUP BY reading_id HAVING count(*) = 2),
matched AS (
    SELECT s.site_id, s.site_name, (l.ts AT TIME ZONE 'UTC' AT TIME ZONE s.timezone)::DATE AS day, t.Turbine_ID AS registry_id, l.label,
           b.reading_id IS NOT NULL AS scored, c.row_index IS NOT NULL AS alert, power_kw, vibration
    FROM labelled l JOIN sensors USING (reading_id) JOIN turbines t ON t.Turbine_ID = upper(regexp_replace(l.Turbine_ID, '^\\s+|\\s+$', '', 'g'))
    JOIN sites s USING (site_id) LEFT JOIN scored_by_both b USING (reading_id) LEFT JOIN combined c ON c.row_index = l.reading_id
)
SELECT site_id, day, site_name, count(DISTINCT registry_id) AS turbines, count(*) AS readings, count(*) FILTER (WHERE label = 1) AS maintenance,
       count(*) FILTER (WHERE scored) AS scored, count(*) FILTER (WHERE alert) AS alerts, count(*) FILTER (WHERE alert AND label = 1) AS confirmed,
       avg(power_kw) FILTER (WHERE isfinite(power_kw)) AS mean_power_kw, max(vibration) FILTER (WHERE isfinite(vibration)) AS max_vibration
FROM matched GROUP BY site_id, day, site_name"""

THRESHOLD_CHANGES = "WITH" + _READINGS_CTE + """,
runs AS (SELECT DISTINCT run_key, model, model_version, started_at FROM scoring_runs WHERE model IN ('RandomForest', 'GBDT')),
used AS (
    SELECT r.*, h.score, l.label FROM (SELECT DISTINCT reading_id, run_key, score, scored_at FROM score_history) h
    JOIN runs r USING (run_key) JOIN labelled l USING (reading_id) WHERE isfinite(h.score)
),
points AS (SELECT CASE WHEN i = 18 THEN 0.95::DOUBLE ELSE i::DOUBLE * ((0.95::DOUBLE - 0.05::DOUBLE) / 18.0::DOUBLE) + 0.05::DOUBLE END AS threshold FROM range(19) t(i)),
counts AS (
    SELECT r.run_key, r.model, r.model_version, r.started_at, threshold, count(*) AS scores, sum(u.label) AS positives,
           count(*) FILTER (WHERE u.score >= threshold) AS fired, count(*) FILTER (WHERE u.score >= threshold AND u.label = 1) AS hits
    FROM (SELECT DISTINCT run_key, model, model_version, started_at FROM used) r
    JOIN used u ON u.model = r.model AND u.model_version = r.model_version AND (u.started_at, u.run_key) <= (r.started_at, r.run_key)
    CROSS JOIN points GROUP BY ALL
),
tuned AS (
    SELECT *, CASE WHEN fired > 0 THEN hits / fired ELSE 0.0 END AS precision, CASE WHEN positives > 0 THEN hits / positives ELSE 0.0 END AS recall,
           CASE WHEN fired + positives > 0 THEN 2 * hits / (fired + positives) ELSE 0.0 END AS f1
    FROM counts QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY f1 DESC, threshold) = 1
),
ordered AS (
    SELECT *, lag(threshold) OVER past AS previous_threshold, lag(model_version) OVER past AS previous_version
    FROM tuned WINDOW past AS (PARTITION BY model ORDER BY started_at, run_key)
)
SELECT model, run_key, started_at, model_version, 'best_f1' AS policy, threshold, previous_threshold, scores, precision, recall, f1
FROM ordered WHERE previous_threshold IS DISTINCT FROM threshold OR previous_version IS DISTINCT FROM model_version"""
