"""Reference SQL (DuckDB dialect) for the inspection jobs, as plain as possible."""

from __future__ import annotations

from windsight.plans.reference_sql import _FEATURES, _READINGS_CTE, _SCORED_CTE, _SWEEP_CTE

_TURBINE = r"upper(regexp_replace(Turbine_ID, '^\s+|\s+$', '', 'g'))"
_NAMES = ", ".join(_FEATURES)
_SENSORS_CTE = f""",
sensors AS (SELECT DISTINCT ON (reading_id) reading_id, {_NAMES} FROM readings),
long AS (
    SELECT feature, reading_id, value, label FROM (UNPIVOT sensors ON {_NAMES} INTO NAME feature VALUE value) JOIN labelled USING (reading_id)
    WHERE isfinite(value)
)"""

LIMITED_ALERTS = "WITH" + _SWEEP_CTE + _SENSORS_CTE + f""",
tops AS (SELECT feature, quantile_cont(value, 0.95) AS highest FROM long GROUP BY feature),
shares AS (SELECT DISTINCT feature, value, avg(label) OVER (PARTITION BY feature ORDER BY value DESC) AS share FROM long),
limits AS (SELECT feature, min(value) AS lowest FROM shares JOIN tops USING (feature) WHERE share >= 0.5 AND value <= highest GROUP BY feature),
beyond AS (
    SELECT reading_id, string_agg(feature, ',' ORDER BY list_position([{', '.join(f"'{f}'" for f in _FEATURES)}], feature)) AS exceeded
    FROM long JOIN limits USING (feature) WHERE value >= lowest GROUP BY reading_id
)
SELECT s.model, s.reading_id, s.score, s.label::INTEGER AS label, coalesce(exceeded, '') AS exceeded, (exceeded IS NOT NULL)::INTEGER AS kept
FROM scored s JOIN best b USING (model) LEFT JOIN beyond USING (reading_id)
WHERE s.score >= b.threshold AND s.model NOT IN ('RandomForest', 'GBDT')"""

PATTERNS_BEFORE_MAINTENANCE = "WITH" + _READINGS_CTE + _SENSORS_CTE + f""",
keyed AS (SELECT reading_id, {_TURBINE} AS turbine, ts, label FROM labelled WHERE Turbine_ID IS NOT NULL),
marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY turbine ORDER BY ts) > INTERVAL 24 HOURS, true) AS new FROM keyed WHERE label = 1
),
numbered AS (SELECT *, sum(new::INT) OVER (PARTITION BY turbine ORDER BY ts ROWS UNBOUNDED PRECEDING) AS episode FROM marked),
episodes AS (SELECT turbine, min(ts) AS first, max(ts) AS last FROM numbered GROUP BY turbine, episode),
placed AS (
    SELECT reading_id, k.turbine, ceil(epoch_us(min(e.first) FILTER (WHERE e.first > k.ts) - k.ts) / 86400000000) AS day
    FROM keyed k LEFT JOIN episodes e USING (turbine) WHERE label = 0
    GROUP BY reading_id, k.turbine, k.ts HAVING coalesce(bool_and(k.ts NOT BETWEEN e.first AND e.last), true)
),
named AS (SELECT feature, turbine, value, CASE WHEN day <= 7 THEN day END AS day FROM placed JOIN long USING (reading_id)),
levels AS (SELECT feature, turbine, avg(value) AS level FROM named WHERE day IS NULL GROUP BY ALL),
changes AS (SELECT feature, day, value - level AS change FROM named JOIN levels USING (feature, turbine))
SELECT f.feature, d::INTEGER AS days_before, (SELECT count(*) FROM changes c WHERE c.feature = f.feature AND c.day = d) AS readings,
       (SELECT avg(change) FROM changes c WHERE c.feature = f.feature AND c.day = d) AS mean_change,
       (SELECT stddev_pop(change) FROM changes c WHERE c.feature = f.feature AND c.day IS NULL) AS usual_spread
FROM (SELECT unnest([{', '.join(f"'{f}'" for f in _FEATURES)}]) AS feature) f CROSS JOIN range(1, 8) t(d)"""

CASE_FILES = "WITH" + _SCORED_CTE + f""",
top AS (
    SELECT model, row_number() OVER (PARTITION BY model ORDER BY score DESC, reading_id)::INTEGER AS rank, reading_id AS own, {_TURBINE} AS own_turbine, ts AS own_ts
    FROM scored WHERE model NOT IN ('RandomForest', 'GBDT') QUALIFY rank <= 50
),
one AS (SELECT DISTINCT ON (reading_id) *, {_TURBINE} AS turbine FROM readings)
SELECT model, rank, reading_id, turbine, epoch_us(o.ts - own_ts) / 3.6e9 AS hours_from_anomaly, {_NAMES}, status_code, curtailed, operator_note,
       l.label::INTEGER AS label
FROM one o JOIN labelled l USING (reading_id)
JOIN top ON reading_id = own OR (turbine = own_turbine AND o.ts BETWEEN own_ts - INTERVAL 7 DAYS AND own_ts + INTERVAL 7 DAYS)"""
