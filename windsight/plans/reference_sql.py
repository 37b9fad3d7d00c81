"""Reference SQL (DuckDB dialect) stating what the evaluation and alerting
jobs return, over views named ``readings``, ``model_scores``, ``turbines``
and ``sites``.

These are deliberately naive: one pass per threshold, full windows per
model, brute-force bin membership.  They exist to check the distributed
jobs, which compute the same results another way.
"""

from __future__ import annotations

# Distinct readings with the parsed 0/1 label.
_READINGS_CTE = r"""
distinct_readings AS (
    SELECT reading_id,
           any_value(Maintenance_Label) AS Maintenance_Label,
           any_value(Turbine_ID) AS Turbine_ID,
           any_value(ts) AS ts
    FROM readings GROUP BY reading_id
),
labelled AS (
    SELECT *,
           CASE
             WHEN lower(regexp_replace(Maintenance_Label, '^\s+|\s+$', '', 'g'))
                  IN ('inf', '+inf', 'infinity', '+infinity') THEN 1
             WHEN regexp_full_match(regexp_replace(Maintenance_Label, '^\s+|\s+$', '', 'g'),
                                    '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND try_cast(regexp_replace(Maintenance_Label, '^\s+|\s+$', '', 'g') AS DOUBLE) > 0
                  THEN 1
             ELSE 0
           END AS label
    FROM distinct_readings
)"""

# The current score of each (model, reading) with label, asset and time.
_SCORED_CTE = _READINGS_CTE + r""",
current_scores AS (
    SELECT model, reading_id, score
    FROM model_scores
    QUALIFY row_number() OVER (PARTITION BY model, reading_id ORDER BY scored_at DESC) = 1
),
scored AS (
    SELECT c.model, c.reading_id, c.score, l.label, l.Turbine_ID, l.ts
    FROM current_scores c JOIN labelled l USING (reading_id)
    WHERE c.score IS NOT NULL AND NOT isnan(c.score) AND NOT isinf(c.score)
)"""

# Label counts per distinct score with running totals from the top down.
_CURVE_CTE = _SCORED_CTE + r""",
score_counts AS (
    SELECT model, score, sum(label)::BIGINT AS pos, sum(1 - label)::BIGINT AS neg
    FROM scored GROUP BY model, score
),
curve AS (
    SELECT *,
           sum(pos) OVER (PARTITION BY model ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           sum(neg) OVER (PARTITION BY model ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
    FROM score_counts
),
areas AS (
    SELECT model, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
           CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                THEN sum(neg::HUGEINT * (2 * tp - pos))::DOUBLE
                     / (2.0 * sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS roc_auc,
           CASE WHEN sum(pos) > 0
                THEN sum(pos * (tp::DOUBLE / (tp + fp))) / sum(pos)::DOUBLE
                ELSE 0.0 END AS pr_auc
    FROM curve GROUP BY model
)"""

# Metrics at every point of each model's grid (naive: one pass per point).
_SWEEP_CTE = _CURVE_CTE + r""",
probability_grid AS (
    SELECT i AS grid_index,
           CASE WHEN i = 18 THEN 0.95::DOUBLE
                ELSE i::DOUBLE * ((0.95::DOUBLE - 0.05::DOUBLE) / 18.0::DOUBLE) + 0.05::DOUBLE
           END AS threshold
    FROM range(19) t(i)
),
detector_bounds AS (
    SELECT model, quantile_cont(score, 0.05) AS lo, quantile_cont(score, 0.95) AS hi
    FROM scored WHERE model NOT IN ('RandomForest', 'GBDT') GROUP BY model
),
grids AS (
    SELECT m.model, g.grid_index, g.threshold
    FROM (SELECT DISTINCT model FROM scored WHERE model IN ('RandomForest', 'GBDT')) m
    CROSS JOIN probability_grid g
    UNION ALL
    SELECT b.model, i AS grid_index,
           CASE WHEN i = 30 THEN b.hi ELSE i::DOUBLE * ((b.hi - b.lo) / 30.0::DOUBLE) + b.lo END
    FROM detector_bounds b CROSS JOIN range(31) t(i)
),
counts AS (
    SELECT g.model, g.grid_index, g.threshold,
           count(*) FILTER (WHERE s.score >= g.threshold AND s.label = 1) AS tp,
           count(*) FILTER (WHERE s.score >= g.threshold AND s.label = 0) AS fp,
           count(*) FILTER (WHERE s.score < g.threshold AND s.label = 1) AS fn,
           count(*) FILTER (WHERE s.score < g.threshold AND s.label = 0) AS tn
    FROM grids g JOIN scored s ON s.model = g.model
    GROUP BY g.model, g.grid_index, g.threshold
),
sweep AS (
    SELECT model, grid_index::INTEGER AS grid_index, threshold,
           CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn)::DOUBLE / (tp + fp + fn + tn) ELSE 0.0 END AS accuracy,
           CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,
           CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall,
           CASE WHEN 2 * tp + fp + fn > 0 THEN (2 * tp)::DOUBLE / (2 * tp + fp + fn) ELSE 0.0 END AS f1
    FROM counts
),
best AS (
    SELECT model, threshold, f1, precision, recall, accuracy
    FROM sweep
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold ASC) = 1
),
floor_03 AS (
    SELECT model, threshold, recall, f1 FROM sweep WHERE precision >= 0.3::DOUBLE
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY recall DESC, threshold ASC) = 1
),
floor_05 AS (
    SELECT model, threshold, recall, f1 FROM sweep WHERE precision >= 0.5::DOUBLE
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY recall DESC, threshold ASC) = 1
)"""

# Alert thresholds (best-F1 policy) and the combined alert rows.
_ALERTS_CTE = _SWEEP_CTE + r""",
picks AS (
    SELECT model, threshold, 'best_f1' AS policy FROM best
    WHERE model IN ('RandomForest', 'GBDT')
),
wide AS (
    SELECT reading_id, any_value(label) AS label, any_value(Turbine_ID) AS Turbine_ID,
           any_value(ts) AS ts,
           max(score) FILTER (WHERE model = 'RandomForest') AS prob_rf,
           max(score) FILTER (WHERE model = 'GBDT') AS prob_gbdt
    FROM scored WHERE model IN ('RandomForest', 'GBDT') GROUP BY reading_id
),
triggered AS (
    SELECT w.*, (w.prob_rf >= r.threshold)::INTEGER AS rf_trigger,
           (w.prob_gbdt >= g.threshold)::INTEGER AS gbdt_trigger,
           r.threshold AS rf_threshold_used, g.threshold AS gbdt_threshold_used,
           r.policy AS rf_policy, g.policy AS gbdt_policy
    FROM wide w
    CROSS JOIN (SELECT * FROM picks WHERE model = 'RandomForest') r
    CROSS JOIN (SELECT * FROM picks WHERE model = 'GBDT') g
    WHERE w.prob_rf IS NOT NULL AND w.prob_gbdt IS NOT NULL
),
combined AS (
    SELECT reading_id AS row_index, label AS true_label, prob_rf, prob_gbdt, rf_trigger,
           gbdt_trigger, Turbine_ID,
           CASE WHEN rf_trigger = 1 AND gbdt_trigger = 1 THEN 'RF,GBDT'
                WHEN rf_trigger = 1 THEN 'RF' ELSE 'GBDT' END AS triggered_by,
           rf_threshold_used, gbdt_threshold_used, rf_policy, gbdt_policy, ts
    FROM triggered WHERE rf_trigger = 1 OR gbdt_trigger = 1
),
per_model_alerts AS (
    SELECT s.model, s.reading_id, s.score AS predicted_prob, 1 AS predicted_label,
           s.label AS true_label, s.Turbine_ID
    FROM scored s JOIN picks p ON p.model = s.model
    WHERE s.score >= p.threshold
)"""

LABELS_PER_READING = "WITH" + _READINGS_CTE + """
SELECT reading_id, Maintenance_Label, label::INTEGER AS label FROM labelled"""

LATEST_SCORE_PER_PAIR = "WITH" + _SCORED_CTE + """
SELECT model, reading_id, score, label::INTEGER AS label FROM scored"""

ROC_AUC_PER_MODEL = "WITH" + _CURVE_CTE + """
SELECT model, positives, negatives, roc_auc FROM areas"""

AVERAGE_PRECISION_PER_MODEL = "WITH" + _CURVE_CTE + """
SELECT model, positives, pr_auc FROM areas"""

ROC_POINTS = "WITH" + _CURVE_CTE + """
SELECT c.model, c.score AS threshold,
       CASE WHEN a.negatives > 0 THEN c.fp::DOUBLE / a.negatives END AS fpr,
       CASE WHEN a.positives > 0 THEN c.tp::DOUBLE / a.positives END AS tpr
FROM curve c JOIN areas a USING (model)
UNION ALL
SELECT model, 'Infinity'::DOUBLE, CASE WHEN negatives > 0 THEN 0.0 END,
       CASE WHEN positives > 0 THEN 0.0 END
FROM areas"""

PR_POINTS = "WITH" + _CURVE_CTE + """
SELECT c.model, c.score AS threshold, false AS is_end,
       c.tp::DOUBLE / (c.tp + c.fp) AS precision,
       CASE WHEN a.positives > 0 THEN c.tp::DOUBLE / a.positives END AS recall
FROM curve c JOIN areas a USING (model)
UNION ALL
SELECT model, max(score), true, 1.0, 0.0 FROM scored GROUP BY model"""

PROBABILITY_SWEEP = "WITH" + _SWEEP_CTE + """
SELECT * FROM sweep WHERE model IN ('RandomForest', 'GBDT')"""

PERCENTILE_GRID = "WITH" + _SWEEP_CTE + """
SELECT model, grid_index::INTEGER AS grid_index, threshold FROM grids
WHERE model NOT IN ('RandomForest', 'GBDT')"""

DETECTOR_SWEEP = "WITH" + _SWEEP_CTE + """
SELECT * FROM sweep WHERE model NOT IN ('RandomForest', 'GBDT')"""

METRICS_AT_HALF = "WITH" + _CURVE_CTE + """,
conf AS (
    SELECT model,
           count(*) FILTER (WHERE score >= 0.5::DOUBLE AND label = 1) AS tp,
           count(*) FILTER (WHERE score >= 0.5::DOUBLE AND label = 0) AS fp,
           count(*) FILTER (WHERE score < 0.5::DOUBLE AND label = 1) AS fn,
           count(*) FILTER (WHERE score < 0.5::DOUBLE AND label = 0) AS tn
    FROM scored GROUP BY model
)
SELECT c.model, 0.5::DOUBLE AS threshold, c.tp, c.fp, c.fn, c.tn,
       CASE WHEN c.tp + c.fp + c.fn + c.tn > 0 THEN (c.tp + c.tn)::DOUBLE / (c.tp + c.fp + c.fn + c.tn) ELSE 0.0 END AS accuracy,
       CASE WHEN c.tp + c.fp > 0 THEN c.tp::DOUBLE / (c.tp + c.fp) ELSE 0.0 END AS precision,
       CASE WHEN c.tp + c.fn > 0 THEN c.tp::DOUBLE / (c.tp + c.fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * c.tp + c.fp + c.fn > 0 THEN (2 * c.tp)::DOUBLE / (2 * c.tp + c.fp + c.fn) ELSE 0.0 END AS f1,
       a.roc_auc, a.pr_auc
FROM conf c JOIN areas a USING (model)"""

SCORE_HISTOGRAM = "WITH" + _SCORED_CTE + """,
ranges AS (
    SELECT model,
           CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
           CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi
    FROM scored GROUP BY model
),
edges AS (
    SELECT model, j,
           CASE WHEN j = 40 THEN hi ELSE j::DOUBLE * ((hi - lo) / 40.0::DOUBLE) + lo END AS e
    FROM ranges CROSS JOIN range(41) t(j)
),
bins AS (
    SELECT a.model, a.j AS bin, a.e AS bin_lo, b.e AS bin_hi
    FROM edges a JOIN edges b ON a.model = b.model AND b.j = a.j + 1
)
SELECT b.model, b.bin::INTEGER AS bin, b.bin_lo, b.bin_hi,
       count(s.score)::BIGINT AS count
FROM bins b LEFT JOIN scored s
  ON s.model = b.model AND s.score >= b.bin_lo
 AND (s.score < b.bin_hi OR (b.bin = 39 AND s.score <= b.bin_hi))
GROUP BY b.model, b.bin, b.bin_lo, b.bin_hi"""

MINMAX_RESCALED = "WITH" + _SCORED_CTE + """
SELECT model, reading_id, score,
       (score - min(score) OVER (PARTITION BY model))
       / (max(score) OVER (PARTITION BY model) - min(score) OVER (PARTITION BY model) + 1e-9) AS scaled
FROM scored"""

BEST_F1_PICKS = "WITH" + _SWEEP_CTE + """
SELECT model, threshold, f1, precision, recall FROM best"""

FLOOR_PICKS_AT_HALF = "WITH" + _SWEEP_CTE + """
SELECT m.model, 0.5::DOUBLE AS min_precision, f.threshold, f.recall, f.f1
FROM (SELECT DISTINCT model FROM sweep) m LEFT JOIN floor_05 f USING (model)"""

OPERATING_POINTS = "WITH" + _SWEEP_CTE + """
SELECT b.model, b.threshold AS best_f1_threshold, b.f1 AS best_f1,
       b.precision AS best_f1_precision, b.recall AS best_f1_recall,
       f3.threshold AS prec_ge_0_3_threshold, f3.recall AS prec_ge_0_3_recall,
       f3.f1 AS prec_ge_0_3_f1,
       f5.threshold AS prec_ge_0_5_threshold, f5.recall AS prec_ge_0_5_recall,
       f5.f1 AS prec_ge_0_5_f1
FROM best b LEFT JOIN floor_03 f3 USING (model) LEFT JOIN floor_05 f5 USING (model)"""

BEST_F1_ALERT_POLICY = "WITH" + _ALERTS_CTE + """
SELECT model, threshold, policy FROM picks"""

PER_MODEL_ALERTS = "WITH" + _ALERTS_CTE + """
SELECT * FROM per_model_alerts"""

COMBINED_ALERT_ROWS = "WITH" + _ALERTS_CTE + """
SELECT row_index, true_label::INTEGER AS true_label, prob_rf, prob_gbdt, rf_trigger,
       gbdt_trigger, Turbine_ID, triggered_by, rf_threshold_used, gbdt_threshold_used,
       rf_policy, gbdt_policy
FROM combined"""

ALERT_TOTALS = "WITH" + _ALERTS_CTE + """
SELECT (SELECT count(*) FROM per_model_alerts WHERE model = 'RandomForest') AS rf_alerts,
       (SELECT count(*) FROM per_model_alerts WHERE model = 'GBDT') AS gbdt_alerts,
       (SELECT count(*) FROM combined) AS combined_alerts,
       (SELECT count(*) FROM combined) AS messages"""

ALERTS_BY_TURBINE = "WITH" + _ALERTS_CTE + """
SELECT upper(regexp_replace(Turbine_ID, '^\\s+|\\s+$', '', 'g')) AS turbine,
       count(*) AS alerts,
       count(*) FILTER (WHERE triggered_by = 'RF') AS rf_only,
       count(*) FILTER (WHERE triggered_by = 'GBDT') AS gbdt_only,
       count(*) FILTER (WHERE triggered_by = 'RF,GBDT') AS both,
       count(*) FILTER (WHERE true_label = 1) AS confirmed,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM combined GROUP BY 1"""

ALERTED_TURBINES_PER_SITE = "WITH" + _ALERTS_CTE + """,
matched AS (
    SELECT DISTINCT t.Turbine_ID AS registry_id, t.site_id
    FROM combined c
    JOIN turbines t ON t.Turbine_ID = upper(regexp_replace(c.Turbine_ID, '^\\s+|\\s+$', '', 'g'))
)
SELECT s.site_id, s.site_name,
       (SELECT count(*) FROM turbines t WHERE t.site_id = s.site_id) AS registered,
       (SELECT count(*) FROM matched m WHERE m.site_id = s.site_id) AS alerted
FROM sites s"""

TOP_ANOMALIES = "WITH" + _SCORED_CTE + """
SELECT model, rank::INTEGER AS rank, row_index, score, true_label::INTEGER AS true_label, Turbine_ID
FROM (
    SELECT model, row_number() OVER (PARTITION BY model ORDER BY score DESC, reading_id) AS rank,
           reading_id AS row_index, score, label AS true_label, Turbine_ID
    FROM scored WHERE model NOT IN ('RandomForest', 'GBDT')
) WHERE rank <= 50"""

DETECTOR_SCORE_TABLE = "WITH" + _SCORED_CTE + """
SELECT reading_id AS row_index, any_value(label)::INTEGER AS true_label,
       max(score) FILTER (WHERE model = 'IsolationForest') AS iso_score,
       max(score) FILTER (WHERE model = 'OneClassSVM') AS ocsvm_score,
       any_value(Turbine_ID) AS Turbine_ID
FROM scored WHERE model IN ('IsolationForest', 'OneClassSVM')
GROUP BY reading_id
ORDER BY iso_score DESC NULLS LAST, row_index"""

WIDE_SCORES = "WITH" + _SCORED_CTE + """
SELECT reading_id, any_value(label)::INTEGER AS label,
       max(score) FILTER (WHERE model = 'RandomForest') AS prob_rf,
       max(score) FILTER (WHERE model = 'GBDT') AS prob_gbdt,
       max(score) FILTER (WHERE model = 'IsolationForest') AS iso_score,
       max(score) FILTER (WHERE model = 'OneClassSVM') AS ocsvm_score
FROM scored WHERE model IN ('RandomForest', 'GBDT', 'IsolationForest', 'OneClassSVM')
GROUP BY reading_id"""

PREDICTIONS_AT_BEST_F1 = "WITH" + _SWEEP_CTE + """
SELECT s.model, s.reading_id, s.score, s.label::INTEGER AS label, b.threshold,
       (s.score >= b.threshold)::INTEGER AS predicted
FROM scored s JOIN best b USING (model)"""

LABEL_RATE_PER_TURBINE = "WITH" + _READINGS_CTE + """
SELECT upper(regexp_replace(Turbine_ID, '^\\s+|\\s+$', '', 'g')) AS turbine,
       count(*) AS readings, sum(label)::BIGINT AS positives,
       sum(label)::DOUBLE / count(*) AS positive_rate
FROM labelled GROUP BY 1"""

MONTHLY_AREAS = "WITH" + _SCORED_CTE + """,
counts AS (
    SELECT model, date_trunc('month', ts)::DATE AS month, score,
           sum(label)::BIGINT AS pos, sum(1 - label)::BIGINT AS neg
    FROM scored GROUP BY 1, 2, 3
),
curve AS (
    SELECT *,
           sum(pos) OVER (PARTITION BY model, month ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           sum(neg) OVER (PARTITION BY model, month ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
    FROM counts
)
SELECT model, month, (sum(pos) + sum(neg))::BIGINT AS rows, sum(pos)::BIGINT AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg::HUGEINT * (2 * tp - pos))::DOUBLE / (2.0 * sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS roc_auc,
       CASE WHEN sum(pos) > 0 THEN sum(pos * (tp::DOUBLE / (tp + fp))) / sum(pos)::DOUBLE ELSE 0.0 END AS pr_auc
FROM curve GROUP BY model, month"""

SITE_AREAS = "WITH" + _SCORED_CTE + """,
sited AS (
    SELECT s.*, t.site_id FROM scored s
    LEFT JOIN turbines t ON t.Turbine_ID = upper(regexp_replace(s.Turbine_ID, '^\\s+|\\s+$', '', 'g'))
),
counts AS (
    SELECT site_id, model, score, sum(label)::BIGINT AS pos, sum(1 - label)::BIGINT AS neg
    FROM sited GROUP BY 1, 2, 3
),
curve AS (
    SELECT *,
           sum(pos) OVER (PARTITION BY site_id, model ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           sum(neg) OVER (PARTITION BY site_id, model ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
    FROM counts
)
SELECT site_id, model, (sum(pos) + sum(neg))::BIGINT AS rows, sum(pos)::BIGINT AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg::HUGEINT * (2 * tp - pos))::DOUBLE / (2.0 * sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS roc_auc,
       CASE WHEN sum(pos) > 0 THEN sum(pos * (tp::DOUBLE / (tp + fp))) / sum(pos)::DOUBLE ELSE 0.0 END AS pr_auc
FROM curve GROUP BY site_id, model"""

REGISTRY_PER_READING = "WITH" + _READINGS_CTE + """
SELECT l.reading_id, l.Turbine_ID, t.Turbine_ID AS registry_id, t.site_id, s.site_name,
       t.model_code, t.rated_kw
FROM labelled l
LEFT JOIN turbines t ON t.Turbine_ID = upper(regexp_replace(l.Turbine_ID, '^\\s+|\\s+$', '', 'g'))
LEFT JOIN sites s ON s.site_id = t.site_id"""

DENSE_TIME_ORDER = """
SELECT reading_id, (row_number() OVER (ORDER BY ts, reading_id) - 1)::BIGINT AS row_index
FROM (SELECT reading_id, any_value(ts) AS ts FROM readings GROUP BY reading_id)"""

_FEATURES = ("wind_speed_ms", "rotor_rpm", "generator_rpm", "power_kw", "pitch_deg",
             "yaw_error_deg", "ambient_temp_c", "nacelle_temp_c", "gearbox_oil_temp_c",
             "bearing_temp_c", "generator_temp_c", "vibration_rms_mm_s")


def _bad(col: str) -> str:
    return f"({col} IS NULL OR isnan({col}) OR isinf({col}))"


QUARANTINED_READINGS = """
WITH d AS (SELECT reading_id, any_value(COLUMNS(* EXCLUDE (reading_id))) FROM readings GROUP BY reading_id)
SELECT reading_id, Turbine_ID,
       concat_ws(',', """ + ", ".join(
    [f"CASE WHEN {_bad(c)} THEN '{c}' END" for c in _FEATURES]
    + ["CASE WHEN status_code IS NULL THEN 'status_code' END"]) + """) AS bad_columns
FROM d WHERE """ + " OR ".join([_bad(c) for c in _FEATURES] + ["status_code IS NULL"])

CURATED_READINGS = "WITH" + _READINGS_CTE + """,
d AS (SELECT reading_id, any_value(COLUMNS(* EXCLUDE (reading_id))) FROM readings GROUP BY reading_id)
SELECT d.reading_id, d.Turbine_ID, d.ts, d.ingested_at, """ + ", ".join(
    f"d.{c}" for c in _FEATURES) + """, d.status_code, l.label::INTEGER AS label,
       (""" + " OR ".join([_bad("d." + c) for c in _FEATURES] + ["d.status_code IS NULL"]) + """) AS quarantined
FROM d JOIN labelled l USING (reading_id)"""

CURATED_READINGS_SHORT = "SELECT reading_id, Turbine_ID, ts, label, quarantined FROM (" \
    + CURATED_READINGS + ")"




# Usable readings (no null, NaN or infinite feature) with the parsed label.
_USABLE_CTE = "WITH" + _READINGS_CTE + """,
d AS (SELECT reading_id, any_value(COLUMNS(* EXCLUDE (reading_id))) FROM readings GROUP BY reading_id),
usable AS (
    SELECT d.*, l.label FROM d JOIN labelled l USING (reading_id)
    WHERE NOT (""" + " OR ".join([_bad("d." + c) for c in _FEATURES] + ["d.status_code IS NULL"]) + """)
)"""

_ALL_FEATURES = _FEATURES + ("status_code",)

MINORITY_NEIGHBORS = _USABLE_CTE + """,
minority AS (SELECT * FROM usable WHERE label = 1),
pairs AS (
    SELECT a.reading_id, b.reading_id AS neighbor_id,
           sqrt(""" + " + ".join(
    f"(a.{c}::DOUBLE - b.{c}::DOUBLE) * (a.{c}::DOUBLE - b.{c}::DOUBLE)" for c in _ALL_FEATURES) + """) AS distance
    FROM minority a JOIN minority b ON a.reading_id <> b.reading_id
)
SELECT reading_id, neighbor_rank::INTEGER AS neighbor_rank, neighbor_id, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY distance, neighbor_id) AS neighbor_rank
    FROM pairs
) WHERE neighbor_rank <= 5"""

KERNEL_PARAMETERS = _USABLE_CTE + """,
healthy AS (SELECT * FROM usable WHERE label = 0),
cells AS (SELECT unnest([""" + ", ".join(f"{c}::DOUBLE" for c in _ALL_FEATURES) + """]) AS v FROM healthy)
SELECT (SELECT count(*) FROM healthy) AS rows, 13 AS features, var_pop(v) AS pooled_variance,
       1.0 / (13 * var_pop(v)) AS gamma, 0.05::DOUBLE AS nu
FROM cells"""

SENSOR_PROFILE = """
WITH d AS (SELECT reading_id, any_value(COLUMNS(* EXCLUDE (reading_id))) FROM readings GROUP BY reading_id)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan({c})) AS nans, count(*) FILTER (WHERE isinf({c})) AS infinities,
       min({c}) FILTER (WHERE NOT {_bad(c)}) AS finite_min, max({c}) FILTER (WHERE NOT {_bad(c)}) AS finite_max,
       avg({c}) FILTER (WHERE NOT {_bad(c)}) AS finite_mean FROM d""" for c in _FEATURES) + """
UNION ALL
SELECT 'status_code', count(*), count(*) FILTER (WHERE status_code IS NULL), 0, 0,
       min(status_code)::DOUBLE, max(status_code)::DOUBLE, avg(status_code) FROM d"""

FEATURE_LIST = """
SELECT (row_number() OVER ())::INTEGER AS position, column_name AS feature,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
            WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'SMALLINT' THEN 'smallint'
            ELSE lower(column_type) END AS source_type
FROM (DESCRIBE SELECT * FROM readings)
WHERE column_name NOT IN ('reading_id', 'Maintenance_Label')
  AND column_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')"""

SPLIT_LABEL_COUNTS = _USABLE_CTE + """,
cls AS (SELECT label, count(*) AS n_c FROM usable GROUP BY label),
tot AS (SELECT sum(n_c) AS n, ceil(0.2 * sum(n_c))::BIGINT AS t FROM cls),
quota AS (
    SELECT c.label, c.n_c, (t.t * c.n_c) // t.n AS q, (t.t * c.n_c) % t.n AS rem, t.t
    FROM cls c, tot t
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY rem DESC, label DESC) AS r,
           t - sum(q) OVER () AS leftover FROM quota
),
test AS (SELECT label, n_c, q + CASE WHEN r <= leftover THEN 1 ELSE 0 END AS test_rows FROM ranked),
train AS (SELECT label, n_c - test_rows AS train_rows FROM test)
SELECT 'all' AS split, label::INTEGER AS label, n_c::BIGINT AS rows FROM test
UNION ALL SELECT 'train', label::INTEGER, train_rows::BIGINT FROM train
UNION ALL SELECT 'test', label::INTEGER, test_rows::BIGINT FROM test
UNION ALL SELECT 'resampled', label::INTEGER, (SELECT max(train_rows) FROM train)::BIGINT FROM train"""

_BOARDS_CTE = _SWEEP_CTE + """,
cls_thresholds AS (
    SELECT model, 0.5::DOUBLE AS threshold FROM best WHERE model IN ('RandomForest', 'GBDT')
    UNION ALL
    SELECT model, threshold FROM best WHERE model IN ('RandomForest', 'GBDT')
),
cls_conf AS (
    SELECT t.model, t.threshold,
           count(*) FILTER (WHERE s.score >= t.threshold AND s.label = 1) AS tp,
           count(*) FILTER (WHERE s.score >= t.threshold AND s.label = 0) AS fp,
           count(*) FILTER (WHERE s.score < t.threshold AND s.label = 1) AS fn,
           count(*) FILTER (WHERE s.score < t.threshold AND s.label = 0) AS tn
    FROM cls_thresholds t JOIN scored s ON s.model = t.model
    GROUP BY ALL
),
supervised AS (
    SELECT c.model || '@' || printf('%.2f', c.threshold) AS model, c.threshold,
           (c.tp + c.tn)::DOUBLE / (c.tp + c.fp + c.fn + c.tn) AS accuracy,
           CASE WHEN c.tp + c.fp > 0 THEN c.tp::DOUBLE / (c.tp + c.fp) ELSE 0.0 END AS precision,
           CASE WHEN c.tp + c.fn > 0 THEN c.tp::DOUBLE / (c.tp + c.fn) ELSE 0.0 END AS recall,
           CASE WHEN 2 * c.tp + c.fp + c.fn > 0 THEN (2 * c.tp)::DOUBLE / (2 * c.tp + c.fp + c.fn) ELSE 0.0 END AS f1,
           a.roc_auc, a.pr_auc
    FROM cls_conf c JOIN areas a USING (model)
),
anomaly AS (
    SELECT b.model, b.accuracy, b.precision, b.recall, b.f1, a.roc_auc, a.pr_auc, b.threshold AS best_thr
    FROM best b JOIN areas a USING (model) WHERE b.model NOT IN ('RandomForest', 'GBDT')
)"""

CLASSIFIER_BOARD = "WITH" + _BOARDS_CTE + """
SELECT * FROM supervised ORDER BY f1 DESC, model, threshold"""

DETECTOR_BOARD = "WITH" + _BOARDS_CTE + """
SELECT * FROM anomaly ORDER BY f1 DESC, model"""

ROUNDED_BOARDS = "WITH" + _BOARDS_CTE + """
SELECT board, model, round_even(threshold * 1e4, 0) / 1e4 AS threshold,
       round_even(accuracy * 1e4, 0) / 1e4 AS accuracy, round_even(precision * 1e4, 0) / 1e4 AS precision,
       round_even(recall * 1e4, 0) / 1e4 AS recall, round_even(f1 * 1e4, 0) / 1e4 AS f1,
       round_even(roc_auc * 1e4, 0) / 1e4 AS roc_auc, round_even(pr_auc * 1e4, 0) / 1e4 AS pr_auc
FROM (
    SELECT 'supervised' AS board, 0 AS b, model, threshold, accuracy, precision, recall, f1, roc_auc, pr_auc
    FROM supervised
    UNION ALL
    SELECT 'anomaly', 1, model, best_thr, accuracy, precision, recall, f1, roc_auc, pr_auc FROM anomaly
) ORDER BY b, f1 DESC, model, threshold"""

HOURLY_TURBINE_COUNTS = "WITH" + _READINGS_CTE + """,
d AS (SELECT reading_id, any_value(COLUMNS(* EXCLUDE (reading_id))) FROM readings GROUP BY reading_id)
SELECT upper(regexp_replace(d.Turbine_ID, '^\\s+|\\s+$', '', 'g')) AS turbine,
       date_trunc('hour', d.ts) AS hour, count(*) AS readings, sum(l.label)::BIGINT AS positives,
       max(d.vibration_rms_mm_s) FILTER (WHERE NOT (""" + _bad("d.vibration_rms_mm_s") + """)) AS max_vibration
FROM d JOIN labelled l USING (reading_id)
GROUP BY 1, 2"""

ALERTS_AT_HALF = "WITH" + _SCORED_CTE + """
SELECT model, reading_id, score, 0.5::DOUBLE AS threshold, label::INTEGER AS label, Turbine_ID
FROM scored WHERE model IN ('RandomForest', 'GBDT') AND score >= 0.5::DOUBLE"""

ALERT_PRECISION_PER_TURBINE = "WITH" + _ALERTS_CTE + """,
scored_both AS (
    SELECT upper(regexp_replace(Turbine_ID, '^\\s+|\\s+$', '', 'g')) AS turbine, count(*) AS scored
    FROM wide WHERE prob_rf IS NOT NULL AND prob_gbdt IS NOT NULL GROUP BY 1
),
raised AS (
    SELECT upper(regexp_replace(Turbine_ID, '^\\s+|\\s+$', '', 'g')) AS turbine, count(*) AS alerts,
           count(*) FILTER (WHERE true_label = 1) AS confirmed
    FROM combined GROUP BY 1
)
SELECT s.turbine, s.scored, coalesce(r.alerts, 0) AS alerts, coalesce(r.confirmed, 0) AS confirmed,
       CASE WHEN coalesce(r.alerts, 0) > 0 THEN r.confirmed::DOUBLE / r.alerts END AS precision
FROM scored_both s LEFT JOIN raised r ON r.turbine IS NOT DISTINCT FROM s.turbine"""


__all__ = [
    "LABELS_PER_READING", "LATEST_SCORE_PER_PAIR", "ROC_AUC_PER_MODEL",
    "AVERAGE_PRECISION_PER_MODEL", "ROC_POINTS", "PR_POINTS", "PROBABILITY_SWEEP",
    "PERCENTILE_GRID", "DETECTOR_SWEEP", "METRICS_AT_HALF", "SCORE_HISTOGRAM",
    "MINMAX_RESCALED", "BEST_F1_PICKS", "FLOOR_PICKS_AT_HALF", "OPERATING_POINTS",
    "BEST_F1_ALERT_POLICY", "PER_MODEL_ALERTS", "COMBINED_ALERT_ROWS", "ALERT_TOTALS",
    "ALERTS_BY_TURBINE", "ALERTED_TURBINES_PER_SITE", "TOP_ANOMALIES",
    "DETECTOR_SCORE_TABLE", "WIDE_SCORES", "PREDICTIONS_AT_BEST_F1",
    "LABEL_RATE_PER_TURBINE", "MONTHLY_AREAS", "SITE_AREAS", "REGISTRY_PER_READING",
    "DENSE_TIME_ORDER", "QUARANTINED_READINGS", "CURATED_READINGS",
    "CURATED_READINGS_SHORT", "MINORITY_NEIGHBORS", "KERNEL_PARAMETERS", "SENSOR_PROFILE",
    "FEATURE_LIST", "SPLIT_LABEL_COUNTS", "CLASSIFIER_BOARD", "DETECTOR_BOARD",
    "ROUNDED_BOARDS", "HOURLY_TURBINE_COUNTS", "ALERTS_AT_HALF", "ALERT_PRECISION_PER_TURBINE",
]
