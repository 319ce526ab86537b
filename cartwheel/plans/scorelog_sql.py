"""Reference SQL (DuckDB dialect) for the prediction-log reports, uploads and geography."""

from cartwheel.plans.marts_sql import base_orders
from cartwheel.plans.reports_sql import STAND_IN_P
from cartwheel.plans.rfm_sql import RFM_SEGMENTS_SQL

RUN_SUMMARY_SQL = """
SELECT run_id, MAX(scored_at) AS scored_at, MAX(source) AS source, MAX(snapshot_date) AS snapshot_date,
       MAX(model_name) AS model_name, MAX(threshold) AS threshold, COUNT(*) AS rows,
       CAST(SUM(reorder_proba_90d) AS DOUBLE) / COUNT(reorder_proba_90d) AS avg_prob,
       100.0 * COUNT(*) FILTER (WHERE risk_bucket = 'high') / COUNT(*) AS high_risk_pct
FROM score_log WHERE run_id IS NOT NULL GROUP BY run_id
ORDER BY scored_at DESC, run_id DESC LIMIT 20
"""

RUN_DETAIL_SQL = """
WITH latest AS (
  SELECT run_id FROM score_log WHERE run_id IS NOT NULL GROUP BY run_id
  ORDER BY MAX(scored_at) DESC, run_id DESC LIMIT 1)
SELECT run_id, scored_at, source, snapshot_date, model_name, threshold, customer_unique_id, recency_days, frequency,
       monetary, avg_delivery_days, late_rate, avg_review_score, customer_state, reorder_proba_90d, risk_bucket
FROM score_log WHERE run_id = (SELECT run_id FROM latest)
ORDER BY reorder_proba_90d DESC NULLS LAST, customer_unique_id ASC NULLS LAST, source, snapshot_date, model_name,
         threshold, recency_days, frequency, monetary, avg_delivery_days, late_rate, avg_review_score, customer_state,
         risk_bucket, scored_at
LIMIT 500
"""

RUN_BAND_HISTOGRAM_SQL = """
SELECT run_id, risk_bucket, COUNT(*) AS rows FROM score_log WHERE run_id IS NOT NULL GROUP BY 1, 2
"""

_UPLOAD_P = STAND_IN_P.replace("CAST(recency_days AS DOUBLE)", "CAST(CASE WHEN isnan(recency_days) THEN NULL ELSE recency_days END AS DOUBLE)")
for _c in ("frequency", "avg_delivery_days", "late_rate", "avg_review_score"):
    _UPLOAD_P = _UPLOAD_P.replace(f"CAST({_c} AS DOUBLE)", f"CAST(CASE WHEN isnan({_c}) THEN NULL ELSE {_c} END AS DOUBLE)")

BATCH_SCORE_UPLOAD_SQL = f"""
WITH s AS (SELECT upload_id, customer_unique_id, {_UPLOAD_P} AS p FROM score_requests)
SELECT upload_id, customer_unique_id, p AS reorder_proba_90d,
       CASE WHEN p >= 0.2 THEN 'high' WHEN p >= 0.1 THEN 'medium' ELSE 'low' END AS risk_bucket
FROM s
"""

EXPORT_SCORED_CSV_SQL = BATCH_SCORE_UPLOAD_SQL

GEO_ZIP_CENTROIDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM geolocation),
p AS (SELECT geolocation_zip_code_prefix AS z, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng,
             COUNT(*) AS points
      FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM geolocation)
      GROUP BY 1),
s AS (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS state,
             row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY COUNT(*) DESC,
                                geolocation_state) AS rk
      FROM d GROUP BY 1, 2)
SELECT p.z AS zip_code_prefix, p.lat, p.lng, p.points, s.state FROM p LEFT JOIN s ON s.z = p.z AND s.rk = 1
"""

LOG_STREAM_RUN_SUMMARY_SQL = """
SELECT run_id, COUNT(*) AS rows, CAST(SUM(reorder_proba_90d) AS DOUBLE) / COUNT(reorder_proba_90d) AS avg_prob,
       100.0 * COUNT(*) FILTER (WHERE risk_bucket = 'high') / COUNT(*) AS high_risk_pct
FROM score_log WHERE run_id IS NOT NULL GROUP BY run_id
"""

LOGGED_SCORE_OUTCOMES_SQL = f"""
WITH b AS ({base_orders("2018-06-01")}),
l AS (SELECT *, snapshot_date + INTERVAL 1 DAY AS cut FROM score_log WHERE snapshot_date IS NOT NULL),
h AS (SELECT DISTINCT customer_unique_id, snapshot_date, cut,
             (SELECT MAX(delivered_ts) FROM b WHERE b.customer_unique_id = l.customer_unique_id AND delivered_ts < cut) AS last_ts,
             (SELECT MIN(delivered_ts) FROM b WHERE b.customer_unique_id = l.customer_unique_id AND delivered_ts >= cut) AS next_ts
      FROM l),
y AS (SELECT customer_unique_id, snapshot_date,
             CASE WHEN next_ts <= last_ts + INTERVAL 90 DAY THEN 1 ELSE 0 END AS y FROM h WHERE last_ts IS NOT NULL)
SELECT run_id, snapshot_date, lower(risk_bucket) AS risk_bucket,
       coalesce((SELECT MAX(delivered_ts) FROM b) >= snapshot_date + INTERVAL 91 DAY, false) AS complete,
       COUNT(*) AS rows, COUNT(y) AS known, coalesce(SUM(y), 0)::BIGINT AS reorders,
       AVG(CASE WHEN y IS NOT NULL THEN reorder_proba_90d::DOUBLE END) AS avg_prob, AVG(y::DOUBLE) AS actual_rate
FROM l LEFT JOIN y USING (customer_unique_id, snapshot_date)
GROUP BY 1, 2, 3
"""

UPLOAD_INSIGHTS_SQL = f"""
WITH n AS (SELECT upload_id, recency_days, frequency, avg_delivery_days, avg_review_score, late_rate,
                  CASE WHEN NOT isnan(monetary) THEN monetary END AS monetary, {_UPLOAD_P} AS p FROM score_requests),
q AS (SELECT upload_id, quantile_cont(monetary, 0.95) AS top FROM n GROUP BY 1),
f AS (SELECT n.upload_id, CASE WHEN p >= 0.2 THEN 'high' WHEN p >= 0.1 THEN 'medium' ELSE 'low' END AS band,
             late_rate >= 0.10 AND NOT isnan(late_rate) AS late, avg_review_score <= 3.5 AS review,
             recency_days >= 120 AND NOT isnan(recency_days) AS recency,
             frequency IS NULL OR isnan(frequency) OR frequency <= 1 AS seldom, coalesce(monetary, 0) >= top AS value
      FROM n JOIN q USING (upload_id))
SELECT upload_id, COUNT(*), COUNT(*) FILTER (band = 'high'), COUNT(*) FILTER (band = 'medium'), COUNT(*) FILTER (band = 'low'),
       COUNT(*) FILTER (late), COUNT(*) FILTER (review), COUNT(*) FILTER (recency), COUNT(*) FILTER (seldom), COUNT(*) FILTER (value),
       COUNT(*) FILTER (band <> 'low' AND late), COUNT(*) FILTER (band <> 'low' AND review), COUNT(*) FILTER (band = 'high' AND recency)
FROM f GROUP BY 1
"""

CUSTOMER_GEO_POINTS_SQL = f"""
WITH h AS (SELECT customer_unique_id, MAX(CASE WHEN length(customer_zip_code_prefix) < 5 THEN lpad(customer_zip_code_prefix, 5, '0')
                                               ELSE customer_zip_code_prefix END) AS zip_code_prefix FROM shop_customers GROUP BY 1)
SELECT s.customer_unique_id, s.segment_name, h.zip_code_prefix, c.lat, c.lng
FROM ({RFM_SEGMENTS_SQL}) s LEFT JOIN h USING (customer_unique_id) LEFT JOIN ({GEO_ZIP_CENTROIDS_SQL}) c USING (zip_code_prefix)
"""
