"""Reference SQL (DuckDB dialect) stating what the order and RFM plans return.

Tests run these over the same extracts registered as views and compare rows.
"""

DELIVERED_ORDERS_SQL = """
SELECT o.order_id, c.customer_unique_id,
       CAST(o.order_purchase_timestamp AS TIMESTAMP) AS purchase_ts
FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
"""

ORDER_PAYMENT_TOTALS_SQL = """
SELECT order_id, CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS order_payment_value
FROM order_payments GROUP BY order_id
"""

RFM_SNAPSHOT_SQL = """
WITH snap AS (
  SELECT CAST(MAX(CAST(order_purchase_timestamp AS TIMESTAMP)) AS DATE) AS snapshot_date FROM shop_orders),
pay AS (
  SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS v FROM order_payments GROUP BY order_id),
d AS (
  SELECT c.customer_unique_id, o.order_id, CAST(o.order_purchase_timestamp AS TIMESTAMP) AS ts,
         COALESCE(p.v, 0) AS v
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
  LEFT JOIN pay p ON p.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL),
agg AS (
  SELECT customer_unique_id, MAX(ts) AS last_ts, MIN(ts) AS first_ts,
         COUNT(DISTINCT order_id) AS frequency, SUM(v) AS monetary
  FROM d GROUP BY customer_unique_id)
SELECT s.snapshot_date, a.customer_unique_id,
       CAST(floor((epoch(CAST(s.snapshot_date + 1 AS TIMESTAMP)) - epoch(a.last_ts)) / 86400) AS INTEGER)
         AS recency_days,
       CAST(a.frequency AS INTEGER) AS frequency,
       CAST(a.monetary AS DECIMAL(18,2)) AS monetary,
       a.last_ts AS last_purchase_timestamp, a.first_ts AS first_purchase_timestamp,
       CAST(floor((epoch(CAST(s.snapshot_date + 1 AS TIMESTAMP)) - epoch(a.first_ts)) / 86400) AS INTEGER)
         AS tenure_days
FROM agg a CROSS JOIN snap s
"""

LATEST_SNAPSHOT_ROWS_SQL = f"""
SELECT snapshot_date, customer_unique_id, recency_days, frequency, monetary FROM ({RFM_SNAPSHOT_SQL})
"""

RANK_QUINTILES_SQL = f"""
WITH rfm AS ({RFM_SNAPSHOT_SQL}),
r AS (
  SELECT customer_unique_id,
         row_number() OVER (ORDER BY frequency, customer_unique_id) AS frequency_rank,
         row_number() OVER (ORDER BY monetary, customer_unique_id) AS monetary_rank,
         COUNT(*) OVER () AS n
  FROM rfm)
SELECT customer_unique_id, frequency_rank, monetary_rank,
       CAST(greatest(1, (5 * (frequency_rank - 1) + n - 2) // (n - 1)) AS INTEGER) AS f_score,
       CAST(greatest(1, (5 * (monetary_rank - 1) + n - 2) // (n - 1)) AS INTEGER) AS m_score
FROM r
"""

RECENCY_QUINTILE_EDGES_SQL = f"""
WITH rfm AS ({RFM_SNAPSHOT_SQL}),
e AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS q FROM rfm),
bins AS (
  SELECT CASE WHEN recency_days <= q[1] THEN 5 WHEN recency_days <= q[2] THEN 4
              WHEN recency_days <= q[3] THEN 3 WHEN recency_days <= q[4] THEN 2 ELSE 1 END AS r_score
  FROM rfm CROSS JOIN e)
SELECT b.r_score,
       CAST(CASE b.r_score WHEN 5 THEN NULL WHEN 4 THEN q[1] WHEN 3 THEN q[2] WHEN 2 THEN q[3] ELSE q[4] END
            AS DOUBLE) AS lower,
       CAST(CASE b.r_score WHEN 5 THEN q[1] WHEN 4 THEN q[2] WHEN 3 THEN q[3] WHEN 2 THEN q[4] ELSE NULL END
            AS DOUBLE) AS upper,
       COUNT(*) AS persons
FROM bins b CROSS JOIN e GROUP BY b.r_score, q
"""

RFM_SEGMENTS_SQL = f"""
WITH rfm AS ({RFM_SNAPSHOT_SQL}),
e AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS q FROM rfm),
r AS (
  SELECT rfm.*,
         row_number() OVER (ORDER BY frequency, customer_unique_id) AS fr,
         row_number() OVER (ORDER BY monetary, customer_unique_id) AS mr,
         COUNT(*) OVER () AS n,
         CASE WHEN recency_days <= q[1] THEN 5 WHEN recency_days <= q[2] THEN 4
              WHEN recency_days <= q[3] THEN 3 WHEN recency_days <= q[4] THEN 2 ELSE 1 END AS r_score
  FROM rfm CROSS JOIN e),
s AS (
  SELECT *, CAST(greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) AS INTEGER) AS f_score,
            CAST(greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) AS INTEGER) AS m_score
  FROM r)
SELECT snapshot_date, customer_unique_id,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyal Customers'
            WHEN r_score = 5 AND f_score <= 2 THEN 'New Customers'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            WHEN r_score = 1 AND f_score = 1 THEN 'Hibernating'
            WHEN r_score <= 2 AND m_score >= 4 THEN 'Can''t Lose Them'
            WHEN r_score >= 3 AND m_score >= 3 THEN 'Potential Loyalists'
            ELSE 'Need Attention' END AS segment_name,
       CAST(r_score AS INTEGER) AS r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
       recency_days, frequency, monetary
FROM s
"""

SEGMENT_COUNTS_SQL = f"""
SELECT segment_name, COUNT(*) AS customers FROM ({RFM_SEGMENTS_SQL}) GROUP BY segment_name
"""

SEGMENT_GEO_SQL = f"""
WITH seg AS ({RFM_SEGMENTS_SQL}),
place AS (
  SELECT customer_unique_id, MAX(customer_state) AS customer_state, MAX(customer_city) AS customer_city
  FROM shop_customers GROUP BY customer_unique_id)
SELECT s.snapshot_date, s.customer_unique_id, s.segment_name, p.customer_state, p.customer_city,
       s.monetary, s.frequency, s.recency_days
FROM seg s LEFT JOIN place p ON p.customer_unique_id = s.customer_unique_id
"""

# The earlier date sees only the orders bought until 90 days before the latest purchase.
RFM_SEGMENT_MIGRATION_SQL = f"""
WITH latest AS ({RFM_SEGMENTS_SQL}),
earlier AS (
  WITH shop_orders AS (
    SELECT * FROM main.shop_orders
    WHERE try_cast(order_purchase_timestamp AS TIMESTAMP)
          < (SELECT MAX(try_cast(order_purchase_timestamp AS TIMESTAMP))::DATE FROM main.shop_orders) - INTERVAL 89 DAY)
  {RFM_SEGMENTS_SQL.strip().replace("WITH rfm", ", rfm", 1)})
SELECT coalesce(e.segment_name, 'No purchase yet') AS from_segment, l.segment_name AS to_segment, COUNT(*) AS customers
FROM latest l LEFT JOIN earlier e USING (customer_unique_id) GROUP BY 1, 2
"""
