-- Purchases preceded by a same-session view of the product.
WITH e AS (
  SELECT *, epoch(CAST(event_date AS TIMESTAMP)) + (CAST(substr(event_time, 1, 2) AS BIGINT) * 3600
    + CAST(substr(event_time, 4, 2) AS BIGINT) * 60 + CAST(substr(event_time, 7, 2) AS BIGINT)) AS ts
  FROM silver_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL
), p AS (
  SELECT e.*, EXISTS (SELECT 1 FROM e v WHERE v.event_type = 'product_view' AND v.user_id = e.user_id
    AND v.session_id = e.session_id AND v.product_id = e.product_id AND v.ts <= e.ts) AS att
  FROM e WHERE event_type = 'purchase'
)
SELECT event_date, count(*) AS purchases, count(*) FILTER (WHERE att) AS attributed,
  CAST(COALESCE(sum(CAST(price AS DECIMAL(38,2)) * quantity) FILTER (WHERE att), 0) AS DECIMAL(32,2)) AS attributed_revenue
FROM p GROUP BY event_date
