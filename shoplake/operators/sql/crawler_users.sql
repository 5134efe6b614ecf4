-- Shopper-days with more than 500 rows.
SELECT user_id, event_date, count(*) AS events, count(*) FILTER (WHERE event_type = 'product_view') AS views,
  count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  CAST(count(*) FILTER (WHERE event_type = 'product_view') AS DOUBLE) / count(*) AS view_share
FROM silver_events WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(*) > 500
