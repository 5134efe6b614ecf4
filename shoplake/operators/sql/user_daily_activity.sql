-- Per shopper and date activity.
SELECT user_id, event_date, count(*) AS events, count(DISTINCT session_id) AS sessions,
  count(*) FILTER (WHERE event_type = 'product_view') AS views,
  count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  CAST(COALESCE(sum(CAST(price AS DECIMAL(38,2)) * quantity) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(32,2)) AS revenue
FROM silver_events WHERE user_id IS NOT NULL GROUP BY ALL
