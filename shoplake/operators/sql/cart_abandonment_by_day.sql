-- Cart sessions per start date and the share never purchasing.
WITH s AS (
  SELECT user_id, session_id, min(event_date) AS date,
    bool_or(event_type = 'add_to_cart') AS c, bool_or(event_type = 'purchase') AS p
  FROM silver_events GROUP BY ALL
)
SELECT date, count(*) AS cart_sessions, count(*) FILTER (WHERE NOT p) AS abandoned,
  round(CAST(count(*) FILTER (WHERE NOT p) AS DOUBLE) / count(*) * 100, 2) AS abandonment_rate
FROM s WHERE c GROUP BY date
