-- Sessions per start date reaching view, view plus cart, and all three types.
WITH s AS (
  SELECT user_id, session_id, min(event_date) AS date,
    bool_or(event_type = 'product_view') AS v, bool_or(event_type = 'add_to_cart') AS c, bool_or(event_type = 'purchase') AS p
  FROM silver_events GROUP BY ALL
)
SELECT date, count(*) AS sessions, count(*) FILTER (WHERE v) AS viewed, count(*) FILTER (WHERE v AND c) AS carted,
  count(*) FILTER (WHERE v AND c AND p) AS purchased
FROM s GROUP BY date
