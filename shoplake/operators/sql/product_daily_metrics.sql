-- Product-day metrics over silver rows as stored.
WITH g AS (
  SELECT event_date, product_id,
    count(*) FILTER (WHERE event_type = 'product_view') AS views,
    count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
    count(*) FILTER (WHERE event_type = 'purchase') AS orders,
    sum(CAST(price AS DECIMAL(38,2)) * quantity) FILTER (WHERE event_type = 'purchase') AS revenue,
    count(DISTINCT user_id) FILTER (WHERE event_type = 'product_view') AS viewers,
    count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
  FROM silver_events GROUP BY event_date, product_id
)
SELECT event_date AS date, product_id,
  CAST(views AS BIGINT) AS product_view, CAST(carts AS BIGINT) AS add_to_cart,
  CASE WHEN orders > 0 AND product_id IS NOT NULL THEN CAST(orders AS BIGINT) END AS purchase,
  CASE WHEN orders > 0 AND product_id IS NOT NULL THEN CAST(revenue AS DECIMAL(32,2)) END AS revenue,
  CAST(viewers AS BIGINT) AS unique_viewers,
  CASE WHEN orders > 0 AND product_id IS NOT NULL THEN CAST(buyers AS BIGINT) END AS unique_buyers,
  CASE WHEN viewers = 0 THEN 0.0
       ELSE round(CAST(CASE WHEN orders > 0 AND product_id IS NOT NULL THEN buyers ELSE 0 END AS DOUBLE) / viewers * 100, 2) END AS conversion_rate
FROM g
