-- Daily business metrics over silver rows as stored.
WITH g AS (
  SELECT event_date,
    sum(CAST(price AS DECIMAL(38,2)) * quantity) FILTER (WHERE event_type = 'purchase') AS revenue,
    count(*) FILTER (WHERE event_type = 'purchase') AS orders,
    count(*) FILTER (WHERE event_type = 'product_view') AS views,
    count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (WHERE event_type = 'product_view') AS viewers,
    count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
  FROM silver_events GROUP BY event_date
)
SELECT event_date AS date,
  CASE WHEN orders > 0 THEN CAST(revenue AS DECIMAL(32,2)) END AS total_revenue,
  CASE WHEN orders > 0 THEN CAST(orders AS BIGINT) END AS total_orders,
  CAST(views AS BIGINT) AS total_product_views,
  CAST(carts AS BIGINT) AS total_add_to_cart,
  CAST(users AS BIGINT) AS unique_users,
  CASE WHEN viewers = 0 THEN 0.0 ELSE round(CAST(buyers AS DOUBLE) / viewers * 100, 2) END AS conversion_rate,
  CASE WHEN orders > 0 AND users > 0 THEN
    CAST(CAST((2 * CAST(revenue * 100 AS HUGEINT) + users) // (2 * users) AS DECIMAL(38,0)) / 100 AS DECIMAL(33,2)) END AS avg_revenue_per_user,
  CASE WHEN orders > 0 AND users > 0 THEN ((200 * orders + users) // (2 * users)) / 100.0 END AS avg_orders_per_user
FROM g
