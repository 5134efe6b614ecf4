-- Purchase orders, units and revenue per date and catalogue category.
SELECT s.event_date, p.category, count(*) AS orders, CAST(sum(s.quantity) AS BIGINT) AS units,
  CAST(sum(CAST(s.price AS DECIMAL(38,2)) * s.quantity) AS DECIMAL(32,2)) AS revenue
FROM silver_events s LEFT JOIN products p ON s.product_id = p.product_id
WHERE s.event_type = 'purchase' GROUP BY ALL
